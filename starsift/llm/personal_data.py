"""Detect and mask PII using strict regex patterns, plus a trained tagger for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.llm.tagger import Tagger
from starsift.llm.words import CHUNK_BYTES, chunks
from starsift.llm.workers import Batches, map_batches

# PII kinds detected by regex, in tie-breaking order for spans with the same start offset.
PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


class Span(NamedTuple):
    """A PII span in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


def find_personal_data(
    docs_df: DataFrame, tagger: Tagger, mask: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, sorted by start offset.

    Regex patterns detect email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers. All pattern spans are kept. Tagger spans are added unless they
    overlap a pattern span or are invalid card numbers or IP addresses. If ``mask`` is set, the
    result also includes ``text``, with each span replaced by ``[kind]``.

    Null and empty texts have no spans and are left unchanged. Each row is scanned independently and
    in full, so null ids and duplicate rows pass through. Other columns are ignored, and empty input
    gives an empty result. No shuffle is required.
    """
    input_df = docs_df.select(col("doc_id").cast("long"), "text")
    schema = f"doc_id bigint, {_SPANS_SCHEMA}" + ", text string" * mask
    return map_batches(input_df, partial(_detect_spans, tagger, mask), schema)


def pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each kind and return the valid ones."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, lambda found: 10 <= len(_digits(found)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _detect_spans(tagger: Tagger, mask: bool, batches: Batches) -> Iterator[Sequence]:
    # Viterbi runs one step per word of the longest line; larger chunks amortize that cost better.
    for chunk in chunks(batches, 2 * CHUNK_BYTES):
        texts = chunk["text"]
        spans: list[list[Span]] = [[] for _ in range(len(chunk))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            spans[row] = pattern_spans(texts[row].as_py())
        tagger_spans: dict[int, list[Span]] = {}
        for row, *span in tagger.tag(texts):
            tagger_spans.setdefault(row, []).append(Span(*span, by_pattern=False))
        for row, candidates in tagger_spans.items():
            text = texts[row].as_py()
            spans[row] = _add_non_overlapping_spans(
                spans[row], [s for s in candidates if _is_valid_span(s, text)]
            )
        masked = (
            [pa.array(map(_mask_spans, texts.to_pylist(), spans), pa.string())]
            if mask
            else []
        )
        yield chunk["doc_id"], spans, *masked


def _is_valid_span(span: Span, text: str) -> bool:
    """Validate tagged card numbers and IPs, since the tagger sees token shapes but not values."""
    found = text[span.start : span.end]
    if span.kind == "card":
        return any(map(_is_card, [found, *found.split()]))
    return span.kind != "ip" or not _IP.fullmatch(found) or _is_ip(found)


def _add_non_overlapping_spans(
    spans: Sequence[Span], candidates: Sequence[Span]
) -> list[Span]:
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    disjoint = (
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.end)] <= span.start
    )
    return sorted([*spans, *disjoint], key=lambda span: span.start)


def _mask_spans(text: str | None, spans: Sequence[Span]) -> str | None:
    segments, offset = [], 0
    for span in spans:
        if span.start >= offset:
            segments += [text[offset : span.start], f"[{span.kind}]"]
        offset = max(offset, span.end)
    return "".join([*segments, text[offset:]]) if spans else text


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from each ``@``. Unlike a single regex, this is always linear."""
    search_start = 0
    for match in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
            search_start = match.end()
        else:
            search_start = match.start() + 1


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _digits(found)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _digits(found: str) -> list[int]:
    return [int(character) for character in found if "0" <= character <= "9"]
