"""Tests for PII patterns, the CRF tagger and masking. All addresses, numbers and keys are fake."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import crf
from starsift.llm.crf import PackedSequences
from starsift.llm.personal_data import PATTERN_KINDS, find_personal_data, pattern_spans
from starsift.llm.queries import personal_data_report
from starsift.llm.tagger import train_tagger
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
FRAGMENTS = [
    *"a@.+-( )0é_",
    "12",
    "255.",
    "256",
    "1.2.",
    "b.c",
    "4111 1111 1111 1111",
    "5550123",
]


def find_expected_spans(text):
    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_labelled_examples(seeds):
    templates = [
        ("phone", "(###) 555-####"),
        ("phone", "###-555-####"),
        ("secret", "K" + "?" * 24),
    ]
    templates += [("email", "user##@mail.example"), (None, "20##-0#-1#"), (None, "###")]
    templates += [("card", "#" * 16)]
    for seed in seeds:
        rng = random.Random(seed)
        kind, template = rng.choice(templates)
        value = "".join(
            rng.choice({"#": "0123456789", "?": "ABC123"}.get(c, c)) for c in template
        )
        prefix = generate_text(seed, rng.randint(0, 6), "fr") + rng.choice(
            [" ", "\n", ' "']
        )
        text = prefix + value + rng.choice(["", ".", '", ' + generate_text(-seed, 5)])
        yield text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


@pytest.fixture(scope="module")
def examples(spark):
    edge_cases = [
        (None, None),
        ("no spans", None),
        ("odd spans", [None, (None, 0, 3)]),
        ("", []),
    ]
    return spark.createDataFrame(
        [*generate_labelled_examples(range(300)), *edge_cases], EXAMPLES_SCHEMA
    )


@pytest.fixture(scope="module")
def tagger(examples):
    return train_tagger(examples)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    text = f"a@b.c+{text}"
    assert [span[:3] for span in pattern_spans(text)] == find_expected_spans(text)


def test_long_runs_avoid_quadratic_backtracking():
    assert (
        pattern_spans(
            "7" * 300_000 + ".1.1.1 " + "a" * 300_000 + "@ " + " @a.b" * 50_000
        )
        == []
    )


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 0, 5, 3])
    scores, transitions = rng.normal(size=(3, 12)), rng.normal(size=(3, 3))
    labels = rng.integers(3, size=12)
    best_labels = []
    expected_loss = 0
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        path_scores = {
            path: sum(scores[y, start + i] for i, y in enumerate(path))
            + sum(transitions[step] for step in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        best_labels += max(path_scores, key=path_scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(path_scores.values()))
            - path_scores[tuple(labels[start:end])]
        )

    packed = PackedSequences(lengths)
    scores, labels = scores[:, packed.tokens], labels[packed.tokens]
    assert (
        packed.viterbi(scores, transitions).tolist()
        == np.array(best_labels)[packed.tokens].tolist()
    )
    loss, score_grad, transition_grad = packed.loss(scores, transitions, labels)
    assert loss == pytest.approx(expected_loss)
    deltas = 1e-6 * rng.normal(size=scores.shape), 1e-6 * rng.normal(
        size=transitions.shape
    )
    loss_delta = (
        packed.loss(scores + deltas[0], transitions + deltas[1], labels)[0] - loss
    )
    assert loss_delta == pytest.approx(
        (score_grad * deltas[0]).sum() + (transition_grad * deltas[1]).sum(), 1e-3
    )


@pytest.mark.parametrize("stickiness", [0, 40])
def test_block_decoding_matches_sequential_decoding(monkeypatch, stickiness):
    for name, value in {"LONG": 6, "BLOCK": 4, "_BLOCKS_AT_A_TIME": 5}.items():
        monkeypatch.setattr(crf, name, value)
    rng = np.random.default_rng(2)
    lengths = np.array([7, 0, 8, 9, 3, 6, 401, 1, 13])
    # With high self-transition scores, a token's label depends on tokens many blocks away.
    transitions = rng.normal(size=(5, 5)) * 0.05 ** bool(
        stickiness
    ) + stickiness * np.eye(5)
    scores = rng.normal(size=(5, lengths.sum()))
    packed = PackedSequences(lengths)
    labels = crf.decode(lambda tokens: scores[:, tokens], lengths, transitions)
    assert np.array_equal(
        labels[packed.tokens], packed.viterbi(scores[:, packed.tokens], transitions)
    )


def test_block_decoding_of_long_line_yields_same_spans_in_fewer_steps(
    tagger, monkeypatch
):
    line = pa.array(
        [
            " ".join(
                text for text, _ in generate_labelled_examples(range(4000))
            ).replace("\n", " ")
        ]
    )
    steps, original_links = [], PackedSequences.links
    monkeypatch.setattr(
        PackedSequences,
        "links",
        lambda *args, **kwargs: (
            steps.append(1) or x for x in original_links(*args, **kwargs)
        ),
    )
    block_spans = list(tagger.tag(line))
    assert len(block_spans) > 2000 and len(steps) < 2 * crf.BLOCK
    monkeypatch.setattr(crf, "LONG", 10**9)
    assert list(tagger.tag(line)) == block_spans and len(steps) > 100 * crf.BLOCK


def test_tagger_predicts_held_out_spans(tagger):
    texts, spans = zip(*generate_labelled_examples(range(1000, 1300)))
    expected = {
        (row, *span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    assert len(set(tagger.tag(pa.array(texts))) ^ expected) <= 0.02 * len(expected)


def test_masking_preserves_non_pii_text(spark, tagger):
    text = "É 10.0.0.1, +1 (202) 555-0143 or\n(202) 555-0199; a@1.2.3.4 é"
    rows = [(1, text), (1, text), *make_edge_case_documents()]
    result_df = find_personal_data(documents(spark, rows), tagger, mask=True).select(
        "doc_id", "text"
    )
    masked = (1, "É [ip], [phone] or\n[phone]; [email] é")
    assert_same_rows(result_df, [masked, masked, *(row[:2] for row in rows[2:])])


def test_adds_card_missed_by_pattern_only_if_checksum_is_valid(spark, tagger):
    rows = [(1, "room 123 4111111111111111 was"), (2, "room 123 4111111111111112 was")]
    result_df = find_personal_data(documents(spark, rows), tagger)
    assert dict(result_df.collect()) == {1: [("card", 9, 25, False)], 2: []}


def test_report_counts_pattern_spans_and_lists_all_spans(spark, examples):
    rows = [(1, "x@y.example or call 202-555-0199"), (2, None)]
    pattern_digest = hashlib.sha256(b"email:0:11").hexdigest()
    expected = [(1, 1, 0, 0, 0, pattern_digest, "email:0:11,phone:20:32", 2)]
    expected.append((2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0))
    assert_same_rows(personal_data_report(documents(spark, rows), examples), expected)


def test_corpus_report_matches_reference_regexes(spark, examples, typical_folder):
    docs = spark.read.parquet(f"{typical_folder}/documents.parquet")
    expected = []
    for row in docs.collect():
        spans = find_expected_spans(row.text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    report = personal_data_report(docs, examples)
    assert_same_rows(report.select(report.columns[:6]), expected)


def test_handles_empty_documents_or_examples(spark, examples, tagger):
    assert find_personal_data(documents(spark, []), tagger).collect() == []
    assert (
        list(train_tagger(examples.limit(0)).tag(pa.array(["202-555-0199", None])))
        == []
    )
