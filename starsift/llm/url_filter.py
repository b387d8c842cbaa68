"""URL filtering by a few host and path rules, and by a block list of any length.

The list is summarised in a blocked Bloom filter of bounded size. Most URLs miss it and are allowed
where they lie; only possible hits go on to an exact hash join. All of it is built-in expressions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    ifnull,
    inline_outer,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from starsift.llm.frames import store
from starsift.operators.lookup import get_broadcast_limit

# A block is one cache line: eight 64-bit words, in each of which a URL sets one bit.
BLOCK_WORDS = 8

# What a block takes in a broadcast hash table.
_BLOCK_BYTES = 160

# Query parameters that say how a visitor came, not what the page is.
TRACKING_PARAMETERS = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class UrlRule(NamedTuple):
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def canonicalize_url(url: Column) -> Column:
    """One spelling for the URLs of a page, or null if there is no ``://``.

    Scheme, credentials, ``www.``, default ports, trailing slashes, tracking parameters and the
    fragment go; the host is lower-cased and the other parameters are sorted.
    """
    host = regexp_replace(
        _extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = rtrim(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit("/"))
    parameters = F.filter(
        split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETERS),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(url.contains("://"), concat_ws("?", concat(host, path), query))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Give each of ``pages`` (``page_id``, ``url``) the ``verdict`` ``allow`` or ``block``.

    The longest fitting rule decides, and of equally long ones the first. Without one, a page is
    blocked if it is ``listed``: its canonical URL is that of a ``url`` in ``block_list``. The
    filter grows with the list up to the broadcast limit; past that, more URLs reach the exact join,
    and verdicts stay the same.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed; in the list it
    is ignored. There is one result row for each page row, repeated or without an id as it may be.
    Other columns are ignored, and either table may be empty.
    """
    url = col("url")
    canonical = canonicalize_url(url).alias("canonical")
    listed = store(block_list.filter(url.contains("://")).select(canonical).distinct())
    wanted = math.ceil(listed.count * bits_per_url / (64 * BLOCK_WORDS))
    blocks = max(
        1, min(wanted, get_broadcast_limit(pages.sparkSession) // _BLOCK_BYTES)
    )

    parts = struct(
        ifnull(_extract_host(url), lit("")).alias("host"),
        ifnull(regexp_extract(url, _URL_PARTS_PATTERN, 2), lit("")).alias("path"),
        canonical,
    )
    # Behind a generator, a URL is not parsed anew for each bit that is tested.
    parsed = pages.select("page_id", inline_outer(array(parts)))
    probed = probe(parsed, build_bloom_filter(listed.rows, blocks), blocks)
    exact = listed._replace(rows=listed.rows.withColumn("listed", lit(True)))
    hits = exact.joined_to(probed.filter("possible"), "canonical")
    judged = hits.unionByName(probed.filter("NOT possible"), allowMissingColumns=True)

    rule = _match_longest_rule(rules)
    on_list = col("listed").isNotNull()
    verdict = ifnull(rule.verdict, when(on_list, "block").otherwise("allow"))
    return judged.select(
        "page_id",
        "host",
        "path",
        rule.rule.alias("rule"),
        verdict.alias("verdict"),
        col("canonical").alias("canonical_url"),
        on_list.alias("listed"),
    )


def build_bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """The Bloom filter of the column ``canonical``: a row for each of at most ``blocks`` blocks."""
    words = (bit_or(bit).alias(f"word{i}") for i, bit in enumerate(_bit_masks()))
    return urls.groupBy(_block_index(blocks).alias("block")).agg(*words)


def probe(urls: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """Add ``possible``: false if ``canonical`` is certainly not in the filter."""
    tests = (col(f"word{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(_bit_masks()))
    possible = ifnull(reduce(lambda a, b: a & b, tests), lit(False))
    joined = urls.withColumn("block", _block_index(blocks)).join(
        broadcast(bloom), "block", "left"
    )
    return joined.select(*urls.columns, possible.alias("possible"))


def _block_index(blocks: int) -> Column:
    return pmod(xxhash64("canonical"), lit(blocks))


def _bit_masks() -> list[Column]:
    digest = "xxhash64(canonical, 1)"
    return [
        expr(f"shiftleft(1L, int(shiftright({digest}, {6 * i}) & 63))")
        for i in range(BLOCK_WORDS)
    ]


def _extract_host(url: Column) -> Column:
    host = regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    choices = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"{rule} neither allows nor blocks")
        on_host = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        found = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        choices.append(when(on_host & col("path").startswith(rule.path), found))
    return coalesce(*choices, lit(None).cast("struct<rule: string, verdict: string>"))
