"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, with no pruning. The filter is built and stored in
shards, as is a table of exact token counts that provides a unigram baseline for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from starsift.llm import count_filter, frames
from starsift.llm import words as W
from starsift.llm.count_filter import exact_counts, probe_levels
from starsift.llm.exchange import MESSAGE_SCHEMA, Exchange, Pairs, unpack
from starsift.llm.ngrams import Ngrams, is_token, iter_ngram_keys
from starsift.llm.probing import Lookup, ShardedTable
from starsift.llm.workers import Batches, map_batches

# Number of keys a task buffers before pre-aggregating; also the approximate input size of a shard.
_KEYS_PER_BATCH = 2**22
_TEXT_BYTES_PER_TOKEN = 5
_FEWEST_SHARDS = 32

_BASELINE_SCHEMA = "n_known bigint, base_score double"


@dataclass(frozen=True)
class NgramConfig:
    """Hyperparameters of the n-gram model.

    Attributes:
        order: Maximum n-gram length.
        weight: Jelinek-Mercer interpolation weight of each order relative to all lower orders.
        bits_per_entry: Bloom filter size; 10 gives a false positive rate of about 1 in 60.
    """

    order: int = 2
    weight: float = 0.3
    bits_per_entry: int = 10


@dataclass(frozen=True)
class TokenTotals:
    """Corpus statistics needed for scoring: the total token count and the vocabulary size."""

    rules: NgramConfig
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the materialized Bloom filter, unigram counts and corpus totals."""

    filter: ShardedTable
    token_counts: ShardedTable
    totals: TokenTotals


def train_language_model(
    docs: DataFrame, rules: NgramConfig = NgramConfig()
) -> LanguageModel:
    """Train a model on the n-grams of ``text``, treating null as empty and counting duplicate rows.

    Texts are split on ASCII whitespace, with ``A-Z`` lower-cased and an end token appended. Tokens
    are identified by 63-bit hashes. Each task pre-aggregates its counts before the shuffle, so
    frequent n-grams do not skew the shards. The input may be empty.
    """
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_keys = rules.order * text_bytes / _TEXT_BYTES_PER_TOKEN
    n_shards = max(_FEWEST_SHARDS, math.ceil(estimated_keys / _KEYS_PER_BATCH))
    exchange = Exchange.to(n_shards, partial(count_filter.shards_of, total=n_shards))

    def build() -> DataFrame:
        partial_counts = map_batches(
            texts,
            lambda batches: exchange.pack(_count_ngrams(rules, batches)),
            MESSAGE_SCHEMA,
        )
        schema = "shard bigint, filter binary, counts binary, n_tokens bigint"
        return map_batches(
            exchange.deliver(partial_counts),
            partial(_build_shards, rules, n_shards),
            schema,
        )

    shards = frames.materialize_with_cleanup(docs.sparkSession, build)
    columns = ("filter", "counts")
    sums = shards.agg(
        F.sum("n_tokens"), *(F.sum(octet_length(name)) for name in columns)
    ).first()
    n_tokens, *sizes = (value or 0 for value in sums)
    tables = (
        ShardedTable(shards.select("shard", col(name).alias("content")), n_shards, size)
        for name, size in zip(columns, sizes)
    )
    return LanguageModel(
        *tables,
        TokenTotals(rules, n_tokens, sizes[1] // count_filter.TABLE_ENTRY_BYTES),
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, baseline: bool = True
) -> DataFrame:
    """Compute base-10 log probabilities of each full text in ``docs`` (``doc_id``, ``text``).

    ``score`` is the log probability of the text's ``n_tokens`` tokens under the smoothed model,
    using only the Bloom filter, and ``perplexity`` is the per-token perplexity. With ``baseline``,
    a second pass adds ``base_score``, the log probability under exact unigram counts with add-one
    smoothing, and ``n_known``, the number of tokens seen in training. Using separate passes means
    only one of the two tables is broadcast at a time.

    A null or empty text consists of just the end token. Null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input gives an empty result. A model trained on no texts
    scores 0.
    """
    texts = frames.keyed_texts(docs)
    totals = model.totals
    smoothed_args = partial(_score_smoothed, totals), "n_tokens bigint, score double"
    scores = model.filter.rate_texts(
        texts, Lookup(totals.rules.order, probe_levels, *smoothed_args)
    )
    if baseline:
        add_one_lookup = Lookup(
            1, exact_counts, partial(_score_add_one, totals), _BASELINE_SCHEMA
        )
        base_scores = model.token_counts.rate_texts(
            texts, add_one_lookup
        ).dropDuplicates(["key"])
        scores = frames.store(base_scores).joined_to(scores, "key")
    perplexity = F.pow(10, -col("score") / col("n_tokens")).alias("perplexity")
    return scores.select(
        "key.doc_id", "n_tokens", *scores.columns[3:], "score", perplexity
    )


def _count_ngrams(rules: NgramConfig, batches: Batches) -> Iterator[Pairs]:
    buffer: list[np.ndarray] = []
    for chunk in W.chunks(batches):
        buffer += iter_ngram_keys(chunk["text"], rules.order)
        if sum(map(len, buffer)) >= _KEYS_PER_BATCH:
            key_counts = np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
            yield key_counts
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _build_shards(
    rules: NgramConfig, total: int, batches: Batches
) -> Iterator[Sequence]:
    for keys, counts in map(unpack, W.align_batches_to_groups(batches, "target")):
        sort_order = np.argsort(keys)
        starts = W.run_starts(keys[sort_order])
        keys = keys[sort_order[starts]]
        counts = np.add.reduceat(counts[sort_order], starts)
        shards = count_filter.build_filter(keys, counts, total, rules.bits_per_entry)
        keys, counts = keys[is_unigram := is_token(keys)], counts[is_unigram]
        table = count_filter.build_table(keys, counts, shards)
        n_tokens = np.diff(W.counts_to_offsets(counts)[table.bounds // 2])
        yield shards.numbers, shards.contents(), table.contents(), n_tokens


def _score_smoothed(
    totals: TokenTotals, ngrams: Ngrams, levels: np.ndarray
) -> Sequence[np.ndarray]:
    weight = totals.rules.weight
    counts = np.minimum(
        count_filter.expected_counts(levels[ngrams.codes]), totals.tokens
    )
    probs = (counts + 1) / (totals.tokens + totals.vocabulary + 1)
    for ends, slots in ngrams.longer:
        # Cap each n-gram's count by its prefix and suffix counts to correct most false positives.
        context_counts = counts[ends - 1]
        ngram_counts = np.minimum(
            count_filter.expected_counts(levels[slots]), counts[ends]
        )
        counts[ends] = ngram_counts = np.minimum(ngram_counts, context_counts)
        smoothed = (
            weight * ngram_counts / np.maximum(context_counts, 1)
            + (1 - weight) * probs[ends]
        )
        probs[ends] = np.where(context_counts > 0, smoothed, probs[ends])
    return ngrams.n_tokens, ngrams.sums_by_text(np.log10(probs))


def _score_add_one(
    totals: TokenTotals, ngrams: Ngrams, counts: np.ndarray
) -> Sequence[np.ndarray]:
    log_probs = np.log10((counts + 1) / (totals.tokens + totals.vocabulary + 1))
    return [
        ngrams.sums_by_text(values[ngrams.codes])
        for values in (np.sign(counts), log_probs)
    ]
