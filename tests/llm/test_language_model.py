"""Test the Bloom filter language model against a reference that uses exact in-memory counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from starsift.llm import count_filter, exchange, language_model, probing, queries
from starsift.llm.language_model import NgramConfig, score_texts, train_language_model
from starsift.llm.words import mix64
from starsift.llm.workers import broadcast_integers
from starsift.operators.lookup import BROADCAST_SETTING
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    NO_BROADCAST_SETTINGS,
    documents,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, write_parquet_file


def iter_ngrams(text, order):
    tokens = ("", *split_on_whitespace(lowercase_ascii(text)), "")
    for i in range(1, len(tokens)):
        yield [
            tokens[i - context_len : i + 1] for context_len in range(min(order, i + 1))
        ]


def brute_force_scores(train_rows, rows, config):
    counts = Counter(
        g
        for row in train_rows
        for ngrams in iter_ngrams(row[1], config.order)
        for g in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1

    def get_quantized_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    for doc_id, text, *_ in rows:
        exact_counts, score = [], 0.0
        for unigram, *higher_order_ngrams in iter_ngrams(text, config.order):
            prob = (get_quantized_count(unigram) + 1) / smoothed_total
            for ngram in (ngram for ngram in higher_order_ngrams if counts[ngram[:-1]]):
                prob += config.weight * (
                    get_quantized_count(ngram) / get_quantized_count(ngram[:-1]) - prob
                )
            exact_counts.append(counts[unigram])
            score += math.log10(prob)
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in exact_counts
        )
        yield doc_id, len(exact_counts), np.count_nonzero(
            exact_counts
        ).item(), base_score, score


@pytest.mark.parametrize("shards", [1, 100])
def test_filter_never_underestimates_and_rarely_overestimates_levels(shards):
    keys = np.sort(mix64(np.arange(40_000, dtype=np.uint64)).view(np.int64))
    counts = np.random.default_rng(0).zipf(2.0, 20_000)
    bloom_filter = count_filter.build_filter(keys[::2], counts, shards, 10)
    levels = count_filter.probe_levels(bloom_filter, keys)
    exact_counts = count_filter.exact_counts(
        count_filter.build_table(keys[::2], counts, bloom_filter), keys
    )
    expected_counts = np.zeros(40_000, np.int64)
    expected_counts[::2] = counts
    level_errors = levels - np.array(
        [int(count).bit_length() for count in expected_counts]
    )
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.025
    assert exact_counts.tolist() == expected_counts.tolist()


@pytest.mark.parametrize("shards", [32, 28_611, 9_500_000])
def test_exchange_fan_out_stays_bounded_as_shard_count_grows(shards):
    router = exchange.Exchange.to(shards, lambda keys: keys)
    rng = np.random.default_rng(0)
    for hop, span in enumerate([shards, *router.spans[:-1]]):
        keys = rng.integers(span, size=400_000)
        assert (
            sum(len(targets) for targets, *_ in router.pack([(keys, keys)], hop)) <= 256
        )
    assert router.spans[-1] == 1 and len(router.spans) <= 3


@pytest.mark.parametrize(("shards", "fan_out"), [(4, 2), (28_611, 256)])
def test_scores_match_brute_force_with_and_without_broadcast(
    spark, configure, monkeypatch, shards, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    monkeypatch.setattr(probing, "WAVES", 2)
    monkeypatch.setattr(language_model, "_FEWEST_SHARDS", shards)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2 * fan_out})
    train_rows = [
        *((i, generate_text(i % 25, 60)) for i in range(30)),
        *make_edge_case_documents()[::2],
    ]
    rows = [
        *train_rows,
        (50, generate_text(50, 80)),
        (51, generate_text(3, 30).upper()),
        *make_edge_case_documents(),
    ]
    # Use enough bits per entry that the filter has no false positives for these keys.
    config = NgramConfig(order=3, bits_per_entry=2048)
    model = train_language_model(documents(spark, train_rows), config)
    for settings in ({}, NO_BROADCAST_SETTINGS):
        configure(settings)
        scored_df = score_texts(documents(spark, rows), model).drop("perplexity")
        assert_same_rows(scored_df, brute_force_scores(train_rows, rows, config))


def test_live_broadcast_size_stays_within_limit(spark, configure, monkeypatch):
    docs_df = documents(spark, [(i, generate_text(i, 200)) for i in range(20)])
    model = train_language_model(docs_df, NgramConfig(bits_per_entry=50))
    limit = max(model.filter.size, model.token_counts.size)
    broadcasts = []
    live_sizes = []

    def broadcast_spy(spark, data):
        broadcasts.append((broadcast_integers(spark, data), len(data)))
        live_sizes.append(
            sum(
                size
                for broadcast, size in broadcasts
                if broadcast._jbroadcast.isValid()
            )
        )
        return broadcasts[-1][0]

    monkeypatch.setattr(probing, "broadcast_integers", broadcast_spy)
    configure({BROADCAST_SETTING: limit})
    with_baseline_df = score_texts(docs_df, model)
    assert (
        sum(size for _, size in broadcasts) > 1.5 * limit
        and max(live_sizes) < 1.05 * limit
    )
    without_baseline_df = score_texts(docs_df, model, baseline=False)
    assert_same_rows(
        without_baseline_df,
        with_baseline_df.select("doc_id", "n_tokens", "score", "perplexity"),
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, tmp_path):
    rng = random.Random(0)
    phrases = [generate_text(i, 6) for i in range(40)]
    rows = [(i, " ".join(rng.choices(phrases, k=12))) for i in range(80)]
    held_out_ids = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2]
    words = rows[held_out_ids[0]][1].split()
    rows += [
        (held_out_ids[-1], " ".join(rng.sample(words, len(words)))),
        (None, "nameless"),
    ]
    write_parquet_file(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)

    scored_df = queries.language_model_scores(spark, str(tmp_path))
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    train_rows = [row for row in rows if row[0] not in held_out_ids]
    for doc_id, n_tokens, n_known, base_score, score in brute_force_scores(
        train_rows, rows, NgramConfig()
    ):
        row = rows_by_id[doc_id]
        assert row[1:4] == (doc_id in held_out_ids, n_tokens, n_known)
        assert row.train_tokens == sum(len(text.split()) + 1 for _, text in train_rows)
        assert row.base_score == pytest.approx(
            base_score
        ) and row.score == pytest.approx(score, 0.05)
    assert (
        rows_by_id[held_out_ids[0]].perplexity * 5
        < rows_by_id[held_out_ids[-1]].perplexity
    )


@pytest.mark.parametrize("limit", [0, -1])
def test_handles_empty_training_or_scoring_input(spark, configure, limit):
    configure({BROADCAST_SETTING: limit})
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]
