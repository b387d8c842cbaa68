"""Tests for sparse suffix array deduplication against a brute-force n-gram index."""

import random
import re

import pytest

from starsift.llm import frames, queries, repeats
from starsift.llm.repeats import remove_repeats
from starsift.llm.suffixes import SuffixSamplingConfig
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    documents,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows

COLUMNS = ("doc_id", "n_words", "n_repeated_words", "n_removed_words", "text")


def brute_force_repeats(docs, length):
    rows = [
        ((key.doc_id is not None, key.doc_id or 0, key.text_hash), key.doc_id, text)
        for key, text in frames.keyed_texts(docs).collect()
    ]

    def enumerate_ngrams(text):
        words = split_on_whitespace(text)
        return enumerate(
            " ".join(words[i : i + length]) for i in range(len(words) - length + 1)
        )

    occurrences = {}
    for sort_key, _, text in rows:
        for start, ngram in enumerate_ngrams(text):
            occurrences.setdefault(ngram, set()).add((sort_key, start))
    for sort_key, doc_id, text in rows:
        repeated, removed = set(), set()
        for start, ngram in enumerate_ngrams(text):
            if len(occurrences[ngram]) > 1:
                repeated.update(range(start, start + length))
            if any(occurrence < (sort_key, start) for occurrence in occurrences[ngram]):
                removed.update(range(start, start + length))
        leading_space, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        deduplicated = leading_space + "".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(repeated), len(removed), text and deduplicated


def test_keeps_only_first_occurrence_of_fifty_word_passages(spark):
    passage = generate_text("passage", 120).split()

    def embed_passage(seed, start, end):
        return (
            seed,
            f"{generate_text(seed, 70)} <{seed} {' '.join(passage[start:end])}\n{seed}> the end",
        )

    rows = [
        embed_passage(5, 0, 120),
        embed_passage(6, 0, 50),
        embed_passage(7, 30, 79),
        embed_passage(3, 60, 120),
    ]
    rows += [
        (8, "\t".join(passage)),
        (9, " ".join(passage).upper()),
        (10, generate_text("self", 60) * 3),
    ]
    docs = documents(
        spark,
        [*rows, (9010, generate_text("nameless", 70)), *make_edge_case_documents()],
    )
    result_rows = remove_repeats(docs).collect()
    assert_same_rows(
        [[row[name] for name in COLUMNS] for row in result_rows],
        brute_force_repeats(docs, 50),
    )
    by_id = {row.doc_id: row for row in result_rows}
    assert (by_id[5].repeated_spans, by_id[5].removed_spans) == (
        [(71, 191)],
        [(131, 191)],
    )
    assert by_id[6].text.endswith("<6 6> the end") and by_id[7].text == rows[2][1]


@pytest.mark.parametrize(
    ("block", "settings"),
    [(2048, {}), (3, NO_BROADCAST_SETTINGS)],
    ids=["whole", "dealt"],
)
def test_dense_overlapping_repeats_match_brute_force(
    spark, configure, monkeypatch, block, settings
):
    configure({**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr(repeats, "BLOCK_SUFFIXES", block)
    rng = random.Random(4)
    rows = [
        (i % 37, " ".join(rng.choices("ab", k=rng.randint(5, 120)))) for i in range(40)
    ]
    docs = documents(spark, [*rows, rows[0], rows[0], (None, rows[1][1])])
    result_df = remove_repeats(docs, SuffixSamplingConfig(min_words=14, prefix_words=5))
    assert_same_rows(result_df.select(*COLUMNS), brute_force_repeats(docs, 14))


def test_query_matches_brute_force(spark, tiny_folder):
    expected = list(
        brute_force_repeats(spark.read.parquet(f"{tiny_folder}/documents.parquet"), 50)
    )
    assert any(n_removed for *_, n_removed, _ in expected)
    assert_same_rows(
        queries.repeated_passages(spark, tiny_folder).select(*COLUMNS), expected
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
