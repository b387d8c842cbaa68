"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re

import pytest

from starsift.llm import queries
from starsift.llm.decontamination import (
    WinnowingConfig,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    documents,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(docs, items):
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_window = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            item_ids_by_window.setdefault(words[i : i + 13], set()).add(item_id)
    window_lengths = set(map(len, item_ids_by_window))
    for doc_id, text, *_ in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in window_lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in item_ids_by_window:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_window[words[i : i + length]] - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def make_corpus():
    rng = random.Random(5)
    passage = generate_text("item", 40).split()

    def generate_yes_no_text(num_words):
        return " ".join(rng.choices(["yes", "no"], k=num_words))

    items = [
        (1, " ".join(passage)),
        (10, " ".join(passage[20:] + ["more"] * 9)),
        (2, "Red-Fox!"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, "nameless item text"),
        (5, "la " * 20),
        items[0],
    ]
    items += [(6, generate_text("short", 11)), (7, "é\u00a0É")]
    items += [(20 + i, generate_yes_no_text(25)) for i in range(9)]
    docs = [
        (1, f"{generate_text(1, 247)} {' '.join(passage[3:16])}"),
        (2, f"{generate_text(2, 248)} {' '.join(passage[3:16])}"),
        (3, f"{' '.join(passage[3:15])} {generate_text(3, 20)}"),
        (4, "--".join(passage).upper()),
        (5, "a red fox, RED_FOX and nameless item text"),
        (6, f"{generate_text(6, 5)} {generate_text('short', 11)}"),
        (7, generate_text("short", 10)),
        (None, " ".join(passage)),
        (9010, " ".join(passage)),
        *((20 + i, generate_yes_no_text(300)) for i in range(12)),
    ]
    return docs + make_edge_case_documents(), items


@pytest.mark.parametrize(
    "settings, gram", [({}, 8), (NO_BROADCAST_SETTINGS, 3)], ids=["usual", "shuffled"]
)
def test_finds_all_matching_windows(spark, configure, settings, gram):
    configure(settings)
    docs, items = make_corpus()
    input_dfs = documents(spark, docs), documents(spark, items, ITEMS_SCHEMA)
    results = find_contamination(*input_dfs, WinnowingConfig(gram=gram)).collect()
    assert_same_rows(
        [(*row[:3], *row[4:]) for row in results],
        brute_force_contamination(docs, items),
    )
    rows_by_id = {row.doc_id: row for row in results}
    assert rows_by_id[1].contaminated and not rows_by_id[2].contaminated
    assert rows_by_id[5].spans == [(1, 5), (6, 9)]


def test_decontaminate_preserves_clean_rows_and_schema(spark):
    docs, items = make_corpus()
    docs_df = documents(spark, docs)
    clean_df = decontaminate(docs_df, documents(spark, items, ITEMS_SCHEMA))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        row[:2]
        for row, result in zip(docs, brute_force_contamination(docs, items))
        if not result[-1]
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "some words")]
    assert (
        find_contamination(
            documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
    )
    assert result_df.collect() == [(1, 2, 0, [], [], False)]


def test_contamination_query_hashes_matched_item_ids(spark, typical_folder):
    docs, items = (
        spark.read.parquet(f"{typical_folder}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (*row[:3], len(row[3]), hash_item_ids(row[3]), row[4])
        for row in brute_force_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.contamination(spark, typical_folder), expected)
