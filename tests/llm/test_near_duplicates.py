"""Tests for MinHash near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import minhash, near_duplicates, queries
from starsift.llm.components import connected_components
from starsift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starsift.llm.prefix_filter import prefix_buckets
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    documents,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, create_df


def build_union_find(edges):
    parent = {}

    def find_root(node):
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return find_root


def shingles(text):
    words = split_on_whitespace(lowercase_ascii(text))
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def is_similar(a, b):
    return 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and (
        7 * len(a & b) >= 3 * (len(a) + len(b))
    )


def brute_force_near_duplicates(rows):
    shingled = [(row[0], shingles(row[1])) for row in rows]
    candidates = [
        (doc_id, ngrams) for doc_id, ngrams in shingled if ngrams and doc_id is not None
    ]
    find_root = build_union_find(
        (i, j) for (i, a), (j, b) in combinations(candidates, 2) if is_similar(a, b)
    )
    return [
        (doc_id, len(ngrams), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, ngrams in shingled
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_corpus():
    rng = random.Random(1)
    base = generate_text("base", 150)
    chain_words = generate_text("chain", 400).split()
    numbered = [f"w{i}" for i in range(104)]
    texts = [apply_random_edits(base, rng.randint(1, 4), rng) for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 11)]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(i, 25)}" for i in range(30)
    ]
    texts += [generate_text("copy", 40)] * 20 + [
        generate_text("copy", 40).upper().replace(" ", " \n\t")
    ]
    texts += [" ".join(numbered), " ".join(numbered[:79]), " ".join(numbered[26:])]
    texts += ["a b", "A  b", "a b c", "b a", "É", "é", "la la la la la", "la la la la"]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, base), (9010, base), *make_edge_case_documents()]


def test_clusters_match_brute_force(spark):
    rows = make_corpus()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_near_duplicates(rows)
    )


def test_clusters_match_brute_force_with_split_buckets_and_no_broadcast(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 3)
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_SHINGLE", 0)
    rows = make_corpus()
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_near_duplicates(rows)
    )


def test_skips_pairwise_comparison_of_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    tile_row_counts = []
    make_tiles = near_duplicates._tiles_by_bucket

    def make_tiles_spy(members):
        tile_row_counts.append(make_tiles(members).count())
        return make_tiles(members)

    monkeypatch.setattr(near_duplicates, "_tiles_by_bucket", make_tiles_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", 1)
    unique_suffixes = [" ".join(f"w{i}.{j}" for j in range(24)) for i in range(1500)]
    rows = [
        (i, f"{generate_text('passage', 100)} {words}")
        for i, words in enumerate(unique_suffixes)
    ]
    rows += [(5000 + i, f"{text} again") for i, text in rows[:300]]
    result_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result_df, [(doc_id, doc_id % 5000) for doc_id, _ in rows])
    assert tile_row_counts[0] < len(rows)


def test_clusters_templated_pages_exactly_with_few_comparisons(spark, monkeypatch):
    pair_counts = []
    with_texts = near_duplicates._with_texts

    def with_texts_spy(candidates, texts):
        if "partners" in candidates.rows.columns:
            pair_counts.append(
                candidates.rows.selectExpr("sum(size(partners))").first()[0]
            )
        return with_texts(candidates, texts)

    monkeypatch.setattr(near_duplicates, "_with_texts", with_texts_spy)
    rng = random.Random(5)
    header = " ".join(f"head{i}" for i in range(150))
    blocks = [" ".join(f"b{block}.{i}" for i in range(10)) for block in range(400)]
    pages = [" ".join([header, *rng.sample(blocks, 4)]) for _ in range(4000)]
    result_df = find_near_duplicates(documents(spark, enumerate(pages)))

    # Every page has 186 shingles, 146 from the header, so a match needs 14 more in common.
    body_shingles = [shingles(page) - shingles(header) for page in pages]
    edges = [
        (i, j)
        for i, j in combinations(range(4000), 2)
        if len(body_shingles[i] & body_shingles[j]) >= 14
    ]
    assert len(edges) > 500 and all(
        is_similar(*(shingles(pages[i]) for i in edge)) for edge in edges
    )
    find_root = build_union_find(edges)
    assert_same_rows(
        result_df, [(i, 186, find_root(i), find_root(i) == i) for i in range(4000)]
    )
    *sweep_counts, search_count = pair_counts
    assert (
        len(sweep_counts) <= 2
        and max(sweep_counts) < 4000 * near_duplicates.BLOCK_DOCUMENTS / 2
    )
    assert search_count < 0.02 * math.comb(4000, 2)


def test_similar_sets_of_any_size_share_prefix_bucket_where_one_is_active(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    weights = [rank**-1.5 for rank in range(1, 41)]
    word_sets = [
        set(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(600)
    ]
    rows = [
        (i, i // 2, len(word_set), " ".join(word_set))
        for i, word_set in enumerate(word_sets)
    ]
    df = create_df(
        spark,
        rows,
        "sketch_id bigint, component bigint, n_shingles bigint, text string",
    )
    is_passive = [{} for _ in word_sets]
    for row in prefix_buckets(df, df.drop("text"), minhash.MinHashConfig(1)).collect():
        is_passive[row.sketch_id][row.bucket] = row.passive

    edges = [
        (i, j)
        for i, j in combinations(range(600), 2)
        if is_similar(word_sets[i], word_sets[j])
    ]
    assert len(edges) > 100
    for i, j in ((i, j) for i, j in edges if i // 2 != j // 2):
        assert not all(
            is_passive[i][bucket] and is_passive[j][bucket]
            for bucket in is_passive[i].keys() & is_passive[j].keys()
        )


def test_keeps_one_unchanged_row_per_cluster(spark):
    rows = [
        (3, generate_text(1, 90)),
        (2, generate_text(1, 88)),
        (4, generate_text(1, 90)),
        *make_edge_case_documents(),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {row[:2] for row in rows if row[0] not in (3, 4)}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, typical_folder):
    expected = brute_force_near_duplicates(
        spark.read.parquet(f"{typical_folder}/documents.parquet").collect()
    )
    assert max(Counter(row[2] for row in expected).values()) > 2
    assert_same_rows(queries.near_duplicates(spark, typical_folder), expected)


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(f"{pair}w{i}" for i in range(n))
        for pair in range(400)
        for n in (104, 79)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts), 5), 240)
    agreement = (signatures[::2] == signatures[1::2]).mean(1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.005)
    assert agreement.std() == pytest.approx(np.sqrt(0.75 * 0.25 / 240), rel=0.15)


def test_connected_components_handles_path_star_and_degenerate_edges(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (7, 7),
        (-5, 950),
    ]
    components = connected_components(
        create_df(spark, [*edges, edges[0], (None, 3)], "a bigint, b bigint")
    )
    find_root = build_union_find(edges)
    nodes = {node for edge in edges for node in edge}
    assert_same_rows(
        components.rows,
        [(node, find_root(node)) for node in nodes if find_root(node) != node],
    )
