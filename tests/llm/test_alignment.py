"""Test token alignment against a brute-force reference built from both tokenizers' encodings."""

import hashlib
import random
import tracemalloc
from collections import Counter
from functools import cache
from itertools import accumulate, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm import alignment, queries
from starsift.llm.alignment import align_tokenizers, label_groups
from starsift.llm.queries import OTHER_TOKENIZER_FILE, tokenizer_path
from starsift.llm.spelled_tokens import TokenizerFile
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [*"aZ9 \n\t.,'é\xa0\x85\x00日😀\N{IDEOGRAPHIC SPACE}한क", "  ", "ing"]
FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>"]

ROWS = [
    *(
        (i, generate_text(i, 30 + i, lang))
        for i, lang in enumerate(["en", "de", "fr", "es"] * 5)
    ),
    *(
        (100 + i, "".join(random.Random(i).choices(FRAGMENTS, k=i % 20)))
        for i in range(300)
    ),
    (
        499,
        " ".join(
            "".join(letters) for letters in product("bcdlst", "aeiou", "nrst", "aeioy")
        ),
    ),
    (500, "a ▁ is spelled as a space by one side"),
    (501, " " * 100),
    *make_edge_case_documents(),
]


def paths():
    return tokenizer_path(), tokenizer_path(OTHER_TOKENIZER_FILE)


@cache
def tokenizers():
    a = Tokenizer.from_file(paths()[0])
    b = SentencePieceProcessor(paths()[1])
    a.encode_special_tokens = True
    return a, b


def get_alignment_groups(text):
    """Return both tokenizers' token IDs for each alignment group."""
    if not text or "▁" in text:
        return []
    a, b = tokenizers()
    encoding = a.encode(f" {text}", add_special_tokens=False)
    ids_b = b.encode(text)
    pieces = (b.id_to_piece(token_id).replace("▁", " ").encode() for token_id in ids_b)
    sizes_b = [
        1 if b.is_byte(token_id) else len(piece)
        for token_id, piece in zip(ids_b, pieces)
    ]
    end_offsets = list(accumulate(map(len, encoding.tokens))), list(accumulate(sizes_b))
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups_by_side = ([[]], [[]])
    for groups, ids, token_ends in zip(
        groups_by_side, (encoding.ids, ids_b), end_offsets
    ):
        for token_id, end in zip(ids, token_ends):
            groups[-1].append(token_id)
            if end in shared_boundaries:
                groups.append([])
    return list(zip(*groups_by_side))[:-1]


def brute_force_alignment(rows):
    doc_groups = [(row[0], get_alignment_groups(row[1])) for row in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    pairs = [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]
    agreement = []
    for doc_id, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best_links = sum(counts[link] == max_counts[link[1]] for link in links)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        total = sum(map(counts.get, links))
        agreement.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                num_best_links,
                total,
                serialized,
            )
        )
    return pairs, agreement


def build_stored_batches(rows):
    prefixed_texts = pa.array(
        [f" {text}" if text else None for _, text, *_ in rows], pa.string()
    )
    batch = pa.record_batch(
        {"doc_id": [row[0] for row in rows], "text": prefixed_texts}
    )
    column_names = [
        field.split()[0] for field in alignment._ALIGNMENT_SCHEMA.split(",")
    ]
    aligned_batches = alignment._align_batches(
        list(map(TokenizerFile.read, paths())), [batch]
    )
    return [pa.record_batch(columns, column_names) for columns in aligned_batches]


def rate_links_locally(batches, pairs):
    counts = SimpleNamespace(value=pa.table(list(map(list, zip(*pairs))), list("abcd")))
    return list(alignment._score_links(counts, batches))


@pytest.fixture(scope="module")
def aligned(spark):
    return align_tokenizers(documents(spark, ROWS), *paths())


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)))
def test_group_label_counts_preceding_shared_boundaries(ends_a, ends_b):
    sides = sorted(ends_a | {60}), sorted(ends_b | {60})
    expected = [
        [sum(boundary < end for boundary in ends_a & ends_b) for end in side]
        for side in sides
    ]
    assert [
        labels.tolist() for labels in label_groups(*map(np.array, sides))
    ] == expected


def test_long_overlap_chain_forms_single_group():
    even_offsets = np.arange(2, 1_000_001, 2)
    assert not any(
        labels.any()
        for labels in label_groups(
            even_offsets, np.append(even_offsets - 1, even_offsets[-1])
        )
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(texts):
    prefixed_texts = pa.array([f" {text}" for text in texts], pa.string())
    ids, counts = TokenizerFile.read(paths()[1]).load().encode(prefixed_texts)
    expected = tokenizers()[1].encode(texts)
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize(
    ("stretch_bytes", "stretch_groups"), [(1, 1), (40, 7), (700, 300)]
)
def test_results_are_independent_of_chunk_size(
    monkeypatch, stretch_bytes, stretch_groups
):
    monkeypatch.setattr(alignment, "STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(alignment, "STRETCH_GROUPS", stretch_groups)
    rng = random.Random(stretch_bytes)
    texts = ["".join(rng.choices([*FRAGMENTS, *" " * 8], k=40)) for _ in range(20)]
    texts += [
        None,
        "",
        "a ",
        generate_text(1, 200, "fr"),
        f"{generate_text(2, 200)} ▁ spoils the whole text",
        "b",
    ]
    rows = list(enumerate(texts))
    (pairs, agreement), batches, counts = (
        brute_force_alignment(rows),
        build_stored_batches(rows),
        Counter(),
    )
    for a_ids, b_ids, partial_counts in alignment._count_links(batches):
        counts.update(dict(zip(zip(a_ids, b_ids), partial_counts)))
    assert counts == {(a_id, b_id): count for a_id, b_id, count, _ in pairs}
    scored_batches = (
        map(pa.array, columns) for columns in rate_links_locally(batches, pairs)
    )
    assert [
        row
        for columns in scored_batches
        for row in zip(*(c.to_pylist() for c in columns))
    ] == agreement


def test_peak_memory_is_bounded_for_long_text():
    passage = generate_text("long", 2000)
    pairs, [(_, *passage_metrics, _)] = brute_force_alignment([(0, passage)])
    rate_links_locally(build_stored_batches([(0, passage)]), pairs)
    text = " ".join([passage] * 800)
    tracemalloc.start()
    try:
        [(_, *metrics, _)] = rate_links_locally(
            build_stored_batches([(0, text)]), pairs
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.ravel(metrics).tolist() == [800 * metric for metric in passage_metrics]
    assert peak_bytes < 15 * len(text)


def test_link_counts_and_agreement_match_brute_force(aligned):
    pairs, agreement = brute_force_alignment(ROWS)
    assert (
        max(Counter(b_id for _, b_id, _, is_best in pairs if is_best).values()) > 1
    ), "a tie"
    assert_same_rows(aligned.link_counts(), pairs)
    assert_same_rows(aligned.agreement(), agreement)


def test_token_groups_are_independent_of_tokenizer_order(spark, aligned):
    def flatten_groups(groups, side):
        tokens = [
            (token_id, label)
            for label, group in enumerate(groups)
            for token_id in group[side]
        ]
        return [token_id for token_id, _ in tokens], [label for _, label in tokens]

    doc_groups = [(row[0], get_alignment_groups(row[1])) for row in ROWS]
    expected = [
        (doc_id, *flatten_groups(groups, 0), *flatten_groups(groups, 1))
        for doc_id, groups in doc_groups
    ]
    assert_same_rows(aligned.tokens(), expected)
    swapped_df = align_tokenizers(documents(spark, ROWS), *paths()[::-1]).tokens()
    assert_same_rows(
        swapped_df.select("doc_id", "ids_b", "groups_b", "ids_a", "groups_a"), expected
    )


def test_handles_empty_input_and_documents_without_tokens(spark):
    assert align_tokenizers(documents(spark, []), *paths()).agreement().collect() == []
    result = align_tokenizers(
        documents(spark, [(1, None), (2, ""), (3, "▁")]), *paths()
    )
    assert_same_rows(
        result.agreement(), [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokenizers(
            documents(spark, []), tokenizer_path("word_bpe_49k.json"), paths()[1]
        )


def test_token_alignment_query_matches_brute_force(spark, tiny_folder):
    _, agreement = brute_force_alignment(
        spark.read.parquet(f"{tiny_folder}/documents.parquet").collect()
    )
    expected = [
        (*row, hashlib.sha256(serialized.encode()).hexdigest())
        for *row, serialized in agreement
    ]
    assert_same_rows(queries.token_alignment(spark, tiny_folder), expected)
