"""Exact round-trip tests for token files, compared with tokenizing each full text."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import encoding, files, pfor, queries
from starsift.llm.token_files import TokenFile, read_token_files, write_token_files
from starsift.llm.words import counts_to_offsets
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aZ9 \n\t.,'sé\u00a0\u2003\x85\x1f日😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    " the",
    "à",
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(Path(tokenizer_path()).read_text("utf-8"))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9) | st.integers(0, 2**32 - 1), st.integers(1, 70))
    ),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trip(runs, percentile):
    values = np.array(
        [value for value, length in runs for _ in range(length)], np.uint32
    )
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, counts_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] += 60_000
    header_bytes = 7
    plane_bytes = 3 * 16
    exception_bytes = 2 * (1 + 2)
    assert pfor.encode(values)[1].tolist() == [
        header_bytes + plane_bytes + exception_bytes
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [ids_of(text) for text in texts]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


def test_encoder_handles_cache_eviction_and_slot_collisions(monkeypatch, ids_of):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(encoding, "_SLOTS", 16)
    small_cache_encoder = encoding.Encoder(Path(tokenizer_path()).read_text("utf-8"))
    for text in (generate_text(seed % 3, 100) for seed in range(9)):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    text = generate_text(1, 40)
    ids, _ = encoding.Encoder(tokenizer_json).encode(pa.array([text, None]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, configure, tmp_path, ids_of
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        *((7 * i % 61, generate_text(i, 3 * i)) for i in range(60)),
        *make_edge_case_documents(),
    ]
    folder = str(tmp_path / "token files")
    manifest_df = write_token_files(
        documents(spark, rows), folder, tokenizer_path(), 2, 90, 300
    )
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*ids_of(text), 2]) for doc_id, text, *_ in rows]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual[2:]] == sorted(
        i for i, _ in expected if i is not None
    )
    assert [row.start for row in actual] == counts_to_offsets(
        [len(row.ids) for row in actual]
    )[:-1].tolist()

    entries = manifest_df.collect()
    token_stream = [i for row in actual for i in row.ids]
    assert len(entries) > 8
    largest = max(entries, key=lambda entry: entry.n_tokens)
    with files.open_file(f"{folder}/{largest.file}") as file:
        assert (
            TokenFile(file).read(1000, 1300).tolist()
            == token_stream[largest.start :][1000:1300]
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), folder, tokenizer_path(), 2)


def test_checksums_match_crc32_of_token_ids(spark, ids_of):
    ids = np.array([*ids_of("Hello, world."), 2], "<u4")
    checksums_df = queries.token_checksums(
        documents(spark, [(5, "Hello, world."), (4, None)])
    )
    assert_same_rows(
        checksums_df,
        [(4, 0, 1, zlib.crc32(ids[-1:])), (5, 1, len(ids), zlib.crc32(ids))],
    )


def test_token_checksums_handles_empty_input(spark):
    assert queries.token_checksums(documents(spark, [])).collect() == []


def test_token_ids_query_matches_tokenizer(spark, tiny_folder, ids_of):
    expected, start = [], 0
    for row in sorted(spark.read.parquet(f"{tiny_folder}/documents.parquet").collect()):
        ids = np.array([*ids_of(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(queries.token_ids(spark, tiny_folder), expected)
