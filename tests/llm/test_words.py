"""Tests for splitting and hashing words in batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import words as W
from tests.llm.corpus import lowercase_ascii, split_on_whitespace

TEXTS = st.lists(st.none() | st.text("abAB \n\x00é", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    words = W.Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_on_whitespace(lowercase_ascii(text)) for text in texts]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    pairs = set(
        zip(sum(expected, []), words.hashes(fold_case=True).tolist(), strict=True)
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 12))
def test_sliding_argmin_returns_first_minimum(values, window_size):
    expected = [
        i + np.argmin(values[i : i + window_size])
        for i in range(len(values) - window_size + 1)
    ]
    assert W.sliding_argmin(np.array(values), window_size).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    keys_per_batch = [
        batch["key"].to_pylist() for batch in W.align_batches_to_groups(batches, "key")
    ]
    assert all(keys_per_batch) and sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 50))
def test_chunks_contain_each_row_exactly_once(texts, chunk_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert (
        sum((chunk["text"].to_pylist() for chunk in W.chunks([batch], chunk_size)), [])
        == texts
    )
