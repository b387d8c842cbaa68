"""Tests that the compiled transducers match the token counts of their source tokenizer."""

import base64
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starsift.llm import queries, state_scan, token_counts
from starsift.llm.queries import tokenizer_path
from starsift.llm.state_scan import transduce
from starsift.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, plan_of

FRAGMENTS = [
    *"aZ9 \n\r\t.,'stmdrvel-é\xa0\N{EM SPACE}\x85\x1f\x00²日😀\N{COMBINING ACUTE ACCENT}",
    *("  ", "'ll", "'re", "<|endoftext|>", "<|endoftext", " the", "ing", "----", "00"),
]
LONG_RUN_TEXTS = [
    "z" * 30_001,
    "-" * 20_003,
    "—" * 9001,
    f"x{'ha' * 9000}",
    "ÃÂ" * 5001,
    " " * 9000 + "a",
]


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_path()).read_text("utf-8")


@pytest.fixture(scope="module")
def counter(definition):
    return TokenCounter(definition)


@pytest.fixture(scope="module")
def tokens_in(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


class ModuloSumTransducer:
    """Emits the running sum of its input modulo 7, so its state depends on every prior symbol."""

    start = padding = 0

    def step(self, states, symbols):
        return ((states + symbols) % 7,) * 2


@pytest.mark.parametrize("length", [1, 63, 64, 65, 129, 5000])
def test_chunked_scan_matches_sequential_scan(length):
    symbols = np.random.default_rng(length).integers(7, size=length)
    states = (3 + np.cumsum(symbols)) % 7
    trace = transduce(ModuloSumTransducer(), symbols, 3)
    assert trace.outputs.ravel()[:length].tolist() == states.tolist()
    assert trace.totals(np.arange(length)).tolist() == np.cumsum(states).tolist()
    assert trace.last_state == states[-1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_counts_match_tokenizer_on_arbitrary_texts(counter, tokens_in, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(tokens_in, texts)
    )


def test_counts_match_tokenizer_on_random_fragments_tokens_and_code_points(
    counter, tokens_in, definition
):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(definition)
    texts = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(5000)]
    texts += [tokenizer.decode(rng.choices(range(50_000), k=8)) for _ in range(1000)]
    texts += [text.replace(" ", "") for text in texts[-1000:]]
    texts += [f"a{chr(code)}1 {chr(code)}!" for code in range(0xE000, 0x32000, 97)]
    texts.append(base64.b64encode(rng.randbytes(9000)).decode())
    assert counter.count(pa.array(texts)).tolist() == list(map(tokens_in, texts))


def test_long_repeated_pattern_needs_few_passes(counter, tokens_in, monkeypatch):
    passes, original_run = [], state_scan._run
    monkeypatch.setattr(
        state_scan, "_run", lambda *args: passes.append(1) or original_run(*args)
    )
    for text in LONG_RUN_TEXTS:
        passes.clear()
        assert counter.count(pa.array([text])).tolist() == [tokens_in(text)]
        assert len(passes) < 40


def test_counts_are_unaffected_by_segment_boundaries_and_state_eviction(
    definition, tokens_in, monkeypatch
):
    monkeypatch.setattr(token_counts, "STRETCH_BYTES", state_scan.CHUNK)
    monkeypatch.setattr(token_counts, "MOST_STATES", 10)
    texts = [
        generate_text(1, 200, "de"),
        "😀" * 99,
        "-" * 777,
        "we'll  'r\n\n " * 70,
        "",
    ]
    assert TokenCounter(definition).count(pa.array(texts)).tolist() == list(
        map(tokens_in, texts)
    )


@pytest.mark.parametrize("seed", range(12))
def test_handles_overlapping_and_unreachable_merges(definition, seed):
    # Build a synthetic vocabulary from random merges over three letters.
    rng = random.Random(seed)
    config = json.loads(definition)
    tokens = list("abc")
    merges = []
    while len(merges) < 30:
        left, right = (
            rng.choice(tokens[: rng.randint(3, len(tokens))]) for _ in range(2)
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append([left, right])
    vocabulary = {
        token: n for n, token in enumerate([*ByteLevel.alphabet(), *tokens[3:]])
    }
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    synthetic_definition = json.dumps(config | {"added_tokens": []})
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 40))) for _ in range(300)]
    expected = list(
        map(len, Tokenizer.from_str(synthetic_definition).encode_batch(texts))
    )
    assert (
        TokenCounter(synthetic_definition).count(pa.array(texts)).tolist() == expected
    )


def test_counts_edge_case_documents_without_truncation_or_shuffle(spark, tokens_in):
    rows = make_edge_case_documents()
    counts_df = count_tokens(documents(spark, rows), tokenizer_path())
    expected = [
        (doc_id, len((text or "").encode()), tokens_in(text))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(counts_df, expected)
    assert (
        plan_of(counts_df).count("Exchange") == 1
    ), "only the one that deals out the test's rows"
    assert count_tokens(documents(spark, []), tokenizer_path()).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tokens_in):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xffb").cast("string"))
    )
    decoded_text = "a\N{REPLACEMENT CHARACTER}b"
    assert count_tokens(malformed_df, tokenizer_path()).collect() == [
        (0, 5, tokens_in(decoded_text))
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_query_matches_tokenizer(spark, typical_folder, tokens_in):
    docs = spark.read.parquet(f"{typical_folder}/documents.parquet").collect()
    sizes = [(row.doc_id, len(row.text.encode()), tokens_in(row.text)) for row in docs]
    expected = [(*row, row[-1] > 512) for row in sizes]
    assert_same_rows(queries.token_counts(spark, typical_folder), expected)
