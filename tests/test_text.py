"""Tests for all tokenizer variants, using synthetic text."""

from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starsift import PRESENCE, STOPWORDS, bag_of_words, register_tokenizer, tokenize
from starsift.functions import text
from starsift.operators.counting import REVIEW_SENTINEL, count_words
from tests.support import assert_same_rows, create_df

EXAMPLES = {
    "The SOUP was cold; we left.": "soup cold left",
    "she's she' 'she": "she's",
    "Rock'n'roll isn't 'dead'": "rock'n'roll isn't dead",
    "x''y": "x y",
    "it’s café 5star": "s caf star",
    "well-done": "well done",
    "not good not good": "not good not good",
    "İx Kind": "x kind",
    "one\\ntwo\tthree\nfour": "one ntwo three four",
    "the 123 !!!": "",
    "herself": "",
    REVIEW_SENTINEL: "review",
    "": "",
    None: "",
}

PIECES = [
    "a",
    "it",
    "s",
    "the",
    "B",
    "'",
    "'",
    " ",
    " ",
    "-",
    "é",
    "İ",
    "K",
    "’",
    "\n",
    "7",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=9).map("".join)


def reference_tokenize(review: str) -> list[str]:
    """Tokenize character by character, as a regex-free reference implementation."""
    padded = f" {review.lower()} "

    def is_token_char(pos: int) -> bool:
        is_letter = ["a" <= padded[i] <= "z" for i in (pos - 1, pos, pos + 1)]
        return is_letter[1] or (padded[pos] == "'" and is_letter[0] and is_letter[2])

    runs = groupby(range(1, len(padded) - 1), key=is_token_char)
    tokens = ["".join(padded[pos] for pos in run) for is_token, run in runs if is_token]
    return [token for token in tokens if token not in STOPWORDS]


def create_reviews_df(spark, texts):
    return create_df(
        spark, [(review_id, 4, review) for review_id, review in enumerate(texts)]
    )


def test_stopword_lists():
    assert len(set(STOPWORDS)) == 88
    assert set(STOPWORDS) - set(text.STOP_LISTS["frequency"]) == {"herself"}


def test_tokenize_examples(spark):
    tokens_df = tokenize(create_reviews_df(spark, EXAMPLES)).select(
        "text", "words", text.has_word("text")
    )
    assert_same_rows(
        tokens_df, [(review, w.split(), bool(w)) for review, w in EXAMPLES.items()]
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=80, max_size=120))
def test_all_tokenizer_variants_match_reference(spark, texts):
    reviews_df = create_reviews_df(spark, texts)
    expected = [reference_tokenize(review) for review in texts]
    tokens_df = tokenize(reviews_df).select("review_id", "words", text.has_word("text"))
    assert_same_rows(
        tokens_df, [(key, words, bool(words)) for key, words in enumerate(expected)]
    )

    expected_bags = [
        (key, w, n, 4)
        for key, words in enumerate(expected)
        for w, n in Counter(words).items()
    ]
    assert_same_rows(bag_of_words(reviews_df), expected_bags)

    totals = Counter(
        word for words in expected if words for word in [*words, REVIEW_SENTINEL]
    )
    assert_same_rows(
        count_words(reviews_df, PRESENCE), [(word, 0, n) for word, n in totals.items()]
    )


def test_long_texts_and_tokens_are_not_truncated(spark):
    token = "a" + "'b" * 200_000
    bags_df = bag_of_words(
        create_reviews_df(spark, [token, "the good " * 300_000 + "end"])
    )
    assert_same_rows(
        bags_df, [(0, token, 1, 4), (1, "good", 300_000, 4), (1, "end", 1, 4)]
    )


def test_stopwords_with_quotes_and_regex_metacharacters_match_literally(spark):
    profile = replace(PRESENCE, stopwords=("it's", "a.c", "x\\", "(", "two words"))
    counts_df = count_words(
        create_reviews_df(spark, ["It's", "abc", "two words"]), profile
    )
    assert_same_rows(
        counts_df,
        [("abc", 0, 1), ("two", 0, 1), ("words", 0, 1), (REVIEW_SENTINEL, 0, 2)],
    )


def test_word_pairs_returns_bigrams(spark):
    tokens_df = tokenize(
        create_reviews_df(spark, ["not, the good. food", "alone", None])
    )
    expected = [(["not good", "good food"],), ([],), ([],)]
    assert_same_rows(tokens_df.select(text.word_pairs("words")), expected)


def test_sql_tokenizer_replaces_existing_function_and_supports_explode(spark):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION words_of(x STRING) RETURNS INT RETURN 1"
    )
    register_tokenizer(spark, "words_of")
    tokens_df = spark.sql("""
        WITH cleaned AS (SELECT words_of('She did it HERSELF, twice', 'frequency') AS words)
        SELECT explode(words) FROM cleaned
        """)
    assert_same_rows(tokens_df, [("herself",), ("twice",)])
    with pytest.raises(PySparkException, match="unknown stopword profile"):
        spark.sql("SELECT words_of('some text', 'misspelt')").collect()
