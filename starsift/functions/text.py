"""Tokenizer built from native Spark expressions, shared by the DataFrame API and SQL.

A token is a maximal run of ``a-z`` in the lower-cased text that may contain single internal ASCII
apostrophes: ``rock'n'roll`` is one token, ``well-done`` two. A word is a token that is not a
stopword. Null text has no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from starsift.functions import sql

# English pronouns, auxiliaries, articles, conjunctions and prepositions. Negations are not listed.
STOPWORDS = tuple("""
    a about above after against am an and are as at be because been before being below between but
    by did do does doing down during for from had has have having he her hers herself him himself
    his i if in into is it its itself me my myself of off on or our ours ourselves out over she
    that the their theirs them themselves these they this those through to under until up was we
    were what which while who whom with you your yours yourself
    """.split())

# The stopwords of each classifier profile: the frequency profile treats "herself" as a word.
STOP_LISTS = {
    "presence": STOPWORDS,
    "frequency": tuple(word for word in STOPWORDS if word != "herself"),
}

# Possessive quantifiers prevent a JVM stack overflow on tokens with thousands of apostrophes.
TOKEN_PATTERN = "[a-z]++(?:'[a-z]++)*+"
_PLAIN_TOKEN = "[a-z]+(?:'[a-z]+)*"


def tokens(column: str) -> Column:
    """Tokenize a text column, preserving order and duplicates."""
    return expr(_tokens_sql(column))


def words(column: str, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Tokenize a text column and remove stopwords, preserving order and duplicates."""
    return expr(_words_sql(column, stopwords))


def is_word(column: str, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Check that the single token in ``column`` is not a stopword.

    Exploding ``tokens`` and filtering on this predicate supports codegen; exploding ``words`` does
    not, because Spark interprets array lambdas.
    """
    return expr(sql.not_in(column, stopwords))


def has_word(column: str, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Check whether a text contains a non-stopword. Never null; stops at the first match."""
    token_start = "(?<![a-z])(?<![a-z]')"
    alternatives = "|".join(
        re.escape(w) for w in stopwords if re.fullmatch(_PLAIN_TOKEN, w)
    )
    stopword_lookahead = f"(?!(?:{alternatives})(?!'?[a-z]))" if alternatives else ""
    pattern = f"(?=[a-z]){token_start}{stopword_lookahead}"
    return expr(f"{_lowered_sql(column)} RLIKE {sql.string(pattern)}")


def word_pairs(column: str) -> Column:
    """Build space-separated bigrams from an array of words."""
    array = sql.identifier(column)
    return expr(
        f"transform(slice({array}, 2, size({array})), (next, i) -> concat({array}[i], ' ', next))"
    )


def register_tokenizer(spark: SparkSession, name: str = "clean_text") -> None:
    """Create or replace the SQL function ``name(text [, profile])``, which returns the words.

    ``profile`` is ``'presence'`` (the default) or ``'frequency'``. The function is inlined into
    the calling query, so it runs entirely in the JVM. Select its result before exploding it: Spark
    does not accept a SQL function as the direct argument of a generator.
    """
    when_clauses = " ".join(
        f"WHEN {sql.string(profile)} THEN {sql.not_in('token', stopwords)}"
        for profile, stopwords in STOP_LISTS.items()
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {sql.identifier(name)}(
            raw_text STRING, profile STRING DEFAULT 'presence')
        RETURNS ARRAY<STRING>
        RETURN filter(
            {_tokens_sql("raw_text")},
            token -> CASE profile {when_clauses} ELSE raise_error('unknown stopword profile') END)
        """)


def _lowered_sql(column: str) -> str:
    return f"lower(coalesce({sql.identifier(column)}, ''))"


def _tokens_sql(column: str) -> str:
    return f"regexp_extract_all({_lowered_sql(column)}, {sql.string(TOKEN_PATTERN)}, 0)"


def _words_sql(column: str, stopwords: Sequence[str]) -> str:
    return f"filter({_tokens_sql(column)}, token -> {sql.not_in('token', stopwords)})"
