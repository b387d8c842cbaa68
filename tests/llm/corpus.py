"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.operators.lookup import BROADCAST_SETTING
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

NO_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 3,
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row kept n_words count node root component_id tile spans contaminated fit start "
    "rate copies posteriors n_tokens score digest host listed a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COMMON_WORDS = {
    "en": "the of and to a in is that it was".split(),
    "de": "der die und in den von zu das mit sich".split(),
    "fr": "de la le et les des en un du une".split(),
    "es": "de la que el en y los del se las".split(),
}
_SYLLABLES = {
    "en": "th er on an re ing ed st ly ou".split(),
    "de": "sch ein ung keit ver ü ä ch be ge".split(),
    "fr": "é eau oi ment è ier aux ç tre vi".split(),
    "es": "ción ñ os as ado ez rr ll mi ja".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate sentences totaling ``num_words`` words: about a third common, the rest synthetic."""
    rng, words = random.Random(f"{seed}"), []
    for _ in range(num_words):
        if rng.random() < 1 / 3:
            word = rng.choices(
                _COMMON_WORDS[lang], [1 / rank for rank in range(1, 11)]
            )[0]
        else:
            word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.08)
        )
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty, unusual and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, None),
        (9002, "", "en"),
        (9003, " \t\n\r\x0b\x0c", "en"),
        (9004, "x", "en"),
        (
            9005,
            "É é\u00a0É İ ß \U0001f600\x00 \u2003日本語 \x85 \x1c\x1f. A\u0301",
            "fr",
        ),
        (9006, generate_text("long", 30_000), "en"),
        (9007, "z" * 300_000, "en"),
        (9008, "la " * 3000, None),
        (None, generate_text("nameless", 90), "en"),
        (None, None, None),
        (9009, generate_text("twice", 80), "en"),
        (9009, generate_text("twice", 80), "en"),
        (9010, generate_text("one id", 70), "en"),
        (9010, generate_text("two texts", 75), "en"),
        (-(2**63), generate_text("least id", 60), "en"),
        (2**63 - 1, generate_text("greatest id", 60), "en"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_cols = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return create_df(spark, rows, schema).repartition(3).select("*", *extra_cols)
