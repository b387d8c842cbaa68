"""Persist a model as four tables and load it for scoring in a later run."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starsift.operators import naive_bayes
from starsift.operators.corpus import with_review_ids
from starsift.operators.counting import REVIEW_SENTINEL
from starsift.operators.lookup import estimate_table_bytes
from starsift.operators.naive_bayes import Model
from starsift.operators.profiles import PRESENCE, Profile
from starsift.sources.scratch import materialize
from starsift.sources.store import Replace, TableStore
from starsift.sources.tables import read_reviews

MODEL_TABLES = ("priors", "class_word_totals", "vocabulary_size", "word_likelihoods")


def model_tables(model: Model) -> dict[str, DataFrame]:
    """Return the four model tables, keyed by name."""
    totals = model.class_word_totals(), model.vocabulary_size()
    return dict(zip(MODEL_TABLES, (model.priors(), *totals, model.word_likelihoods())))


def save_model(model: Model, store: TableStore, source: str | None = None) -> None:
    """Atomically overwrite the model tables, recording the profile with its stopwords and floor."""
    store.commit(
        *(Replace(name, df, source) for name, df in model_tables(model).items()),
        notes={"profile": asdict(model.profile), "model_by": model.by},
    )


def load_model(store: TableStore) -> Model:
    """Load the stored model for scoring. Raises ``MissingTableError`` if any table is missing."""
    store.require(*MODEL_TABLES)
    profile = Profile(**store.notes["profile"])
    group_columns = tuple(store.notes["model_by"])
    priors = store.read("priors").select(
        *group_columns, "score", lit(REVIEW_SENTINEL), "reviews", "prob_of_score"
    )
    long_df = (
        store.read("word_likelihoods")
        .union(priors)
        .toDF(*group_columns, "score", "word", "n", "p")
    )
    wide_df = materialize(
        long_df.groupBy(*group_columns, "word").agg(
            *(expr(f"sum(IF(score = {c}, n, 0)) AS n_{c}") for c in profile.classes),
            *(expr(f"max(IF(score = {c}, p, NULL)) AS p_{c}") for c in profile.classes),
        )
    )
    return Model(profile, wide_df, estimate_table_bytes(wide_df), group_columns)


def train_model(
    spark: SparkSession, train_path: str, model_path: str, profile: Profile = PRESENCE
) -> TableStore:
    """Train on the Parquet reviews at ``train_path`` and store the model at ``model_path``."""
    store = TableStore(spark, model_path)
    save_model(naive_bayes.train(read_reviews(spark, train_path), profile), store)
    return store


def score_reviews(
    spark: SparkSession, model_path: str, reviews_path: str, output: str
) -> DataFrame:
    """Score reviews with a stored model and overwrite ``predictions``. Labels are not required."""
    model = load_model(TableStore(spark, model_path))
    reviews = with_review_ids(read_reviews(spark, reviews_path, required=["text"]))
    store = TableStore(spark, output)
    store.commit(Replace("predictions", model.predict(reviews).drop("scored_words")))
    return store.read("predictions")
