"""Staged sentiment job: train a model, compute class scores, predict, and report accuracy."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.models import MODEL_TABLES, load_model, save_model
from starsift.operators import corpus, naive_bayes
from starsift.operators.evaluation import accuracy
from starsift.operators.naive_bayes import Model
from starsift.operators.profiles import PRESENCE, Profile
from starsift.sources.store import Replace, TableStore
from starsift.sources.tables import fingerprint_files, read_reviews

_log = logging.getLogger(__name__)

STAGES = ("model", "scores", "predictions")


class PresenceJob:
    """Trains on one Parquet input, predicts on another, and persists each stage's output.

    Each table is committed with a fingerprint of its input files and profile. A resumed run reuses
    a table only if the fingerprint still matches, so it never picks up a partially written table
    or one built from different inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        train_path: str,
        test_path: str,
        output: str,
        profile: Profile = PRESENCE,
    ):
        self.store = TableStore(spark, output)
        self._profile = profile
        self._reviews = {
            mode: corpus.prepare_reviews(read_reviews(spark, path), profile)
            for mode, path in zip(corpus.MODES, (train_path, test_path))
        }
        self._model_source = _compute_fingerprint(
            profile, fingerprint_files(spark, train_path)
        )
        self._scores_source = _compute_fingerprint(
            self._model_source, fingerprint_files(spark, test_path)
        )
        self._model: Model | None = None

    def register_views(self) -> None:
        """Register ``<mode>_reviews``, ``<mode>_words`` and ``<mode>_bag_of_words`` temp views."""
        for mode, reviews in self._reviews.items():
            views = {
                "reviews": reviews.selectExpr(
                    "review_id", "text AS review_text", "label AS score"
                ),
                "words": corpus.explode_words(reviews, self._profile.stopwords),
                "bag_of_words": corpus.bag_of_words(reviews, self._profile.stopwords),
            }
            for name, view in views.items():
                view.createOrReplaceTempView(f"{mode}_{name}")

    def run(self, resume: bool = False, until: str = STAGES[-1]) -> list[str]:
        """Run the stages up to and including ``until``, and return the names of those built.

        With ``resume``, stages whose tables are up to date are skipped.
        """
        stages = {
            "model": (self._train, self._model_source, MODEL_TABLES),
            "scores": (self._score, self._scores_source, ["scores"]),
            "predictions": (self._decide, self._scores_source, ["predictions"]),
        }
        built_stages = []
        for stage in STAGES[: STAGES.index(until) + 1]:
            build, fingerprint, tables = stages[stage]
            if resume and self.store.made_from(fingerprint, *tables):
                _log.info("reusing the stored %s", stage)
                continue
            build()
            built_stages.append(stage)
        return built_stages

    def predictions(self) -> DataFrame:
        """Return the stored predictions: ``review_id, actual_score, predicted_score``."""
        return self.store.read("predictions")

    def _train(self) -> None:
        self._model = naive_bayes.train(self._reviews["train"], self._profile)
        save_model(self._model, self.store, self._model_source)

    def _score(self) -> None:
        model = self._model or load_model(self.store)
        test_df = self._reviews["test"].withColumnRenamed("label", "actual_score")
        scores = model.score(test_df, keep=["review_id", "actual_score"]).drop(
            "scored_words"
        )
        self.store.commit(Replace("scores", scores, self._scores_source))

    def _decide(self) -> None:
        prediction_col = naive_bayes.predicted_class(self._profile).alias(
            "predicted_score"
        )
        predictions = self.store.read("scores").select(
            "review_id", "actual_score", prediction_col
        )
        self.store.commit(Replace("predictions", predictions, self._scores_source))


def run_presence_job(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    resume: bool = False,
) -> DataFrame:
    """Run the whole job and report the accuracy of the stored predictions."""
    job = PresenceJob(spark, train_path, test_path, output)
    job.register_views()
    job.run(resume)
    return accuracy(job.predictions())


def _compute_fingerprint(*sources: object) -> str:
    return hashlib.sha256(repr(sources).encode()).hexdigest()
