"""Publish the sentiment tables as plain Parquet directories for consumers without this library."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.models import MODEL_TABLES
from starsift.jobs.presence import PresenceJob
from starsift.jobs.upsert import SCHEMAS, current_predictions, upsert_predictions
from starsift.operators import naive_bayes
from starsift.operators.changes import get_latest_revisions
from starsift.operators.profiles import FREQUENCY
from starsift.sources.publish import Publisher, read_published
from starsift.sources.scratch import materialize, scratch_path, scratch_scope
from starsift.sources.store import TableStore
from starsift.sources.tables import create_literal_df, read_reviews

# Expression to sum for each published table, used to check that two readers see the same rows.
CONTROL_TOTAL_EXPRESSIONS = {
    "priors": "score * prob_of_score",
    "class_word_totals": "total_word_count",
    "vocabulary_size": "v",
    "word_likelihoods": "p_word_given_score",
    "posteriors": "log_posterior_score_0 + log_posterior_score_4",
    "predictions": "predicted_score",
    "feed_predictions": "bigint(revision) + predicted_score",
}

_VERSIONS_SCHEMA = "review_id bigint, revision int, is_deleted boolean, text string"


def publish_sentiment_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    loads: Sequence[DataFrame] = (),
) -> None:
    """Run the presence job and publish its tables along with the predictions for a change feed.

    Each batch in ``loads`` is upserted into ``feed_predictions``, and all tables are published
    after every batch. ``feed_versions`` stores the latest revision of each review so the next run
    can rescore the existing feed. This keeps all tables consistent with a single training set.
    """
    publisher = Publisher(spark, output)
    with scratch_scope(spark):
        job = PresenceJob(spark, train_path, test_path, scratch_path(spark, "presence"))
        job.run()
        tables = {name: job.store.read(name) for name in (*MODEL_TABLES, "predictions")}
        tables["posteriors"] = job.store.read("scores")

        model = naive_bayes.train(read_reviews(spark, train_path), FREQUENCY)
        state_store, versions = TableStore.temporary(spark), create_literal_df(
            spark, [], _VERSIONS_SCHEMA
        )
        state_store.ensure(SCHEMAS)
        if (previous_versions := publisher.get("feed_versions")) is not None:
            upsert_predictions(state_store, model, versions := previous_versions)
        for batch_df in loads or [None]:
            if batch_df is not None:
                upsert_predictions(state_store, model, batch_df)
                versions = versions.union(batch_df.select(versions.columns))
                versions = materialize(get_latest_revisions(versions))
            feed_tables = {
                "feed_predictions": current_predictions(state_store),
                "feed_versions": versions,
            }
            publisher.publish(tables | feed_tables)


def control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read each published table by name and return ``table_name, row_count, control_total``."""
    totals = (
        read_published(spark, output, name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"double(sum({expression})) AS control_total",
        )
        for name, expression in CONTROL_TOTAL_EXPRESSIONS.items()
    )
    return reduce(DataFrame.union, totals)
