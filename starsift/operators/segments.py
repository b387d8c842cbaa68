"""Train and predict in one call, using a pooled model or one model per segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, least

from starsift.operators import naive_bayes
from starsift.operators.counting import count_words, filter_labelled
from starsift.operators.evaluation import accuracy
from starsift.operators.lookup import join_within_groups, look_up, estimate_table_bytes
from starsift.operators.profiles import FREQUENCY, Profile
from starsift.operators.ranking import with_row_ids
from starsift.sources.scratch import materialize


def train_and_predict(
    dataset: DataFrame,
    profile: Profile = FREQUENCY,
    *,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    mode: str = "data_mode",
    label: str = "label",
    text: str = "review",
) -> DataFrame:
    """Train on the ``train`` split and predict the ``test`` split, ignoring all other rows.

    No unique key is required, and duplicate rows are all counted. Each ``by`` group gets its own
    model and vocabulary. The result has the ``by`` and ``keep`` columns, ``actual_score`` and
    ``predicted_score``.
    """
    passthrough = {f"_kept_{index}": name for index, name in enumerate(keep)}

    def select_split(split: str) -> DataFrame:
        column_mapping = {"label": label, "text": text, **passthrough}
        columns = (col(source).alias(name) for name, source in column_mapping.items())
        return filter_labelled(
            dataset.filter(col(mode) == split).select(*by, *columns), profile
        )

    model = naive_bayes.train(select_split("train"), profile, by)
    test = with_row_ids(select_split("test"), "_row")
    predictions = model.predict_labelled(test, keep=["_row"])
    if passthrough:
        # Join after scoring to avoid copying long text onto every exploded word row.
        predictions = predictions.join(test.select("_row", *passthrough), "_row")
    restored_columns = (col(name).alias(source) for name, source in passthrough.items())
    return predictions.select(*by, *restored_columns, "actual_score", "predicted_score")


def predict_with_local_models(
    train: DataFrame,
    test: DataFrame,
    segment: str,
    min_reviews: int = 10,
    profile: Profile = FREQUENCY,
) -> DataFrame:
    """Predict each review with its segment's model, falling back to the pooled model.

    A non-null ``segment`` value gets its own model if every class has at least ``min_reviews``
    training reviews; ``is_local`` indicates which model was used. The training text is read once:
    the pooled counts are the sum of the counts for eligible segments and for all remaining rows.
    """
    min_class_count = least(
        *(count_if(col("label") == label) for label in profile.classes)
    )
    sizes = (
        train.filter(isnotnull(segment))
        .groupBy(segment)
        .agg(min_class_count.alias("reviews"))
    )
    eligible_segments = materialize(
        sizes.filter(col("reviews") >= min_reviews).select(segment)
    )
    eligible_segments = eligible_segments.withColumn("_local", col(segment))
    lookup_bytes = estimate_table_bytes(eligible_segments)

    def with_model_key(reviews: DataFrame) -> DataFrame:
        return look_up(reviews, eligible_segments, [segment], size=lookup_bytes)

    counts = materialize(count_words(with_model_key(train), profile, by=["_local"]))
    local_model = naive_bayes.fit(
        counts.filter("_local IS NOT NULL"), profile, by=["_local"]
    )
    pooled_model = naive_bayes.fit_merged_counts(counts, profile=profile)

    test = with_model_key(test).withColumn("is_local", isnotnull("_local"))
    keep = ["review_id", "is_local"]
    local_predictions = local_model.predict_labelled(
        test.filter("is_local"), keep
    ).drop("_local")
    return local_predictions.unionByName(
        pooled_model.predict_labelled(test.filter("NOT is_local"), keep)
    )


def compare_with_pooled_model(
    dataset: DataFrame, segment: str, profile: Profile = FREQUENCY
) -> DataFrame:
    """Compare per-segment and pooled model accuracy on a dataset split by ``data_mode``.

    For each segment with predictions, return ``test_reviews`` and the percentages ``own_accuracy``
    and ``pooled_accuracy``. ``own_accuracy`` is null if the segment is missing a class.
    """
    reviews = filter_labelled(dataset.withColumnRenamed("review", "text"), profile)
    counts = materialize(
        count_words(reviews.filter("data_mode = 'train'"), profile, by=[segment])
    )
    models = {
        "own": naive_bayes.fit(counts, profile, by=[segment]),
        "pooled": naive_bayes.fit_merged_counts(counts, profile=profile),
    }
    test = with_row_ids(reviews.filter("data_mode = 'test'"), "_row")
    local_metrics, pooled_metrics = (
        accuracy(
            model.predict_labelled(test, [segment, "_row"]), by=[segment]
        ).withColumnRenamed("accuracy_percentage", f"{name}_accuracy")
        for name, model in models.items()
    )
    return join_within_groups(
        pooled_metrics, local_metrics.drop("total_reviews"), by=[segment]
    ).select(
        segment,
        col("total_reviews").alias("test_reviews"),
        "own_accuracy",
        "pooled_accuracy",
    )
