"""Self-training on unlabelled reviews, using high-confidence predictions as pseudo-labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, sort_array

from starsift.operators.counting import count_words
from starsift.operators.lookup import broadcast_if_small, estimate_table_bytes
from starsift.operators.naive_bayes import Model, fit, score_columns
from starsift.operators.profiles import FREQUENCY, Profile
from starsift.operators.totals import sum_by_keys
from starsift.sources.scratch import materialize, scratch_folder, scratch_scope


def self_train(
    labelled: DataFrame,
    unlabelled: DataFrame,
    iterations: int = 3,
    min_margin: float = 5.0,
    profile: Profile = FREQUENCY,
) -> Model:
    """Retrain ``iterations`` times on labelled and pseudo-labelled reviews.

    A review is pseudo-labelled if its top class score exceeds the next by at least ``min_margin``.
    Pseudo-labels are recomputed on every iteration, while the labelled text is counted only once.
    Each iteration reads materialized counts and then replaces them, so neither the query plan nor
    storage grows with the number of iterations.
    """
    spark = labelled.sparkSession
    base_counts = materialize(count_words(labelled, profile))
    candidates = materialize(unlabelled.select("review_id", "text"))
    labels_bytes = estimate_table_bytes(
        candidates.select("review_id"), further_columns=1
    )
    sorted_scores = sort_array(array(*score_columns(profile)), asc=False)
    model = fit(base_counts, profile)
    previous_folder = None
    for _ in range(iterations):
        folder = scratch_folder(spark, "counts")
        with scratch_scope(spark):
            confident = model.predict(candidates).filter(
                sorted_scores[0] - sorted_scores[1] >= min_margin
            )
            labels = confident.selectExpr("review_id", "predicted_score AS label")
            pseudo_labelled = candidates.join(
                broadcast_if_small(labels, labels_bytes), "review_id"
            )
            sum_by_keys(
                base_counts, count_words(pseudo_labelled, profile), keys=["word"]
            ).write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        model = fit(spark.read.schema(base_counts.schema).parquet(folder.path), profile)
        previous_folder = folder
    return model
