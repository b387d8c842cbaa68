"""Explain predictions by their top contributing words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starsift.operators.counting import IS_SENTINEL, explode_scored_terms
from starsift.operators.evaluation import MARGIN_DECIMALS
from starsift.operators.naive_bayes import Model, score_columns, predicted_class
from starsift.operators.ranking import top_n_per_group


def explain_predictions(model: Model, reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return up to ``top_n`` words supporting each review's prediction, ranked by contribution.

    ``contribution`` is the total a word adds to the predicted class's margin over the other class.
    """
    profile = model.profile
    lower_score, upper_score = score_cols = score_columns(profile)
    # Repartition before tokenizing so that later steps do not need to shuffle the exploded words.
    texts = reviews.select(*model.by, "review_id", "text").repartition("review_id")
    terms = explode_scored_terms(texts, profile).withColumn("_word", col("word"))
    word_scores = model.weights.sum_over(terms).withColumnRenamed("_word", "word")

    review_window = Window.partitionBy("review_id")
    sign = expr(f"IF(predicted_score = {profile.classes[1]}, 1, -1)")
    contributions = (
        word_scores.withColumn("lead", expr(f"{upper_score} - {lower_score}"))
        .withColumns(
            {name: F.sum(name).over(review_window) for name in ("marks", *score_cols)}
        )
        .withColumn("predicted_score", predicted_class(profile))
        .withColumn("contribution", sign * col("lead"))
        .filter(f"marks = 1 AND contribution > 0 AND NOT {IS_SENTINEL}")
    )
    order_by = [F.round("contribution", MARGIN_DECIMALS).desc(), "word"]
    top_words = top_n_per_group(
        contributions, ["review_id"], order_by, top_n, rank="word_rank"
    )
    return top_words.select(
        "review_id", "word_rank", "word", "contribution", "predicted_score"
    )
