"""Walk-forward backtesting: score each period with a model trained only on all earlier periods.

All periods are processed in one job. Each model only needs rows for the words that occur in its
period, so the combined models are no larger than the input count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trunc, zeroifnull

from starsift.operators.counting import IS_SENTINEL, count_columns, count_words
from starsift.operators.evaluation import accuracy
from starsift.operators.lookup import look_up, estimate_row_bytes
from starsift.operators.naive_bayes import Model, with_probabilities
from starsift.operators.profiles import FREQUENCY, Profile
from starsift.operators.ranking import with_running_totals
from starsift.operators.totals import sum_by_keys
from starsift.sources.scratch import materialize


def fit_walk_forward(
    counts: DataFrame,
    profile: Profile,
    period_col: str,
    omitted_totals: DataFrame | None = None,
) -> Model:
    """Fit one model per period of a count table, using the counts from all earlier periods.

    Every word to be scored needs a row in its period, even if its counts are zero. Counts with a
    null period are treated as the earliest and get no model of their own.

    Words that will not be scored can be omitted if ``omitted_totals`` provides their per-period
    contributions to the vocabulary size ``v`` and to each class's ``words_<label>``.
    """
    columns = count_columns(profile)
    # Each word has one row per period, so even frequent words cannot skew the window partitions.
    prior_window = (
        Window.partitionBy("word")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = materialize(
        counts.select(
            period_col,
            "word",
            *(col(name).alias(f"own_{name}") for name in columns),
            *(
                zeroifnull(F.sum(name).over(prior_window)).alias(name)
                for name in columns
            ),
        )
    )

    current_sum = " + ".join(f"own_{name}" for name in columns)
    prior_sum = " + ".join(columns)
    delta_exprs = {
        "reviews": f"sum(IF({IS_SENTINEL}, {current_sum}, 0))",
        "v": f"count_if(NOT {IS_SENTINEL} AND {current_sum} > 0 AND {prior_sum} = 0)",
        **{
            f"words_{c}": f"sum(IF({IS_SENTINEL}, 0, own_n_{c}))"
            for c in profile.classes
        },
    }
    deltas = history.groupBy(period_col).agg(
        F.sum(estimate_row_bytes(history)).alias("size"),
        *(F.expr(expr).alias(name) for name, expr in delta_exprs.items()),
    )
    if omitted_totals is not None:
        omitted_totals = omitted_totals.selectExpr("*", "0L AS size", "0L AS reviews")
        deltas = sum_by_keys(deltas, omitted_totals, keys=[period_col])
    running_totals = with_running_totals(
        deltas, col(period_col), counts=list(delta_exprs)
    )
    prior_totals = running_totals.selectExpr(
        period_col, *(f"{name}_so_far - {name} AS {name}" for name in delta_exprs)
    )
    has_period = isnotnull(period_col)
    model_bytes, totals_bytes = (
        running_totals.filter(has_period)
        .agg(F.sum("size"), F.sum(estimate_row_bytes(prior_totals)))
        .first()
    )

    model_df = look_up(
        history.filter(has_period), prior_totals, [period_col], size=totals_bytes or 0
    )
    return Model(
        profile,
        with_probabilities(model_df, profile, [period_col]),
        model_bytes or 0,
        (period_col,),
    )


def monthly_backtest(reviews: DataFrame, profile: Profile = FREQUENCY) -> DataFrame:
    """Compute accuracy per ``posted_at`` month, simulating retraining at the start of each."""
    month = trunc(col("posted_at").cast("date"), "month")
    dated_df = reviews.filter("posted_at IS NOT NULL").withColumn("month_start", month)
    model = fit_walk_forward(
        count_words(dated_df, profile, ["month_start"]), profile, "month_start"
    )
    training_counts = (
        model.priors()
        .groupBy("month_start")
        .agg(F.sum("reviews").alias("training_reviews"))
    )
    return training_counts.join(
        accuracy(model.predict_labelled(dated_df), ["month_start"]), "month_start"
    )
