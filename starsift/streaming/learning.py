"""Online model training from streaming data."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, isnull, lit, row_number, when
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.backtest import fit_walk_forward
from starsift.operators.changes import filter_by_batch_keys
from starsift.operators.counting import (
    IS_SENTINEL,
    count_columns,
    count_words,
    filter_labelled,
)
from starsift.operators.naive_bayes import Model, fit_merged_counts, score_columns
from starsift.operators.profiles import FREQUENCY, PRESENCE, Profile
from starsift.operators.totals import sum_by_keys
from starsift.sources.scratch import materialize
from starsift.sources.store import Append, Replace, TableStore, Write
from starsift.streaming.sink import start_stream
from starsift.streaming.state import deduplicate_stream

# Each batch appends its own counts. At this many parts, they are summed and compacted into one.
FOLD_EVERY = 16


def track_word_counts(
    reviews: DataFrame,
    store: TableStore,
    profile: Profile = PRESENCE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-class word and review counts in ``counts``, which ``current_model`` reads.

    Counts are additive, so a batch usually writes only its own words, not the whole vocabulary.
    """
    counts_ddl = ", ".join(f"{name} bigint" for name in count_columns(profile))
    store.ensure({"counts": f"word string, {counts_ddl}"})
    if "profile" not in store.notes:
        store.commit(notes={"profile": asdict(profile)})
    elif Profile(**store.notes["profile"]) != profile:
        raise ValueError(
            f"the counts in {store.root.path} were made under another profile"
        )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        counts_df = count_words(batch_df, profile)
        if len(store.paths("counts")) + 1 < FOLD_EVERY:
            return [Append("counts", counts_df)]
        return [
            Replace(
                "counts", sum_by_keys(store.read("counts"), counts_df, keys=["word"])
            )
        ]

    labelled_df = filter_labelled(reviews, profile).select("label", "text")
    return start_stream(labelled_df, store, build_writes, interval)


def current_model(store: TableStore) -> Model:
    """Fit a model on the counts stored so far by either training stream."""
    return fit_merged_counts(
        store.read("counts"), profile=Profile(**store.notes["profile"])
    )


def seed_online_model(
    store: TableStore, reviews: DataFrame, profile: Profile = FREQUENCY
) -> None:
    """Write the initial counts for ``score_then_learn``, unless the table already exists."""
    if "counts" not in store:
        counts_df = count_words(reviews, profile).selectExpr(
            "*", "date(NULL) AS day", f"bigint(NOT {IS_SENTINEL}) AS first_use"
        )
        store.commit(Replace("counts", counts_df), notes={"profile": asdict(profile)})


def score_then_learn(
    feed: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Score each new review using the labelled data from before its arrival day, then train on it.

    Days must be non-decreasing across batches; ``backlog.stream_by_day`` guarantees this for a
    static table. A batch may span many days, which are scored in one job, or end partway through a
    day: the latest day's counts are kept separate until a later day begins. A late-arriving review
    from a closed day is assigned to the open day and recorded in ``stragglers`` with both dates.

    Each batch looks up the counts for its own words and appends the deltas.
    """
    store.require("counts")
    profile = Profile(**store.notes["profile"])
    scores_ddl = ", ".join(f"{name} double" for name in score_columns(profile))
    store.ensure(
        {
            "predictions": f"review_id bigint, {scores_ddl}, predicted_score int",
            "stragglers": "review_id bigint, received_day date, day date",
        }
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        stored_df = store.read("counts")
        open_day = lit(stored_df.selectExpr("string(max(day))").first()[0]).cast("date")
        stored_df = stored_df.withColumn("day", when(col("day") == open_day, open_day))
        reviews_df = materialize(batch_df).withColumn(
            "day", greatest("received_day", open_day)
        )

        # Unlabelled reviews add zero counts, which gives their words a row in that day's model.
        delta_df = materialize(
            count_words(reviews_df, profile, ["day"], labelled_only=False)
        )
        matched_df = materialize(
            filter_by_batch_keys(
                stored_df, delta_df.select("word").distinct(), ["word"]
            )
        )
        counts_df = sum_by_keys(
            matched_df.drop("first_use"), delta_df, keys=["day", "word"]
        )
        unmatched_totals_df = _compute_total_deltas(stored_df, profile, 1).union(
            _compute_total_deltas(matched_df, profile, -1)
        )
        predictions_df = fit_walk_forward(
            counts_df, profile, "day", unmatched_totals_df
        ).predict(reviews_df)

        counts_write: Write = Append(
            "counts", _flag_new_words(delta_df, matched_df, profile)
        )
        if len(store.paths("counts")) + 1 >= FOLD_EVERY:
            counts_write = Replace(
                "counts",
                sum_by_keys(stored_df, counts_write.rows, keys=["day", "word"]),
            )
        return [
            Append("predictions", predictions_df.drop("day", "scored_words")),
            Append(
                "stragglers",
                reviews_df.filter("day > received_day").drop("label", "text"),
            ),
            counts_write,
        ]

    first_revisions_df = feed.filter("revision = 1 AND NOT is_deleted").selectExpr(
        "review_id", "label", "text", "date(received_at) AS received_day"
    )
    return start_stream(
        deduplicate_stream(first_revisions_df, ["review_id"]),
        store,
        build_writes,
        interval,
    )


def _compute_total_deltas(counts: DataFrame, profile: Profile, sign: int) -> DataFrame:
    """Return each row's contribution to the vocabulary size and word totals, times ``sign``."""
    total_exprs = (f"{sign} * n_{label} AS words_{label}" for label in profile.classes)
    return counts.filter(f"NOT {IS_SENTINEL}").selectExpr(
        "day", f"{sign} * first_use AS v", *total_exprs
    )


def _flag_new_words(
    delta_df: DataFrame, stored_df: DataFrame, profile: Profile
) -> DataFrame:
    """Return nonzero and sentinel counts, with ``first_use`` 1 on a word's first occurrence."""
    filtered_df = delta_df.filter(
        f"{IS_SENTINEL} OR {' + '.join(count_columns(profile))} > 0"
    )
    combined_df = filtered_df.unionByName(stored_df, allowMissingColumns=True)
    is_delta = isnull("first_use")
    is_first = (
        row_number().over(Window.partitionBy("word").orderBy(is_delta, "day")) == 1
    )
    flagged_df = combined_df.withColumn("leads", is_first & ~expr(IS_SENTINEL)).filter(
        is_delta
    )
    return flagged_df.select(
        *delta_df.columns, col("leads").cast("bigint").alias("first_use")
    )
