"""Word distribution drift between incoming reviews and the training corpus, without new labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, log2, when

from starsift.operators.changes import VERSION_KEY
from starsift.operators.counting import IS_SENTINEL, count_words
from starsift.operators.lookup import broadcast_if_small, look_up
from starsift.operators.profiles import PRESENCE, Profile
from starsift.sources.scratch import materialize


def daily_word_drift(
    train: DataFrame, feed: DataFrame, profile: Profile = PRESENCE
) -> DataFrame:
    """Compute ``versions``, ``word_occurrences`` and ``divergence`` per ``received_day``.

    ``divergence`` is the Jensen-Shannon divergence between the daily and training word
    distributions, from 0 to 1, or null if either side has no words. Deletes are excluded and
    versions are deduplicated. Training words absent from a day contribute only their probability
    mass, so they need no row for that day.
    """
    profile = replace(profile, keep_wordless=True)
    baseline = count_words(train, profile, counters={"usual": lit(1)}).filter(
        f"NOT {IS_SENTINEL}"
    )
    baseline = materialize(baseline)
    total = lit(baseline.agg(F.sum("usual")).first()[0]).cast("bigint")

    versions = feed.filter("NOT is_deleted").selectExpr(
        *VERSION_KEY, "text", "date(received_at) AS received_day"
    )
    versions = versions.dropDuplicates(list(VERSION_KEY))
    daily = count_words(
        versions, profile, ["received_day"], {"n": lit(1)}, labelled_only=False
    )
    daily = materialize(daily)
    daily_totals = daily.groupBy("received_day").agg(
        expr(f"sum(IF({IS_SENTINEL}, n, 0)) AS versions"),
        expr(f"sum(IF({IS_SENTINEL}, 0, n)) AS word_occurrences"),
    )
    # Each word has at most one row per day, so the second join has no key skew.
    joined = look_up(daily, materialize(daily_totals), ["received_day"])
    joined = joined.join(broadcast_if_small(baseline), "word", "left").fillna(
        0, ["usual"]
    )

    p = expr(f"try_divide(IF({IS_SENTINEL}, 0, n), word_occurrences)")
    q = col("usual") / total
    kl_p, kl_q = (when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q))
    divergence = (F.sum(kl_p + kl_q) + (total - F.sum("usual")) / total) / 2
    is_defined = total.isNotNull() & (col("word_occurrences") > 0)
    clamped = when(is_defined, least(greatest(divergence, lit(0.0)), lit(1.0)))
    return joined.groupBy(*daily_totals.columns).agg(clamped.alias("divergence"))
