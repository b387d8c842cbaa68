"""DuckDB batch reference SQL for each streaming job's output after all input is processed."""

from starsift.plans.inputs_sql import (
    CHECKED_RECORDS,
    FREQUENCY_TRAINING,
    PRESENCE_TRAINING,
    SCORES,
    current_feed,
    frequency_predictions,
    likelihoods,
    predictions,
    presence_predictions,
    priors,
    reviews,
)

_VERSIONS = "(SELECT DISTINCT * FROM review_feed WHERE NOT is_deleted)"

_SENTIMENT_COUNTS = """count(*) FILTER (predicted_score = 0) AS negative_reviews,
    count(*) FILTER (predicted_score = 4) AS positive_reviews"""

TAGGED_RECORDS = f"""
    SELECT record_id, data_mode, label, text AS review FROM {CHECKED_RECORDS}
    WHERE data_mode IS NOT NULL AND label IN (0, 4)"""

VERSION_SCORES = f"""
    SELECT review_id, revision, {SCORES} FROM {presence_predictions(_VERSIONS, where="true")}"""

LIKELIHOODS_WITH_PRIORS = f"""
    SELECT score, word, n AS word_count, p AS p_word_given_score, prior AS prob_of_score
    FROM {likelihoods(PRESENCE_TRAINING)} JOIN {priors(PRESENCE_TRAINING)} USING (score)"""

HOURLY_SENTIMENT = f"""
    SELECT date_trunc('hour', changed_at) AS window_start, {_SENTIMENT_COUNTS}
    FROM {frequency_predictions(_VERSIONS, "received_at <= changed_at + INTERVAL 24 HOUR")}
    GROUP BY window_start"""

VENUE_SENTIMENT = f"""
    SELECT venue_id, {_SENTIMENT_COUNTS}
    FROM {frequency_predictions(current_feed(), where="true")} GROUP BY venue_id"""

DAILY_RATING_ACCURACY = f"""
    SELECT rated_at::DATE AS rated_day, count(*) AS ratings,
           100 * avg((r.label = predicted_score)::INT) AS accuracy_percentage
    FROM (SELECT DISTINCT * FROM late_ratings WHERE label IN (0, 4)) r
    JOIN {frequency_predictions(_VERSIONS, where="revision = 1")} USING (review_id)
    WHERE rated_at BETWEEN changed_at AND changed_at + INTERVAL 168 HOUR GROUP BY rated_day"""

ONLINE_SCORES = f"""
    WITH arrivals AS MATERIALIZED
        {reviews(_VERSIONS, where="revision = 1", model="received_at::DATE")},
    lessons AS (
        SELECT '-infinity'::DATE AS known_on, label, words FROM {FREQUENCY_TRAINING}
        UNION ALL SELECT model, label, words FROM arrivals WHERE label IN (0, 4)),
    learned AS (
        SELECT model, label, words
        FROM lessons JOIN (SELECT DISTINCT model FROM arrivals) ON known_on < model)
    SELECT review_id, {SCORES} FROM {predictions("learned", "arrivals")}"""

LARGE_ORDER_QUANTITIES = """
    SELECT l_orderkey, sum(l_quantity) AS sum_quantity, count(*) AS line_count
    FROM lineitem GROUP BY l_orderkey HAVING sum_quantity > 300"""
