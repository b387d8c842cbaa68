"""DuckDB reference SQL for the batch jobs."""

from starsift.plans.inputs_sql import (
    ACCURACY,
    CHECKED_RECORDS,
    FREQUENCY_PREDICTIONS,
    FREQUENCY_TRAINING,
    PRESENCE_PREDICTIONS,
    PRESENCE_TRAINING,
    PRESENCE_WORDS,
    SCORES,
    current_feed,
    frequency_predictions,
    likelihoods,
    predictions,
    presence_predictions,
    priors,
    reviews,
)

PRESENCE_ACCURACY = f"SELECT {ACCURACY} FROM {PRESENCE_PREDICTIONS}"

FREQUENCY_ACCURACY = f"SELECT {ACCURACY} FROM {FREQUENCY_PREDICTIONS}"

_RECORD_SPLITS = [
    reviews(
        CHECKED_RECORDS,
        terms,
        f"label IN (0, 4) AND data_mode = '{mode}'",
        presence=True,
    )
    for mode, terms in (
        ("train", PRESENCE_WORDS),
        ("test", f"list_distinct({PRESENCE_WORDS})"),
    )
]

RECORD_PREDICTIONS = f"""
    SELECT record_id, actual_score, predicted_score FROM {predictions(*_RECORD_SPLITS, tie=4)}"""

PRESENCE_PREDICTED_LABELS = (
    f"SELECT review_id, actual_score, predicted_score FROM {PRESENCE_PREDICTIONS}"
)

UNLABELLED_SCORES = f"""
    SELECT review_id, {SCORES} FROM {presence_predictions("review_test", where="true")}"""

_TRAINING_WITH_FEED = f"""(
    SELECT label, text FROM review_train UNION ALL SELECT label, text FROM {current_feed()})"""

MERGED_LIKELIHOODS = f"""
    SELECT score, word, n AS word_count, p AS p_word_given_score
    FROM {likelihoods(reviews(_TRAINING_WITH_FEED, PRESENCE_WORDS))}"""

CURRENT_PREDICTIONS = f"""
    SELECT review_id, latest.revision, predicted_score,
           CASE WHEN early.revision IS NULL THEN 'inserted'
                WHEN early.revision != latest.revision THEN 'updated' ELSE 'kept' END AS last_action
    FROM {frequency_predictions(current_feed(), where="true")} latest
    LEFT JOIN {current_feed("received_at < '2025-01-16'")} early USING (review_id)"""

_RETRAINED = reviews(_TRAINING_WITH_FEED)

RELEASED_PREDICTIONS = f"""
    WITH first AS MATERIALIZED {frequency_predictions(current_feed(), where="true")},
    second AS MATERIALIZED {predictions(_RETRAINED, reviews(current_feed(), where="true"))},
    tested AS MATERIALIZED (
        SELECT 1 AS version, actual_score = predicted_score AS hit FROM {FREQUENCY_PREDICTIONS}
        UNION ALL SELECT 2, actual_score = predicted_score
        FROM {predictions(_RETRAINED, reviews("review_test"))})
    SELECT review_id, made.revision, model_version, made.predicted_score,
           first.predicted_score AS first_prediction
    FROM (SELECT review_id, revision, 1 AS model_version, predicted_score FROM first
          UNION ALL SELECT review_id, revision, 2, predicted_score FROM second) made
    LEFT JOIN first USING (review_id)
    WHERE model_version = (
        SELECT if(count(*) FILTER (version = 2) >= count(*) FILTER (version = 1), 2, 1)
        FROM tested WHERE hit)"""

PUBLISHED_TOTALS = f"""
    WITH model AS MATERIALIZED {likelihoods(PRESENCE_TRAINING)},
    scored AS MATERIALIZED {PRESENCE_PREDICTIONS}
    SELECT 'priors' AS table_name, count(*) AS row_count, sum(score * prior) AS control_total
    FROM {priors(PRESENCE_TRAINING)}
    UNION ALL SELECT 'class_word_totals', count(DISTINCT score), sum(n) FROM model
    UNION ALL SELECT 'vocabulary_size', 1, count(DISTINCT word) FROM model
    UNION ALL SELECT 'word_likelihoods', count(*), sum(p) FROM model
    UNION ALL SELECT 'posteriors', count(*), sum(log_posterior_score_0 + log_posterior_score_4)
    FROM scored
    UNION ALL SELECT 'predictions', count(*), sum(predicted_score) FROM scored
    UNION ALL SELECT 'feed_predictions', count(*), sum(revision + predicted_score)
    FROM ({CURRENT_PREDICTIONS})"""


def _refresh_run(run_number: int, received_filter: str) -> str:
    """Build the ``feed_<run_number>`` and ``run_<run_number>`` CTEs, given the previous run's."""
    feed_snapshot = current_feed(received_filter)
    train_source = f"(SELECT label, text FROM review_train UNION ALL SELECT label, text FROM {feed_snapshot})"
    train = reviews(train_source, PRESENCE_WORDS, presence=True)
    distinct_words = f"list_distinct({PRESENCE_WORDS})"
    test_predictions = predictions(
        train, reviews("review_test", distinct_words, presence=True), tie=4
    )
    feed_predictions = predictions(
        train, reviews(feed_snapshot, distinct_words, "true", presence=True), tie=4
    )
    return f"""
        feed_{run_number} AS MATERIALIZED {feed_predictions},
        run_{run_number} AS (
            SELECT {run_number} AS run_number,
                   (SELECT count(DISTINCT word) FROM {likelihoods(train)}) AS vocabulary_size,
                   (SELECT accuracy_percentage FROM (SELECT {ACCURACY} FROM {test_predictions}))
                       AS accuracy_percentage,
                   count(*) AS feed_reviews,
                   sum(now.log_posterior_score_0 + now.log_posterior_score_4) AS feed_score_total,
                   count(*) FILTER (now.predicted_score != past.predicted_score) AS flipped_reviews
            FROM feed_{run_number} now LEFT JOIN feed_{run_number - 1} past USING (review_id, revision))"""


REFRESH_REPORTS = f"""
    WITH feed_0 AS (SELECT review_id, revision, 0 AS predicted_score FROM review_feed WHERE false),
    {_refresh_run(1, "received_at < '2025-01-11'")},
    {_refresh_run(2, "received_at < '2025-01-21'")},
    {_refresh_run(3, "true")}
    FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3"""

AUDITED_RATINGS = f"""
    WITH rated AS MATERIALIZED {FREQUENCY_TRAINING},
    bag AS MATERIALIZED (
        SELECT review_id, label, word, count(*) AS own
        FROM (SELECT review_id, label, unnest(words) AS word FROM rated) GROUP BY ALL),
    counts AS (SELECT label AS score, word, sum(own) AS n FROM bag GROUP BY ALL),
    sole AS (
        SELECT review_id, count(*) AS sole_words
        FROM (SELECT min(review_id) AS review_id FROM bag GROUP BY word HAVING count(*) = 1)
        GROUP BY ALL),
    left_out AS (
        SELECT review_id, label, score,
               reviews - (label = score)::INT AS class_reviews,
               total - if(label = score, len(words), 0) + (SELECT count(DISTINCT word) FROM bag)
                   - coalesce(sole_words, 0) AS denominator
        FROM rated LEFT JOIN sole USING (review_id),
             (SELECT label AS score, count(*) AS reviews, sum(len(words)) AS total
              FROM rated GROUP BY ALL)
        QUALIFY count(*) FILTER (class_reviews > 0) OVER (PARTITION BY review_id) = 2),
    scores AS (
        SELECT review_id, label, score,
               ln(class_reviews / (SELECT count(*) - 1 FROM rated))
                   + coalesce(sum(own * ln(if(others > 0, (others + 1) / denominator, 1e-10))), 0)
                   AS log_posterior
        FROM (SELECT *, n - if(label = score, own, 0) AS others
              FROM left_out LEFT JOIN bag USING (review_id, label)
              LEFT JOIN counts USING (score, word))
        GROUP BY review_id, label, score, class_reviews)
    SELECT review_id, label AS actual_score,
           max(log_posterior) FILTER (score = 0) AS log_posterior_score_0,
           max(log_posterior) FILTER (score = 4) AS log_posterior_score_4,
           round(sum(if(score = label, -log_posterior, log_posterior)), 6) >= 5 AS is_suspect
    FROM scores GROUP BY ALL"""

SENTIMENT_HISTORY = f"""
    WITH versions AS MATERIALIZED (SELECT DISTINCT * FROM review_feed),
    shown AS MATERIALIZED {frequency_predictions("versions", where="NOT is_deleted")},
    periods AS (
        SELECT review_id, revision, received_at AS valid_from, predicted_score,
               (SELECT min(received_at) FROM versions v
                WHERE v.review_id = s.review_id AND v.revision > s.revision) AS valid_to,
               (SELECT max(revision) FROM versions v
                WHERE v.review_id = s.review_id AND v.received_at < s.received_at) AS preceding
        FROM shown s)
    SELECT p.review_id, p.revision, valid_from, valid_to, p.predicted_score,
           shown.predicted_score AS previous_score
    FROM periods p LEFT JOIN shown ON shown.review_id = p.review_id AND shown.revision = p.preceding
    WHERE valid_to IS NULL OR valid_from < valid_to"""
