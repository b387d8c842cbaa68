"""DuckDB reference SQL for the classifier queries."""

from starsift.plans.inputs_sql import (
    FREQUENCY_PREDICTIONS,
    FREQUENCY_TRAINING,
    FREQUENCY_WORDS,
    PRESENCE_PREDICTIONS,
    PRESENCE_TRAINING,
    PRESENCE_WORDS,
    SCORES,
    class_scores,
    current_feed,
    likelihoods,
    predictions,
    priors,
    reviews,
)

CLASS_PRIORS = f"""
    SELECT 'presence' AS profile, score, reviews, prior AS prob_of_score
    FROM {priors(PRESENCE_TRAINING)}
    UNION ALL SELECT 'frequency', score, reviews, prior FROM {priors(FREQUENCY_TRAINING)}"""

CLASS_WORD_TOTALS = f"""
    SELECT label AS score, sum(len(words))::BIGINT AS total_word_count
    FROM {PRESENCE_TRAINING} GROUP BY label"""

VOCABULARY_SIZE = f"""
    SELECT count(DISTINCT word) AS v FROM (SELECT unnest(words) AS word FROM {PRESENCE_TRAINING})"""

WORD_LIKELIHOODS = f"""
    SELECT score, word, p AS p_word_given_score FROM {likelihoods(PRESENCE_TRAINING)}"""

PRESENCE_SCORES = (
    f"SELECT review_id, actual_score, {SCORES} FROM {PRESENCE_PREDICTIONS}"
)

FREQUENCY_SCORES = (
    f"SELECT review_id, actual_score, {SCORES} FROM {FREQUENCY_PREDICTIONS}"
)


def _reviews_with_word_pairs(table: str) -> str:
    bigrams = "list_transform(range(1, len(singles)), lambda i: singles[i] || ' ' || singles[i + 1])"
    return reviews(
        f"(SELECT *, {FREQUENCY_WORDS} AS singles FROM {table})",
        f"singles || {bigrams}",
    )


WORD_PAIR_SCORES = f"""
    SELECT review_id, actual_score, {SCORES}
    FROM {predictions(_reviews_with_word_pairs("review_train"), _reviews_with_word_pairs("review_test"))}"""


def _binarized_reviews(table: str) -> str:
    return reviews(table, f"list_distinct({PRESENCE_WORDS})", presence=True)


BINARIZED_SCORES = f"""
    SELECT review_id, actual_score, {SCORES}
    FROM {predictions(_binarized_reviews("review_train"), _binarized_reviews("review_test"), tie=4)}"""

_RATED_SPLITS = [
    reviews(name, where="label BETWEEN 0 AND 4")
    for name in ("review_train", "review_test")
]

FIVE_STAR_PREDICTIONS = f"""
    SELECT review_id, label AS actual_score, best AS log_posterior, min(score) AS predicted_score
    FROM (SELECT *, max(log_posterior) OVER (PARTITION BY review_id) AS best
          FROM {class_scores(*_RATED_SPLITS)} QUALIFY log_posterior >= best - 1e-9)
    GROUP BY review_id, label, best"""


def tagged_predictions(model_key: str) -> str:
    """Build SQL that predicts the test rows of ``tagged_reviews``, with one model per ``model_key``."""
    source = "(SELECT *, review AS text FROM tagged_reviews WHERE label IN (0, 4))"
    splits = (
        reviews(source, where=f"data_mode = '{mode}'", model=model_key)
        for mode in ("train", "test")
    )
    return predictions(*splits)


TAGGED_PREDICTIONS = (
    f"SELECT review, actual_score, predicted_score FROM {tagged_predictions('0')}"
)

MARKET_PREDICTIONS = f"""
    SELECT market, review, actual_score, predicted_score FROM {tagged_predictions("market")}"""

_VENUE_TRAINING = """(
    SELECT label, text, NULL AS scope FROM review_train
    UNION ALL SELECT label, text, venue_id FROM review_train SEMI JOIN earned USING (venue_id))"""
_VENUE_TEST = """(
    SELECT t.*, e.venue_id AS scope FROM review_test t LEFT JOIN earned e USING (venue_id))"""
_VENUE_SPLITS = [
    reviews(source, model="scope") for source in (_VENUE_TRAINING, _VENUE_TEST)
]

VENUE_MODEL_SCORES = f"""
    WITH earned AS (
        SELECT venue_id FROM review_train GROUP BY venue_id
        HAVING count(*) FILTER (label = 0) >= 10 AND count(*) FILTER (label = 4) >= 10)
    SELECT review_id, if(scope IS NULL, 'global', 'venue') AS model_scope, actual_score, {SCORES}
    FROM {predictions(*_VENUE_SPLITS)}"""


def _self_training_pass(number: int) -> str:
    pseudo_labels = predictions(
        reviews(f"pass_{number - 1}"), reviews("unrated", where="true")
    )
    return f"""pass_{number} AS MATERIALIZED (
        SELECT * FROM pass_0
        UNION ALL SELECT predicted_score, text FROM {pseudo_labels} WHERE abs(margin) >= 5)"""


SEMI_SUPERVISED_SCORES = f"""
    WITH unrated AS MATERIALIZED (SELECT * FROM {current_feed()} WHERE label IS NULL),
    pass_0 AS (SELECT label, text FROM review_train),
    {", ".join(map(_self_training_pass, (1, 2, 3)))}
    SELECT review_id, actual_score, {SCORES}
    FROM {predictions(reviews("pass_3"), reviews("review_test"))}"""

PREDICTION_REASONS = f"""
    WITH known AS MATERIALIZED {likelihoods(FREQUENCY_TRAINING)},
    contributions AS (
        SELECT review_id, t.word, predicted_score,
               count(*) * ln(coalesce(own.p, 1e-10) / coalesce(other.p, 1e-10)) AS contribution
        FROM (SELECT review_id, predicted_score, unnest(words) AS word
              FROM {FREQUENCY_PREDICTIONS}) t
        LEFT JOIN known own ON own.word = t.word AND own.score = predicted_score
        LEFT JOIN known other ON other.word = t.word AND other.score = 4 - predicted_score
        GROUP BY review_id, t.word, predicted_score, own.p, other.p)
    SELECT review_id,
           row_number() OVER (PARTITION BY review_id
                              ORDER BY round(contribution, 6) DESC, word)::INT AS word_rank,
           word, contribution, predicted_score
    FROM contributions WHERE contribution > 0 QUALIFY word_rank <= 3"""
