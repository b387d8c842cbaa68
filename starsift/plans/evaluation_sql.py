"""DuckDB reference SQL for the evaluation queries."""

from starsift.plans.classifiers_sql import FIVE_STAR_PREDICTIONS, tagged_predictions
from starsift.plans.inputs_sql import (
    ACCURACY,
    FREQUENCY_PREDICTIONS,
    PRESENCE_PREDICTIONS,
)

_MARGINS = f"(SELECT actual_score, round(margin, 6) AS m FROM {FREQUENCY_PREDICTIONS})"

CLASS_METRICS = f"""
    SELECT score,
           count(*) FILTER (actual_score = predicted_score) AS true_positives,
           count(*) FILTER (actual_score != score) AS false_positives,
           count(*) FILTER (predicted_score != score) AS false_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
           true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate,
           2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0)
               AS f1
    FROM (VALUES (0), (4)) classes(score)
    LEFT JOIN {FREQUENCY_PREDICTIONS} ON score IN (actual_score, predicted_score) GROUP BY score"""

FIVE_STAR_CONFUSION = f"""
    SELECT actual_score, predicted_score, count(*) AS reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY actual_score) AS label_share
    FROM ({FIVE_STAR_PREDICTIONS}) GROUP BY actual_score, predicted_score"""

MARKET_ACCURACIES = f"""
    SELECT market, count(*) FILTER (NOT own) AS test_reviews,
           100 * avg((actual_score = predicted_score)::INT) FILTER (own) AS own_accuracy,
           100 * avg((actual_score = predicted_score)::INT) FILTER (NOT own) AS pooled_accuracy
    FROM (SELECT true AS own, * EXCLUDE model FROM {tagged_predictions("market")}
          UNION ALL SELECT false, * EXCLUDE model FROM {tagged_predictions("0")})
    GROUP BY market"""

ACCURACY_BY_LENGTH = f"""
    SELECT if(len(words) = 0, 0, 2 ^ floor(log2(len(words) + 0.5)))::BIGINT AS length_band,
           {ACCURACY}
    FROM {FREQUENCY_PREDICTIONS} GROUP BY length_band"""

RANKING_QUALITY = f"""
    WITH ranked AS (
        SELECT actual_score,
               rank() OVER (ORDER BY m) + (count(*) OVER (PARTITION BY m) - 1) / 2 AS mid_rank,
               avg((actual_score = 4)::INT) OVER (ORDER BY m DESC) AS precision_so_far,
               count(*) FILTER (actual_score = 0) OVER () AS negatives
        FROM {_MARGINS})
    SELECT (avg(mid_rank) - (count(*) + 1) / 2) / max(negatives) AS auc,
           avg(precision_so_far) AS average_precision
    FROM ranked WHERE actual_score = 4 AND negatives > 0"""

THRESHOLD_COUNTS = f"""
    WITH thresholds AS (SELECT unnest(range(-20, 21))::INT AS threshold),
    tried AS (SELECT *, unnest(range(-20, 21))::INT AS threshold FROM {_MARGINS})
    SELECT threshold,
           count(*) FILTER (m > threshold AND actual_score = 4) AS true_positives,
           count(*) FILTER (m > threshold AND actual_score = 0) AS false_positives,
           count(*) FILTER (m <= threshold AND actual_score = 4) AS false_negatives,
           count(*) FILTER (m <= threshold AND actual_score = 0) AS true_negatives
    FROM thresholds LEFT JOIN tried USING (threshold) GROUP BY threshold"""

RELIABILITY_BINS = f"""
    SELECT least(floor(10 * p), 9)::INT AS bin, count(*) AS reviews, avg(p) AS mean_probability,
           avg((actual_score = 4)::INT) AS positive_share
    FROM (SELECT *, 1 / (1 + exp(least(-m, 700))) AS p FROM {_MARGINS}) GROUP BY bin"""

WORST_ERRORS = f"""
    SELECT actual_score,
           row_number() OVER (PARTITION BY actual_score
                              ORDER BY round(abs(margin), 6) DESC, review_id)::INT AS error_rank,
           review_id, abs(margin) AS confidence, text
    FROM {FREQUENCY_PREDICTIONS} WHERE actual_score != predicted_score QUALIFY error_rank <= 100"""

PROFILE_DISAGREEMENTS = f"""
    SELECT review_id, actual_score, p.predicted_score AS presence_prediction,
           f.predicted_score AS frequency_prediction
    FROM {PRESENCE_PREDICTIONS} p FULL JOIN {FREQUENCY_PREDICTIONS} f
        USING (review_id, actual_score)
    WHERE p.predicted_score IS DISTINCT FROM f.predicted_score"""
