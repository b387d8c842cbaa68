"""DuckDB reference SQL for the venue queries."""

from starsift.plans.inputs_sql import frequency_predictions

_CORPUS = "(FROM review_train UNION ALL FROM review_test)"
_SCORED = frequency_predictions(_CORPUS, where="true")

VENUE_SUMMARY = f"""
    SELECT venue_id, count(*) AS reviews, avg((predicted_score = 4)::INT) AS positive_share,
           avg(label) FILTER (label BETWEEN 0 AND 4) AS mean_label
    FROM {_SCORED} GROUP BY venue_id"""

VENUE_TREND = f"""
    WITH scored AS MATERIALIZED (
        SELECT venue_id, posted_at::DATE AS posted_day, predicted_score FROM {_SCORED})
    SELECT d.venue_id, d.posted_day, count(*) FILTER (s.posted_day = d.posted_day) AS day_reviews,
           count(*) AS window_reviews, avg((predicted_score = 4)::INT) AS positive_share
    FROM (SELECT DISTINCT venue_id, posted_day FROM scored) d
    JOIN scored s
      ON s.venue_id = d.venue_id AND s.posted_day BETWEEN d.posted_day - 29 AND d.posted_day
    GROUP BY ALL"""

_SENTENCES = f"""(
    SELECT review, venue_id, label, unnest(string_split_regex(text, '[.!?\\n]')) AS text
    FROM (SELECT *, row_number() OVER () AS review FROM {_CORPUS}))"""

ASPECT_SENTIMENT = f"""
    SELECT venue_id, aspect, count(DISTINCT review) AS reviews,
           count(*) FILTER (predicted_score = 0) AS negative_sentences,
           count(*) FILTER (predicted_score = 4) AS positive_sentences
    FROM {frequency_predictions(_SENTENCES, where="true")},
         unnest(['food', 'service', 'staff', 'price', 'room']) AS named(aspect)
    WHERE list_contains(words, aspect) GROUP BY ALL"""
