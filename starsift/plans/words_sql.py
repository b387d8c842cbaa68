"""DuckDB reference SQL for the tokenization and vocabulary queries."""

from starsift.plans.inputs_sql import FREQUENCY_WORDS, PRESENCE_WORDS
from starsift.plans.loading_sql import LOADED_REVIEWS

TOKENIZED_REVIEWS = f"SELECT review_id, {PRESENCE_WORDS} AS words FROM review_train"

WORDS_UNDER_BOTH_PROFILES = f"""
    SELECT review_id, {PRESENCE_WORDS} AS presence_words, {FREQUENCY_WORDS} AS frequency_words
    FROM review_test"""

WORD_OCCURRENCES = f"""
    SELECT review_id, unnest({PRESENCE_WORDS}) AS word, label AS score
    FROM review_train WHERE label IN (0, 4)"""

BAG_OF_WORDS = f"""
    SELECT review_id, word, count(*) AS word_count, score FROM ({WORD_OCCURRENCES}) GROUP BY ALL"""

CORPUS_PROFILE = f"""
    SELECT data_mode, label, count(*) AS reviews, count(*) - count(text) AS null_texts,
           count(*) FILTER (len(words) = 0) AS wordless_reviews,
           sum(len(words))::BIGINT AS word_occurrences,
           len(list_distinct(flatten(list(words)))) AS distinct_words, max(len(words)) AS max_words
    FROM (SELECT *, {PRESENCE_WORDS} AS words FROM ({LOADED_REVIEWS})) GROUP BY ALL"""

INDICATIVE_WORDS = f"""
    SELECT score,
           row_number() OVER (PARTITION BY score ORDER BY count_ratio DESC, word)::INT AS word_rank,
           word, class_count, other_count, count_ratio
    FROM (SELECT score, word, count(*) AS class_count,
                 (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS other_count,
                 (class_count + 1) / (other_count + 1) AS count_ratio
          FROM ({WORD_OCCURRENCES}) GROUP BY score, word)
    WHERE class_count >= 5 QUALIFY word_rank <= 50"""

WORD_CHI_SQUARE = f"""
    SELECT word, a::BIGINT AS reviews_0, b::BIGINT AS reviews_4,
           (a + b + c + d) * (a * d - b * c) ^ 2
               / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
    FROM (SELECT word, count(*) FILTER (score = 0)::DOUBLE AS a,
                 count(*) FILTER (score = 4)::DOUBLE AS b,
                 (SELECT count(*) FROM review_train WHERE label = 0) - a AS c,
                 (SELECT count(*) FROM review_train WHERE label = 4) - b AS d
          FROM ({BAG_OF_WORDS}) GROUP BY word)"""

RISING_WORDS = f"""
    WITH dated AS (
        SELECT year(posted_at)::INT AS year, label, list_distinct({PRESENCE_WORDS}) AS words
        FROM review_train),
    years AS (SELECT year, count(*) AS total FROM dated GROUP BY year),
    uses AS (
        SELECT word, year, count(*) AS n, avg((label = 4)::INT) FILTER (label IN (0, 4)) AS share
        FROM (SELECT year, label, unnest(words) AS word FROM dated) GROUP BY ALL)
    SELECT * EXCLUDE pooled FROM (
        SELECT b.word, b.year, coalesce(a.n, 0) AS previous_reviews, b.n AS reviews,
               b.share AS positive_share,
               (reviews + previous_reviews) / (y.total + x.total) AS pooled,
               (reviews / y.total - previous_reviews / x.total)
                   / nullif(sqrt(pooled * (1 - pooled) * (1 / y.total + 1 / x.total)), 0) AS rise_z
        FROM uses b JOIN years y ON y.year = b.year JOIN years x ON x.year = b.year - 1
        LEFT JOIN uses a ON a.word = b.word AND a.year = x.year
        WHERE b.n * x.total >= 2 * coalesce(a.n, 0) * y.total)
    WHERE rise_z >= 4"""

UNSEEN_WORD_RATES = f"""
    WITH seen AS (
        SELECT word, CASE WHEN min(score) != max(score) THEN 'both' ELSE 'only_' || min(score) END
                   AS kind
        FROM ({WORD_OCCURRENCES}) GROUP BY word)
    SELECT label AS actual_score, coalesce(kind, 'neither') AS seen_in,
           count(DISTINCT word) AS distinct_words, count(*) AS occurrences,
           count(DISTINCT review_id) AS reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY label) AS occurrence_share
    FROM (SELECT review_id, label, unnest({PRESENCE_WORDS}) AS word
          FROM review_test WHERE label IN (0, 4))
    LEFT JOIN seen USING (word) GROUP BY label, kind"""

FREQUENT_WORDS = f"""
    SELECT score, word, count(*) AS estimated_count,
           (sum(count(*)) OVER (PARTITION BY score))::BIGINT AS total_word_count
    FROM ({WORD_OCCURRENCES}) GROUP BY score, word
    QUALIFY 200 * estimated_count >= total_word_count"""

EXACT_VOCABULARY_GROWTH = f"""
    WITH dated AS (
        SELECT date_trunc('month', posted_at)::DATE AS month_start, unnest({PRESENCE_WORDS}) AS word
        FROM review_train WHERE label IN (0, 4) AND posted_at IS NOT NULL),
    firsts AS (SELECT min(month_start) AS first_month FROM dated GROUP BY word)
    SELECT month_start, count(*) AS word_occurrences, count(DISTINCT word) AS month_words,
           (SELECT count(*) FROM firsts WHERE first_month <= month_start) AS cumulative_words
    FROM dated GROUP BY month_start"""

DAILY_WORD_DRIFT = f"""
    WITH versions AS MATERIALIZED (
        SELECT received_at::DATE AS received_day, {PRESENCE_WORDS} AS words
        FROM (SELECT DISTINCT * FROM review_feed WHERE NOT is_deleted)),
    days AS (
        SELECT received_day, count(*) AS versions, sum(len(words))::BIGINT AS word_occurrences
        FROM versions GROUP BY ALL),
    own AS (
        SELECT received_day, word, count(*) / sum(count(*)) OVER (PARTITION BY received_day) AS p
        FROM (SELECT received_day, unnest(words) AS word FROM versions)
        GROUP BY received_day, word),
    usual AS (
        SELECT word, count(*) / sum(count(*)) OVER () AS q FROM ({WORD_OCCURRENCES}) GROUP BY word),
    divergences AS (
        SELECT received_day, (sum(p * log2(2 * p / (p + coalesce(q, 0))))
                              + sum(q * log2(2 * q / (q + coalesce(p, 0))))) / 2 AS divergence
        FROM own FULL JOIN (SELECT received_day, word, q FROM days, usual)
        USING (received_day, word) GROUP BY received_day)
    SELECT * FROM days LEFT JOIN divergences USING (received_day)"""
