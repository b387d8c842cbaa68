"""Shared DuckDB SQL fragments used to build the reference queries.

They implement the definitions as directly as possible and share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

from starsift.functions.text import STOP_LISTS


def words(stopwords: Sequence[str], column: str = "text") -> str:
    """Build a SQL expression that tokenizes ``column`` and removes stopwords.

    U+0130 is special-cased: Unicode lowercases it to i plus a combining dot, which DuckDB omits.
    """
    lowered = f"lower(replace(coalesce({column}, ''), chr(304), 'i '))"
    tokens = f"regexp_extract_all({lowered}, '[a-z]+(?:''[a-z]+)*')"
    return f"list_filter({tokens}, lambda w: NOT list_contains({list(stopwords)}::VARCHAR[], w))"


TOKENS = words(())
PRESENCE_WORDS = words(STOP_LISTS["presence"])
FREQUENCY_WORDS = words(STOP_LISTS["frequency"])


def reviews(
    source: str,
    words_expr: str = FREQUENCY_WORDS,
    where: str = "label IN (0, 4)",
    model: str = "0",
    presence: bool = False,
) -> str:
    """Build a subquery that filters ``source`` and adds ``words`` and a ``model`` key."""
    query = (
        f"SELECT *, {model} AS model, {words_expr} AS words FROM {source} WHERE {where}"
    )
    return (
        f"(SELECT * FROM ({query}) WHERE len(words) > 0)" if presence else f"({query})"
    )


def priors(train: str) -> str:
    """Build a subquery of class priors: ``model, score, reviews, prior``."""
    return f"""(
        SELECT model, label AS score, count(*) AS reviews,
               count(*) / sum(count(*)) OVER (PARTITION BY model) AS prior
        FROM {train} GROUP BY model, label)"""


def likelihoods(train: str) -> str:
    """Build a subquery of likelihoods for words seen per class: ``model, score, word, n, p``."""
    return f"""(
        SELECT *, (n + 1) / (sum(n) OVER (PARTITION BY model, score)
                             + count(DISTINCT word) OVER (PARTITION BY model)) AS p
        FROM (SELECT model, label AS score, word, count(*) AS n
              FROM (SELECT model, label, unnest(words) AS word FROM {train}) GROUP BY ALL))"""


def class_scores(train: str, test: str, unseen: str = "1e-10") -> str:
    """Build a subquery with the ``log_posterior`` per test row and trained class (``score``)."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {test}),
        classes AS MATERIALIZED {priors(train)},
        sums AS (
            SELECT row_id, c.score, sum(ln(coalesce(p, {unseen}))) AS evidence
            FROM (SELECT row_id, model, unnest(words) AS word FROM numbered) t
            JOIN classes c ON c.model IS NOT DISTINCT FROM t.model
            LEFT JOIN {likelihoods(train)} l
              ON l.model IS NOT DISTINCT FROM t.model AND l.score = c.score AND l.word = t.word
            GROUP BY ALL)
        SELECT t.*, c.score, ln(prior) + coalesce(evidence, 0) AS log_posterior
        FROM numbered t JOIN classes c ON c.model IS NOT DISTINCT FROM t.model
        LEFT JOIN sums s ON s.row_id = t.row_id AND s.score = c.score)"""


def predictions(train: str, test: str, tie: int = 0, unseen: str = "1e-10") -> str:
    """Build a subquery with both log posteriors, the margin and the predicted class.

    Only test rows with a two-class model are included.
    """
    return f"""(
        SELECT *, label AS actual_score,
               log_posterior_score_4 - log_posterior_score_0 AS margin,
               CASE WHEN abs(margin) <= 1e-9 THEN {tie} WHEN margin > 0 THEN 4 ELSE 0 END
                   AS predicted_score
        FROM (SELECT * EXCLUDE (score, log_posterior),
                     max(log_posterior) FILTER (score = 0) AS log_posterior_score_0,
                     max(log_posterior) FILTER (score = 4) AS log_posterior_score_4
              FROM {class_scores(train, test, unseen)} GROUP BY ALL HAVING count(*) = 2))"""


def presence_predictions(source: str, where: str = "label IN (0, 4)") -> str:
    """Build a subquery scoring ``source`` with the presence model trained on ``review_train``."""
    test = reviews(source, f"list_distinct({PRESENCE_WORDS})", where, presence=True)
    return predictions(PRESENCE_TRAINING, test, tie=4)


def frequency_predictions(source: str, where: str = "label IN (0, 4)") -> str:
    """Build a subquery scoring ``source`` with the frequency model trained on ``review_train``."""
    return predictions(FREQUENCY_TRAINING, reviews(source, where=where))


def current_feed(where: str = "true") -> str:
    """Build a subquery of the latest revision of each feed review, excluding deleted reviews."""
    return f"""(
        SELECT * FROM review_feed WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY revision DESC) = 1
            AND NOT is_deleted)"""


PRESENCE_TRAINING = reviews("review_train", PRESENCE_WORDS, presence=True)
FREQUENCY_TRAINING = reviews("review_train")
PRESENCE_PREDICTIONS = presence_predictions("review_test")
FREQUENCY_PREDICTIONS = frequency_predictions("review_test")

SCORES = "log_posterior_score_0, log_posterior_score_4, predicted_score"

ACCURACY = """count(predicted_score) AS total_reviews,
    100 * avg((actual_score = predicted_score)::INT) AS accuracy_percentage"""

CHECKED_RECORDS = """(
    SELECT record_id, data_mode, label, text,
           CASE WHEN record IS NULL THEN 'malformed'
                WHEN coalesce(label_type, 'NULL') = 'NULL' THEN 'no_label'
                WHEN label IS NULL THEN 'bad_label' ELSE 'ok' END AS status
    FROM (
        SELECT record_id, record,
               CASE WHEN starts_with(file_name, 'train_data/') THEN 'train'
                    WHEN starts_with(file_name, 'test_data/') THEN 'test' END AS data_mode,
               json_type(record, '$.label') AS label_type,
               json_extract_string(record, '$.label') AS spelling,
               CASE WHEN try_cast(spelling AS DOUBLE) IN (0, 1, 2, 3, 4)
                     AND (label_type != 'VARCHAR' OR length(spelling) = 1)
                    THEN spelling::DOUBLE::INT END AS label,
               CASE WHEN json_type(record, '$.text') = 'VARCHAR'
                    THEN json_extract_string(record, '$.text') END AS text
        FROM (SELECT DISTINCT record_id, file_name,
                     CASE WHEN json_valid(data)
                          THEN CASE WHEN json_type(data) = 'OBJECT' THEN data END END AS record
              FROM review_landing)))"""
