"""DuckDB reference SQL for the tuning experiments. Each setting trains a model from scratch."""

from starsift.plans.inputs_sql import (
    ACCURACY,
    FREQUENCY_PREDICTIONS,
    FREQUENCY_TRAINING,
    FREQUENCY_WORDS,
    PRESENCE_WORDS,
    TOKENS,
    current_feed,
    predictions,
    priors,
    reviews,
)

_SPLITS = ("review_train", "review_test")


def _explode_settings(table: str, settings: str) -> str:
    return f"(SELECT *, unnest({settings}) AS setting FROM {table})"


def _build_accuracy_report(
    setting_alias: str, settings: str, scored: str, extra_columns: str = ""
) -> str:
    """Build a query with one accuracy row per setting, including those with no predictions.

    ``extra_columns`` may reference the setting as ``s.setting``.
    """
    return f"""
        SELECT s.setting AS {setting_alias}, {extra_columns} {ACCURACY}
        FROM (SELECT unnest({settings}) AS setting) s
        LEFT JOIN {scored} p ON p.model = s.setting GROUP BY s.setting"""


def _filter_to_vocabulary(table: str, settings: str, words_expr: str) -> str:
    """Build a subquery of reviews per setting, limiting words to its vocabulary in ``kept``."""
    return f"""(
        WITH whole AS {reviews(_explode_settings(table, settings), words_expr, model="setting")}
        SELECT review_id, label, model, coalesce(k.words, []) AS words FROM whole
        LEFT JOIN (SELECT review_id, model, list(word) AS words
                   FROM (SELECT review_id, model, unnest(words) AS word FROM whole)
                   SEMI JOIN kept USING (model, word) GROUP BY ALL) k USING (review_id, model))"""


_TRAINING_REVIEWS = (
    "(SELECT count(*) FROM learned WHERE model = s.setting) AS training_reviews,"
)
_VOCABULARY_SIZE = (
    "(SELECT count(*) FROM kept WHERE model = s.setting) AS vocabulary_size,"
)

_FOLDS = "[0, 1, 2, 3, 4]"
_FOLD = "(review_id % 5 + 5) % 5"
_TRAINING_FOLDS_FILTER = f"label IN (0, 4) AND {_FOLD} != setting"
_FOLD_PREDICTIONS = predictions("learned", reviews("review_train", model=_FOLD))

CROSS_VALIDATION = f"""
    WITH learned AS
        {reviews(_explode_settings("review_train", _FOLDS), where=_TRAINING_FOLDS_FILTER, model="setting")}
    {_build_accuracy_report("fold", _FOLDS, _FOLD_PREDICTIONS, _TRAINING_REVIEWS)}"""

MONTHLY_BACKTEST = f"""
    WITH dated AS MATERIALIZED (
        SELECT * FROM {reviews("review_train", model="date_trunc('month', posted_at)::DATE")}
        WHERE posted_at IS NOT NULL),
    learned AS (
        SELECT months.model, label, words
        FROM dated JOIN (SELECT DISTINCT model FROM dated) months ON dated.model < months.model)
    SELECT model AS month_start,
           (SELECT count(*) FROM dated WHERE dated.model < p.model) AS training_reviews, {ACCURACY}
    FROM {predictions("learned", "dated")} p GROUP BY model"""

_PERCENTS = "[5, 10, 25, 50, 100]"
_CURVE_TEST = reviews(_explode_settings("review_test", _PERCENTS), model="setting")

LEARNING_CURVE = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (ORDER BY review_id) AS place, count(*) OVER () AS total
        FROM review_train WHERE label IN (0, 4)),
    learned AS (
        SELECT * FROM {reviews(_explode_settings("placed", _PERCENTS), model="setting")}
        WHERE place <= ceil(total * setting / 100))
    {_build_accuracy_report("train_percent", _PERCENTS, predictions("learned", _CURVE_TEST), _TRAINING_REVIEWS)}"""

_EXPONENTS = "[0, -4, -6, -8, -10, -12]"
_FLOOR_SPLITS = [
    reviews(
        _explode_settings(table, _EXPONENTS), words_expr, model="setting", presence=True
    )
    for table, words_expr in zip(
        _SPLITS, (PRESENCE_WORDS, f"list_distinct({PRESENCE_WORDS})")
    )
]

UNSEEN_FLOOR_ACCURACY = _build_accuracy_report(
    "floor_exponent",
    _EXPONENTS,
    predictions(*_FLOOR_SPLITS, tie=4, unseen="10 ^ t.model"),
)

_ALPHAS = "[0.01, 0.1, 0.5, 1, 2, 10]::DOUBLE[]"

SMOOTHING_ACCURACY = f"""
    WITH learned AS {reviews("review_train", PRESENCE_WORDS)},
    tested AS {reviews(_explode_settings("review_test", _ALPHAS), PRESENCE_WORDS, model="setting")},
    counts AS (
        SELECT word, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 4) AS n4,
               sum(n0) OVER () AS total0, sum(n4) OVER () AS total4, count(*) OVER () AS v
        FROM (SELECT label, unnest(words) AS word FROM learned) GROUP BY word),
    evidence AS (
        SELECT review_id, model, sum(ln((n4 + model) / (total4 + model * v))
                                     - ln((n0 + model) / (total0 + model * v))) AS lead
        FROM (SELECT review_id, model, unnest(words) AS word FROM tested) JOIN counts USING (word)
        GROUP BY ALL),
    odds AS (
        SELECT ln(max(prior) FILTER (score = 4) / max(prior) FILTER (score = 0))
        FROM {priors("learned")}),
    scored AS (
        SELECT model, label AS actual_score,
               4 * (coalesce(lead, 0) + (FROM odds) > 1e-9)::INT AS predicted_score
        FROM tested LEFT JOIN evidence USING (review_id, model))
    {_build_accuracy_report("alpha", _ALPHAS, "scored")}"""

_STOPWORD_LISTS = "['none', 'standard', 'frequent']"
_ABLATION_PREDICTIONS = predictions(
    *(_filter_to_vocabulary(table, _STOPWORD_LISTS, TOKENS) for table in _SPLITS)
)

STOPWORD_ACCURACY = f"""
    WITH tokens AS (SELECT unnest(words) AS word FROM {reviews("review_train", TOKENS)}),
    kept AS MATERIALIZED (
        SELECT 'none' AS model, word FROM tokens
        UNION SELECT 'standard', unnest(words) FROM {reviews("review_train", PRESENCE_WORDS)}
        UNION (SELECT 'frequent', word FROM tokens
               GROUP BY word ORDER BY count(*) DESC, word OFFSET 88))
    {_build_accuracy_report("stop_list", _STOPWORD_LISTS, _ABLATION_PREDICTIONS, _VOCABULARY_SIZE)}"""

_MIN_COUNTS = "[1, 2, 5, 20, 100]"
_PRUNING_PREDICTIONS = predictions(
    *(_filter_to_vocabulary(table, _MIN_COUNTS, FREQUENCY_WORDS) for table in _SPLITS)
)

PRUNING_ACCURACY = f"""
    WITH counts AS (
        SELECT word, count(*) AS n
        FROM (SELECT unnest(words) AS word FROM {FREQUENCY_TRAINING}) GROUP BY word),
    kept AS MATERIALIZED (
        SELECT setting AS model, word FROM {_explode_settings("counts", _MIN_COUNTS)} WHERE n >= setting)
    {_build_accuracy_report("min_count", _MIN_COUNTS, _PRUNING_PREDICTIONS, _VOCABULARY_SIZE)}"""

_TRAIN_WITH_FEED = f"""(
    SELECT label, text FROM review_train UNION ALL SELECT label, text FROM {current_feed()})"""

RETRAIN_COMPARISON = f"""
    SELECT actual_score, earlier.predicted_score AS old_prediction,
           later.predicted_score AS new_prediction, count(*) AS reviews
    FROM {FREQUENCY_PREDICTIONS} earlier
    JOIN {predictions(reviews(_TRAIN_WITH_FEED), reviews("review_test"))} later
        USING (review_id, actual_score)
    GROUP BY ALL"""
