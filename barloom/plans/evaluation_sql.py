"""The model evaluation queries over logged scores in DuckDB SQL."""

from itertools import product

from barloom.columns import BASE_MODELS, SIGNAL_CLASSES, MODELS
from barloom.plans.backtests_sql import PERFORMANCE_METRICS, ledger_sql
from barloom.plans.indicators_sql import WINDOWED_BARS
from barloom.plans.inputs_sql import CLASS_CODES

ARGMAX_CLASS = """
CASE WHEN list_max(p) - p[1] <= 1e-9 THEN 0 WHEN list_max(p) - p[2] <= 1e-9 THEN 1 ELSE 2 END"""

VALID_SCORES = f"""
SELECT symbol, bar_date, model_name, probabilities AS p, coalesce(held_out, false) AS held_out
FROM model_scores WHERE model_name IN {BASE_MODELS}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date, model_name ORDER BY scored_at DESC) = 1
    AND len(p) = 3 AND isfinite(p[1]) AND isfinite(p[2]) AND isfinite(p[3])
"""

ENSEMBLE_SCORES = f"""
SELECT symbol, bar_date, 'ensemble' AS model_name, [avg(p[1]), avg(p[2]), avg(p[3])] AS p,
    bool_and(held_out) AS held_out
FROM ({VALID_SCORES}) GROUP BY symbol, bar_date HAVING count(*) = 5
"""

SOFT_VOTE = f"""
SELECT symbol, bar_date, p[1] AS p_hold, p[2] AS p_sell, p[3] AS p_buy, {ARGMAX_CLASS} AS prediction,
    held_out
FROM ({ENSEMBLE_SCORES})
"""

LOGGED_PREDICTIONS = f"""
SELECT symbol, bar_date, model_name, {ARGMAX_CLASS} AS prediction, held_out, target, close_price
FROM (({VALID_SCORES}) UNION ALL ({ENSEMBLE_SCORES})) JOIN ({WINDOWED_BARS}) USING (symbol, bar_date)
"""

HELD_OUT_PREDICTIONS = f"SELECT * FROM ({LOGGED_PREDICTIONS}) WHERE held_out"

CONFUSION_MATRICES = f"""
SELECT symbol, model_name, actual AS target, guess AS prediction,
    count(*) FILTER (scored.target = actual AND scored.prediction = guess) AS n
FROM ({HELD_OUT_PREDICTIONS}) AS scored, {CLASS_CODES} AS actuals(actual), {CLASS_CODES} AS guesses(guess)
GROUP BY symbol, model_name, actual, guess
"""

CLASSIFICATION_REPORT = f"""
SELECT symbol, model_name, class_code, class_label,
    count(*) FILTER (target = class_code) AS n_actual,
    count(*) FILTER (prediction = class_code) AS n_predicted,
    count(*) FILTER (target = class_code AND prediction = class_code) AS n_correct,
    n_correct / greatest(n_predicted, 1) AS class_precision,
    n_correct / greatest(n_actual, 1) AS class_recall,
    2 * n_correct / greatest(n_actual + n_predicted, 1) AS class_f1
FROM ({HELD_OUT_PREDICTIONS}), {CLASS_CODES} AS classes(class_code, class_label)
GROUP BY symbol, model_name, class_code, class_label
"""

MODEL_METRICS = f"""
SELECT symbol, model_name, sum(n_actual)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
    sum(n_actual * class_precision) / n_rows AS weighted_precision,
    sum(n_actual * class_recall) / n_rows AS weighted_recall,
    sum(n_actual * class_f1) / n_rows AS weighted_f1
FROM ({CLASSIFICATION_REPORT}) GROUP BY symbol, model_name
"""

MODEL_ROC_CURVES = f"""
WITH scored AS MATERIALIZED (
    SELECT model_name, class_code, round(p[class_code + 1], 9) AS threshold,
        target = class_code AS is_positive
    FROM (({VALID_SCORES}) UNION ALL ({ENSEMBLE_SCORES})) JOIN ({WINDOWED_BARS}) USING (symbol, bar_date),
        {CLASS_CODES} AS classes(class_code)
    WHERE held_out
), ranked AS (
    SELECT *, dense_rank() OVER falling AS point_no,
        count(*) FILTER (is_positive) OVER falling AS true_positives,
        count(*) FILTER (NOT is_positive) OVER falling AS false_positives,
        count(*) FILTER (is_positive) OVER tied AS tied_positives,
        nullif(count(*) FILTER (is_positive) OVER curve, 0) AS positives,
        nullif(count(*) FILTER (NOT is_positive) OVER curve, 0) AS negatives
    FROM scored
    WINDOW curve AS (PARTITION BY model_name, class_code),
        falling AS (PARTITION BY model_name, class_code ORDER BY threshold DESC),
        tied AS (PARTITION BY model_name, class_code, threshold)
)
SELECT DISTINCT model_name, class_code, point_no, threshold, true_positives, false_positives,
    true_positives / positives AS true_positive_rate,
    false_positives / negatives AS false_positive_rate,
    avg((true_positives - tied_positives / 2) / positives) FILTER (NOT is_positive)
        OVER (PARTITION BY model_name, class_code) AS auc
FROM ranked
"""


def _scorecard_columns_sql(model: str) -> str:
    metric_cols = [
        f"max({metric}) FILTER (model_name = '{model}') AS {model}_{metric.split('_')[-1]}"
        for metric in (
            "accuracy",
            "weighted_precision",
            "weighted_recall",
            "weighted_f1",
        )
    ]
    confusion_cols = [
        f"max(n) FILTER (model_name = '{model}' AND target = {actual} AND prediction = {predicted})"
        f" AS {model}_cm_{actual}_{predicted}"
        for actual, predicted in product(SIGNAL_CLASSES, SIGNAL_CLASSES)
    ]
    return ", ".join(metric_cols + confusion_cols)


MODEL_SCORECARD = f"""
SELECT symbol, {", ".join(map(_scorecard_columns_sql, MODELS))}
FROM ({MODEL_METRICS}) JOIN ({CONFUSION_MATRICES}) USING (symbol, model_name)
GROUP BY symbol
"""

MOST_ACCURATE = f"""
first(model_name ORDER BY accuracy DESC, list_position({list(MODELS)}, model_name))"""

BEST_MODELS = f"""
SELECT symbol, {MOST_ACCURATE} FILTER (model_name <> 'ensemble') AS best_base_model,
    max(accuracy) FILTER (model_name <> 'ensemble') AS base_accuracy,
    {MOST_ACCURATE} AS best_overall_model, max(accuracy) AS overall_accuracy
FROM ({MODEL_METRICS}) GROUP BY symbol
"""

MODEL_LEADERBOARD = f"""
SELECT model_name, count(*) AS n_symbols, sum(metrics.n_rows)::BIGINT AS n_rows,
    sum(accuracy * metrics.n_rows) / sum(metrics.n_rows) AS pooled_accuracy,
    avg(accuracy) AS mean_accuracy, avg(weighted_f1) AS mean_f1,
    count(*) FILTER (model_name = best_overall_model) AS n_wins
FROM ({MODEL_METRICS}) AS metrics JOIN ({BEST_MODELS}) USING (symbol)
GROUP BY model_name
"""

MONTHLY_SIGNAL_ACCURACY = f"""
SELECT symbol, date_trunc('month', bar_date)::DATE AS month_start, model_name,
    count(*) AS n_signals, count(*) FILTER (prediction = 2) AS n_buy,
    count(*) FILTER (prediction = 1) AS n_sell, count(*) FILTER (prediction = target) AS n_correct,
    n_correct / n_signals AS accuracy
FROM ({HELD_OUT_PREDICTIONS}) JOIN ({BEST_MODELS}) USING (symbol)
WHERE model_name = best_overall_model
GROUP BY symbol, month_start, model_name
"""

PREDICTIONS_AS_SIGNALS = (
    f"SELECT *, prediction AS signal_code FROM ({LOGGED_PREDICTIONS})"
)

BACKTEST_BY_MODEL = f"""
SELECT symbol, model_name, {PERFORMANCE_METRICS},
    model_name IS NOT DISTINCT FROM best_base_model AS is_best_base
FROM ({ledger_sql(PREDICTIONS_AS_SIGNALS, "symbol, model_name")})
LEFT JOIN ({BEST_MODELS}) USING (symbol)
GROUP BY symbol, model_name, best_base_model
"""
