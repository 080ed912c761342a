"""DuckDB SQL for the valuer error metrics."""

from deedworth.plans.inputs_sql import VALUATION_PAIRS, pearson_sql

VALUER_SCORES = f"""
WITH {VALUATION_PAIRS},
scores AS (
    SELECT valuer, count(*) AS pairs, avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(mse) AS rmse,
           CASE WHEN min(label) < max(label) THEN 1 - mse / var_pop(label) ELSE (mse = 0)::DOUBLE END AS r2,
           {pearson_sql("estimate", "label")} AS correlation
    FROM valuation_pairs GROUP BY valuer
)
SELECT *, row_number() OVER (ORDER BY rmse, valuer)::INTEGER AS place FROM scores
"""
