"""DuckDB reference queries for the output tables after the feeds are fully processed."""

from deedworth.plans.inputs_sql import CURRENT_NOTICES, VALUATION_PAIRS

CURRENT_LABELS = f"""
WITH {CURRENT_NOTICES}
SELECT row_id, notice_id, nullif(sale_price, 0) AS label, notices
FROM current_notices
JOIN (SELECT row_id, count(DISTINCT notice_id) AS notices FROM closing_prices GROUP BY 1) USING (row_id)
"""

MONTHLY_VALUATION_ERRORS = f"""
WITH {VALUATION_PAIRS}
SELECT valuer, strftime(issued_at, '%Y-%m') AS issue_month, count(*) AS pairs, avg(error) AS mean_error,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM valuation_pairs GROUP BY 1, 2
"""
