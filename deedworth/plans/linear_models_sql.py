"""DuckDB SQL for the single-feature baseline."""

from deedworth.deeds import NUMERIC_FEATURES
from deedworth.plans.inputs_sql import TYPED_DEEDS, render_for_each, pearson_sql

_NON_NULL_VALUES_TEMPLATE = "SELECT {place}, '{name}', {name}::DOUBLE, label FROM labelled WHERE {name} IS NOT NULL"

BASELINE_PRICES = f"""
WITH {TYPED_DEEDS},
known (feature_no, feature, value, label) AS (
    {render_for_each(NUMERIC_FEATURES, _NON_NULL_VALUES_TEMPLATE)}
),
best AS (
    SELECT feature, regr_slope(label, value) AS slope, regr_intercept(label, value) AS intercept, avg(value) AS mean
    FROM known GROUP BY feature_no, feature
    ORDER BY abs({pearson_sql("value", "label")}) DESC NULLS LAST, feature_no LIMIT 1
),
inputs (row_id, feature, value) AS (
    {render_for_each(NUMERIC_FEATURES, "SELECT row_id, '{name}', {name}::DOUBLE FROM typed_test")}
)
SELECT row_id, feature, slope, intercept, intercept + slope * coalesce(value, mean) AS prediction
FROM inputs JOIN best USING (feature)
"""
