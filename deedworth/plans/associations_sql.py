"""DuckDB SQL reference queries for the association jobs."""

from deedworth.deeds import DESCRIPTORS, MEASURES, NUMERIC_COLUMNS
from deedworth.plans.inputs_sql import TYPED_DEEDS, render_for_each, pearson_sql

_NOMINAL_COLUMNS = ("district", *DESCRIPTORS)
_CANDIDATE_FEATURES = (*MEASURES, "sale_day")

PAIRWISE_CORRELATIONS = f"""
WITH {TYPED_DEEDS},
cells (row_id, name, value) AS ({render_for_each(NUMERIC_COLUMNS, "SELECT row_id, '{name}', {name}::DOUBLE FROM typed_train")}),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (row_id)
)
SELECT column_a, column_b, count(x) AS pair_rows, {pearson_sql("x", "y")} AS correlation FROM pairs GROUP BY 1, 2
"""

PRICE_CORRELATION_RANKING = f"""
WITH {TYPED_DEEDS},
cells (feature, x, y) AS (
    {render_for_each(_CANDIDATE_FEATURES, "SELECT '{name}', {name}::DOUBLE, if({name} IS NULL, NULL, label) FROM labelled")}
),
scores AS (SELECT feature, count(x) AS pair_rows, {pearson_sql("x", "y")} AS correlation FROM cells GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INTEGER AS place,
       coalesce(abs(correlation) >= 0.1, false) AS is_kept
FROM scores
"""

UNCERTAINTY_COEFFICIENTS = f"""
WITH {TYPED_DEEDS},
cells (row_id, name, value) AS ({render_for_each(_NOMINAL_COLUMNS, "SELECT row_id, '{name}', {name}::VARCHAR FROM typed_train")}),
counts AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y, count(*) AS together
    FROM cells a JOIN cells b USING (row_id) WHERE a.name <> b.name GROUP BY ALL
),
shares AS (
    SELECT column_a, column_b, together / sum(together) OVER pair AS p_xy,
           sum(together) OVER (PARTITION BY column_a, column_b, x) / sum(together) OVER pair AS p_x,
           sum(together) OVER (PARTITION BY column_a, column_b, y) / sum(together) OVER pair AS p_y
    FROM counts WINDOW pair AS (PARTITION BY column_a, column_b)
)
SELECT column_a, column_b, count(*) AS value_pairs,
       CASE WHEN max(p_x) < 1 THEN 1 - fsum(p_xy * ln(p_xy / p_y)) / fsum(p_xy * ln(p_x)) END AS uncertainty
FROM shares GROUP BY 1, 2
"""

PRICE_CORRELATION_RATIOS = f"""
WITH {TYPED_DEEDS},
cells (column_name, category, label) AS ({render_for_each(_NOMINAL_COLUMNS, "SELECT '{name}', {name}::VARCHAR, label FROM labelled")}),
distances AS (
    SELECT column_name, category, label - avg(label) OVER (PARTITION BY column_name) AS own,
           avg(label) OVER (PARTITION BY column_name, category) - avg(label) OVER (PARTITION BY column_name) AS shared
    FROM cells
)
SELECT column_name, count(DISTINCT [category]) AS categories,
       CASE WHEN min(own) < max(own) THEN sqrt(sum(shared * shared) / sum(own * own)) END AS correlation_ratio
FROM distances GROUP BY 1
"""

AREA_SLOPES = f"""
WITH {TYPED_DEEDS}
SELECT neighborhood, count(*) AS deeds,
       CASE WHEN count(DISTINCT gross_sqft) > 1 THEN regr_slope(label, gross_sqft) END AS slope,
       CASE WHEN count(DISTINCT gross_sqft) > 1 THEN regr_intercept(label, gross_sqft) END AS intercept,
       {pearson_sql("gross_sqft", "label")} AS correlation
FROM labelled WHERE neighborhood IS NOT NULL AND gross_sqft IS NOT NULL GROUP BY 1
"""
