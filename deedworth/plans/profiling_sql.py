"""DuckDB SQL reference queries for the exact profiling jobs."""

from deedworth.deeds import (
    CATEGORICALS,
    COLUMNS,
    DESCRIPTORS,
    MEASURES,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_FEATURES,
)
from deedworth.plans.inputs_sql import DEED_CELLS, TYPED_DEEDS, render_for_each

COLUMN_ROLES = f"""
WITH {DEED_CELLS}
SELECT dataset, column_name,
       CASE WHEN column_name IN {NUMERIC_FEATURES} THEN 'numeric' WHEN column_name IN {CATEGORICALS} THEN 'categorical'
            WHEN column_name = 'sale_price' THEN 'target' ELSE 'dropped' END AS role,
       CASE WHEN column_name IN {MODE_IMPUTED_COLUMNS} THEN 'mode' WHEN column_name = 'gross_sqft' THEN 'group_mean'
            WHEN column_name = 'district' THEN 'mean' END AS fill,
       count(*) AS table_rows, count(number) + count(text) AS known_rows
FROM cells GROUP BY dataset, column_name
"""

MISSING_CELL_RANKING = f"""
WITH {DEED_CELLS},
gaps (stage, column_name, missing_rows) AS (
    {render_for_each(COLUMNS, "SELECT 'raw', '{name}', count(*) - count({name}) FROM deeds_train")}
    UNION ALL
    SELECT 'marked', column_name, count(*) - count(number) - count(text) FROM cells WHERE dataset = 'train' GROUP BY 2
)
SELECT *, missing_rows / (SELECT count(*) FROM deeds_train) AS missing_share,
       row_number() OVER (PARTITION BY stage ORDER BY missing_rows DESC, column_name)::INTEGER AS place
FROM gaps WHERE missing_rows > 0
"""

COLUMN_MODES = f"""
WITH {DEED_CELLS},
leaders AS (
    SELECT column_name, number, text, count(number) + count(text) AS held FROM cells WHERE dataset = 'train'
    GROUP BY column_name, number, text QUALIFY held = max(held) OVER (PARTITION BY column_name)
)
SELECT column_name, min(number) AS mode_number, min(text) AS mode_text, max(held) AS mode_rows,
       count(*) FILTER (held > 0) AS tied_values
FROM leaders GROUP BY column_name
"""

TABLE_PROFILES = f"""
WITH {DEED_CELLS}
SELECT dataset, column_name, count(*) AS table_rows, count(*) - count(number) - count(text) AS missing_rows,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_values, min(number) AS min_value,
       max(number) AS max_value, avg(number) AS mean_value, stddev_samp(number) AS deviation
FROM cells GROUP BY dataset, column_name
"""

CATEGORY_SHARES = f"""
WITH {DEED_CELLS}
SELECT column_name, text AS category,
       count(*) FILTER (dataset = 'train') AS train_rows, count(*) FILTER (dataset = 'test') AS test_rows,
       train_rows / (SELECT nullif(count(*), 0) FROM deeds_train) AS train_share,
       test_rows / (SELECT nullif(count(*), 0) FROM deeds_test) AS test_share
FROM cells WHERE column_name IN {CATEGORICALS} GROUP BY column_name, text
"""

COMMON_HISTOGRAMS = f"""
WITH {DEED_CELLS},
known AS (SELECT * FROM cells WHERE column_name IN {MEASURES} AND number IS NOT NULL),
spans AS (SELECT column_name, min(number) AS lo, max(number) AS hi FROM known GROUP BY 1),
binned AS (
    SELECT dataset, column_name, if(hi = lo, 0, least(floor(15 * (number - lo) / (hi - lo)), 14)) AS bin_no
    FROM known JOIN spans USING (column_name)
),
bins AS (SELECT *, unnest(range(15)) AS bin_no FROM spans)
SELECT column_name, bins.bin_no::INTEGER AS bin_no, lo + bins.bin_no * (hi - lo) / 15 AS bin_start,
       count(*) FILTER (dataset = 'train') AS train_rows, count(*) FILTER (dataset = 'test') AS test_rows
FROM bins LEFT JOIN binned USING (column_name, bin_no) GROUP BY 1, 2, 3
"""

PRICES_BY_CATEGORY = f"""
WITH {TYPED_DEEDS},
cells (column_name, category, label) AS ({render_for_each(DESCRIPTORS, "SELECT '{name}', {name}, label FROM labelled")})
SELECT column_name, category, count(*) AS deeds, avg(label) AS mean_price, median(label) AS median_price
FROM cells GROUP BY column_name, category
"""

PRICES_BY_DECILE = f"""
WITH {TYPED_DEEDS},
cells (feature, value, label) AS (
    {render_for_each([*MEASURES, "sale_day"], "SELECT '{name}', {name}::DOUBLE, label FROM labelled")}
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 AS smaller,
           count(value) OVER (PARTITION BY feature) AS known
    FROM cells
)
SELECT feature, if(value IS NULL, -1, 10 * smaller // known)::INTEGER AS bin_no, count(*) AS deeds,
       min(value) AS min_value, max(value) AS max_value, avg(label) AS mean_price
FROM ranked GROUP BY 1, 2
"""
