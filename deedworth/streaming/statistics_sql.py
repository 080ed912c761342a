"""DuckDB reference queries for the streaming statistics after all training deeds are processed."""

from deedworth.deeds import CATEGORICALS
from deedworth.plans.inputs_sql import (
    DEED_CELLS,
    SALE_DAY,
    TYPED_DEEDS,
    cleaning_ctes,
    render_for_each,
)

MISSING_COUNTS_BY_MONTH = f"""
WITH {DEED_CELLS}
SELECT coalesce(strftime({SALE_DAY}, '%Y-%m'), 'unknown') AS sale_month, column_name, count(*) AS deeds,
       count(*) - count(number) - count(text) AS missing_rows, missing_rows / deeds AS missing_share
FROM cells JOIN deeds_train USING (row_id) WHERE dataset = 'train' GROUP BY 1, 2
"""

AREA_FILL_MEANS = f"""
WITH {TYPED_DEEDS}, {cleaning_ctes("train")}
SELECT residential_units, residential_units = (SELECT residential_units FROM modes_train) AS is_mode,
       count(*) AS deeds, count(gross_sqft) AS known_areas, avg(gross_sqft) AS mean_gross_sqft
FROM grouped_train WHERE residential_units IS NOT NULL GROUP BY 1
"""

CATEGORY_MEANS = f"""
WITH {TYPED_DEEDS},
cells AS ({render_for_each(CATEGORICALS, "SELECT '{name}' AS column_name, {name} AS category, * FROM typed_train")})
SELECT column_name, category, count(*) AS deeds, avg(gross_sqft) AS mean_gross_sqft,
       avg(total_units) AS mean_total_units, avg(year_built) AS mean_year_built
FROM cells WHERE category IS NOT NULL GROUP BY 1, 2
"""
