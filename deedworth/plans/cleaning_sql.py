"""DuckDB SQL reference queries for the cleaning jobs."""

from deedworth.deeds import (
    MODE_IMPUTED_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    NUMERIC_FEATURES,
)
from deedworth.plans.inputs_sql import (
    TYPED_DEEDS,
    cleaning_ctes,
    render_for_each,
    parse_number_sql,
)

TYPED_TRAINING_DEEDS = f"WITH {TYPED_DEEDS} SELECT * FROM typed_train"

MALFORMED_NUMBER_CELLS = f"""
WITH cells (dataset, row_id, column_name, cell_text) AS (
    {render_for_each(NUMERIC_STRING_COLUMNS, "SELECT 'train', row_id, '{name}', {name} FROM deeds_train")}
    UNION ALL {render_for_each(["land_sqft", "gross_sqft"], "SELECT 'test', row_id, '{name}', {name} FROM deeds_test")}
)
SELECT * FROM cells WHERE cell_text <> ' -  ' AND {parse_number_sql("cell_text")} IS NULL
"""

REINDEXED_LABELS = f"""
WITH {TYPED_DEEDS}
SELECT row_id, old_index, row_number() OVER (ORDER BY row_id) - 1 AS new_index, sale_price AS label
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS old_index FROM typed_train)
WHERE sale_price <> 0
"""

PRICES_IN_RANGE = f"""
SELECT * FROM (SELECT row_id, neighborhood, building_type, {parse_number_sql("sale_price")} AS sale_price FROM deeds_train)
WHERE sale_price BETWEEN 100 AND 5e9
"""

CLIPPED_PRICES = f"""
WITH {TYPED_DEEDS}
SELECT row_id, sale_price,
       CASE WHEN sale_price < 100 THEN 100 WHEN sale_price > 5e9 THEN 5e9 ELSE sale_price END AS clipped_price,
       CASE WHEN sale_price < 100 THEN 'low' WHEN sale_price > 5e9 THEN 'high'
            WHEN sale_price IS NOT NULL THEN 'inside' END AS side
FROM typed_train
"""


def _mode_fill_sql(dataset: str) -> str:
    columns = render_for_each(
        MODE_IMPUTED_COLUMNS,
        f"coalesce({{name}}, (SELECT {{name}} FROM modes_{dataset})) AS {{name}}",
        ", ",
    )
    null_count = render_for_each(
        MODE_IMPUTED_COLUMNS, "({name} IS NULL)::INTEGER", " + "
    )
    return f"SELECT '{dataset}' AS dataset, row_id, {columns}, {null_count} AS filled_cells FROM typed_{dataset}"


MODE_FILLED_DEEDS = f"""
WITH {TYPED_DEEDS}, {cleaning_ctes("train")}, {cleaning_ctes("test")}
{_mode_fill_sql("train")} UNION ALL {_mode_fill_sql("test")}
"""

_FILL_CASCADE_TEMPLATE = """
coalesce({name}_partly, (
    SELECT {name}_partly FROM partly WHERE {name}_partly IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)) AS {name}_sqft,
CASE WHEN partly.{name}_sqft IS NOT NULL THEN 'given' WHEN {name}_partly IS NOT NULL THEN 'group_mean'
     ELSE 'mode' END AS {name}_source"""

FILLED_AREAS = f"""
WITH {TYPED_DEEDS}, {cleaning_ctes("train")},
partly AS (
    SELECT *, coalesce(gross_sqft, avg(gross_sqft) OVER (PARTITION BY units)) AS gross_partly,
           coalesce(land_sqft, avg(land_sqft) OVER (PARTITION BY units)) AS land_partly
    FROM (SELECT *, coalesce(residential_units, (SELECT residential_units FROM modes_train)) AS units FROM typed_train)
)
SELECT row_id, units AS residential_units, {render_for_each(["gross", "land"], _FILL_CASCADE_TEMPLATE, ", ")} FROM partly
"""

MEAN_FILLED_FEATURES = f"""
WITH {TYPED_DEEDS}
SELECT row_id, {render_for_each(NUMERIC_FEATURES, "coalesce({name}::DOUBLE, avg({name}) OVER ()) AS {name}", ", ")}
FROM typed_train
"""

CLEAN_TRAINING_DEEDS = f"""
WITH {TYPED_DEEDS}, {cleaning_ctes("train")}
SELECT row_id, sale_price AS label, * EXCLUDE (row_id, sale_price, commercial_units, land_sqft, easement, sale_date)
FROM clean_train
"""
