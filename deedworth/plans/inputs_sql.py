"""Common table expressions (CTEs) shared by the DuckDB queries, over views named after the input tables."""

from collections.abc import Iterable

from deedworth.deeds import (
    CATEGORICALS,
    LAYOUTS,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    NUMERIC_FEATURES,
    Field,
)


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a numeric string as a finite double, yielding null if it is invalid."""
    pattern = "[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def pearson_sql(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation, yielding null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def render_for_each(
    names: Iterable[str], template: str, separator: str = "\nUNION ALL "
) -> str:
    """Render the template with each ``{name}`` and its 0-based index ``{place}``, and join the results."""
    return separator.join(
        template.format(name=name, place=index) for index, name in enumerate(names)
    )


def _typed_column_sql(field: Field) -> str:
    if field.data_type == "bigint":
        return f"nullif({field.name}, 0)"
    expr = f"nullif(nullif({field.name}, ' -  '), '0')"
    return parse_number_sql(expr) if field.name in NUMERIC_STRING_COLUMNS else expr


def _typed_deeds_sql(dataset: str) -> str:
    columns = ", ".join(
        f"{_typed_column_sql(field)} AS {field.name}" for field in LAYOUTS[dataset]
    )
    return f"SELECT row_id, {columns} FROM deeds_{dataset}"


def _column_cells_sql(dataset: str, name: str) -> str:
    values = (
        f"{name}::DOUBLE, NULL::VARCHAR"
        if name in NUMERIC_COLUMNS
        else f"NULL::DOUBLE, {name}"
    )
    return f"SELECT '{dataset}', row_id, '{name}', {values} FROM typed_{dataset}"


SALE_DAY = """
CASE WHEN regexp_matches(sale_date, '^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}')
     THEN try_cast(replace(left(sale_date, 10), '/', '-') AS DATE) END"""

TYPED_DEEDS = f"""
typed_train AS ({_typed_deeds_sql("train")}),
typed_test AS ({_typed_deeds_sql("test")}),
typed AS (SELECT 'train' AS dataset, * FROM typed_train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM typed_test),
labelled AS (
    SELECT *, sale_price AS label, {SALE_DAY} - DATE '1970-01-01' AS sale_day FROM typed_train WHERE sale_price <> 0
)"""

DEED_CELLS = f"""{TYPED_DEEDS},
cells (dataset, row_id, column_name, number, text) AS (
    {" UNION ALL ".join(_column_cells_sql(dataset, field.name) for dataset, layout in LAYOUTS.items() for field in layout)}
)"""

CURRENT_NOTICES = f"""
current_notices AS (
    SELECT row_id, notice_id, {parse_number_sql("nullif(sale_price, '0')")} AS sale_price
    FROM closing_prices WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY recorded_at DESC, notice_id DESC) = 1
)"""

VALUATION_PAIRS = f"""{TYPED_DEEDS},
valuation_pairs AS (
    SELECT valuer, issued_at, estimate, label, estimate - label AS error
    FROM (SELECT DISTINCT * FROM valuations WHERE isfinite(estimate)) JOIN labelled USING (row_id)
)"""


def filled_deeds_sql(dataset: str, fit_dataset: str) -> str:
    """Return a query that imputes the typed deeds of ``dataset`` with values learned from ``fit_dataset``."""
    modes = render_for_each(
        MODE_IMPUTED_COLUMNS,
        f"coalesce({{name}}, (SELECT {{name}} FROM modes_{fit_dataset})) AS {{name}}",
        ", ",
    )
    return f"""
    SELECT deeds.* REPLACE (coalesce(gross_sqft, area, (SELECT area FROM fallback_{fit_dataset})) AS gross_sqft)
    FROM (SELECT * REPLACE ({modes}) FROM typed_{dataset}) deeds LEFT JOIN areas_{fit_dataset} USING (residential_units)"""


def cleaning_ctes(dataset: str) -> str:
    """Return CTEs ending in ``clean_<dataset>``: the imputed deeds, excluding unlabelled training rows."""
    non_null_sql = f"SELECT {{name}} FROM typed_{dataset} WHERE {{name}} IS NOT NULL"
    mode_sql = f"{non_null_sql} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"""
modes_{dataset} AS (SELECT {render_for_each(MODE_IMPUTED_COLUMNS, f"({mode_sql}) AS {{name}}", ", ")}),
grouped_{dataset} AS (
    SELECT coalesce(residential_units, (SELECT residential_units FROM modes_{dataset})) AS residential_units, gross_sqft
    FROM typed_{dataset}
),
areas_{dataset} AS (SELECT residential_units, avg(gross_sqft) AS area FROM grouped_{dataset} GROUP BY 1),
fallback_{dataset} AS (
    SELECT coalesce(gross_sqft, area) AS area FROM grouped_{dataset} JOIN areas_{dataset} USING (residential_units)
    WHERE area IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
clean_{dataset} AS ({filled_deeds_sql(dataset, dataset)} {"WHERE sale_price <> 0" if dataset == "train" else ""})"""


def spread_ctes(table: str) -> str:
    """Return CTEs ending in ``<table>_spreads``: the stddev of each feature and of its group means per categorical."""
    return f"""
{table}_numbers (row_id, feature_no, feature, value) AS (
    {render_for_each(NUMERIC_FEATURES, f"SELECT row_id, {{place}}, '{{name}}', {{name}}::DOUBLE FROM {table}")}
),
{table}_categories (row_id, column_no, column_name, category) AS (
    {render_for_each(CATEGORICALS, f"SELECT row_id, {{place}}, '{{name}}', {{name}} FROM {table}")}
),
{table}_means AS (
    SELECT column_no, column_name, feature_no, feature, category, avg(value) FILTER (category IS NOT NULL) AS mean
    FROM {table}_categories JOIN {table}_numbers USING (row_id) GROUP BY ALL
),
{table}_spreads AS (
    SELECT column_no, column_name, feature_no, feature, count(mean) AS categories, feature_deviation,
           stddev_samp(mean) AS means_deviation,
           coalesce(stddev_samp(mean) > any_value(feature_deviation) * (1 + 1e-9), false) AS passes
    FROM {table}_means
    JOIN (SELECT feature, stddev_samp(value) AS feature_deviation FROM {table}_numbers GROUP BY 1) USING (feature)
    GROUP BY column_no, column_name, feature_no, feature, feature_deviation
)"""


def encoding_choice_ctes(dataset: str) -> str:
    """Return recursive CTEs ending in ``sources_<dataset>``: the source feature of each mean-encoded categorical."""
    return f"""{cleaning_ctes(dataset)}, {spread_ctes(f"clean_{dataset}")},
walk_{dataset} (step, assigned, resting, taken_column, taken_feature) AS (
    SELECT 0, []::VARCHAR[], false, NULL::VARCHAR, NULL::VARCHAR
    UNION ALL
    SELECT step + 1, if(takes, list_append(assigned, column_name), assigned), if(free, takes, waits),
           if(takes, column_name, NULL), feature
    FROM (
        SELECT *, NOT list_contains(assigned, column_name) AS free, resting AND column_no > 0 AS waits,
               free AND NOT waits AND passes AS takes
        FROM walk_{dataset} JOIN clean_{dataset}_spreads ON step = feature_no * {len(CATEGORICALS)} + column_no
    )
),
sources_{dataset} (column_name, feature) AS (
    SELECT taken_column, taken_feature FROM walk_{dataset} WHERE taken_column IS NOT NULL
)"""
