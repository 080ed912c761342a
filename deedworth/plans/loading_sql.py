"""DuckDB SQL for the CSV ingestion jobs."""

from deedworth.deeds import COLUMNS, LAYOUTS
from deedworth.plans.inputs_sql import parse_number_sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _is_integer_sql(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def _accepted_records_sql(dataset: str) -> str:
    columns = ", ".join(
        f"try_cast(nullif(fields[{position}], '') AS {field.data_type}) AS {field.name}"
        for position, field in enumerate(LAYOUTS[dataset], start=1)
    )
    return f"SELECT line_id, dataset, {columns} FROM checked WHERE reason IS NULL AND dataset = '{dataset}'"


_EXPECTED_HEADERS = ", ".join(
    f"('{dataset}', '{','.join(field.header for field in layout)}')"
    for dataset, layout in LAYOUTS.items()
)
_INTEGER_FIELD_POSITIONS = [
    position
    for position, field in enumerate(LAYOUTS["test"], start=1)
    if field.data_type == "bigint"
]

CHECKED_LINES = f"""
headers AS (
    SELECT file_name, regexp_replace(line_text, '^' || chr(65279), '') AS header FROM deed_csv_lines WHERE line_no = 0
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM deed_csv_lines LEFT JOIN headers USING (file_name) WHERE line_no > 0 AND line_text <> ''
),
checked AS (
    SELECT split.*, CASE
        WHEN NOT coalesce(header = expected, false) THEN 'header'
        WHEN len(fields) IS DISTINCT FROM len(string_split(header, ',')) THEN 'shape'
        WHEN list_bool_or([fields[i] <> '' AND NOT {_is_integer_sql("fields[i]")} FOR i IN {_INTEGER_FIELD_POSITIONS}])
            THEN 'integer'
    END AS reason
    FROM split LEFT JOIN (VALUES {_EXPECTED_HEADERS}) layouts (dataset, expected) USING (dataset)
)"""

LOADED_DEEDS = f"""
WITH {CHECKED_LINES}
SELECT line_id, dataset, row_number() OVER (PARTITION BY dataset ORDER BY line_id) - 1 AS record_no,
       {", ".join(COLUMNS)}
FROM ({_accepted_records_sql("train")} UNION ALL BY NAME {_accepted_records_sql("test")})
"""

REJECTED_LINES = f"""
WITH {CHECKED_LINES} SELECT line_id, file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
"""

INFERRED_FIELD_TYPES = f"""
WITH {CHECKED_LINES},
names AS (
    SELECT file_name, generate_subscripts(string_split(header, ','), 1) - 1 AS field_no,
           unnest(string_split(header, ',')) AS header_name
    FROM headers
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS text
    FROM split WHERE len(fields) = len(string_split(header, ','))
)
SELECT file_name, field_no::INTEGER AS field_no, header_name, count(text) AS records,
       count(*) FILTER (text = '') AS empty_fields,
       CASE WHEN count(text) > 0 AND bool_and({_is_integer_sql("text")}) THEN 'bigint'
            WHEN count({parse_number_sql("text")}) = count(nullif(text, '')) THEN 'double' ELSE 'string' END AS inferred_type
FROM names LEFT JOIN cells USING (file_name, field_no) GROUP BY 1, 2, 3
"""
