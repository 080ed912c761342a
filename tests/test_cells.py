"""Reading dirty cells and CSV lines. The corrupted text is made up for the tests."""

import csv
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from deedworth.functions import cells
from deedworth.functions.csv_text import (
    BYTE_ORDER_MARK,
    INTEGER_FIELD,
    matches_field_patterns,
    split_fields,
    without_byte_order_mark,
)
from deedworth.operators.clean import nullify_missing, extract_label
from deedworth.plans import cleaning
from deedworth.sources.local import create_local_df
from deedworth.sources.outputs import Output
from tests.compare import to_indexed_pandas, rows

CASES = {
    cells.unmarked_text: {
        " -  ": None,
        "0": None,
        "-": "-",
        " - ": " - ",
        "0.0": "0.0",
        "00": "00",
        " ": " ",
        "": "",
    },
    cells.to_number: {
        **{
            " 950 ": 950.0,
            "+950": 950.0,
            "13e2": 1300.0,
            "5.": 5.0,
            "-.5E-1": -0.05,
            "0.0": 0.0,
        },
        **dict.fromkeys(
            [
                "1,250",
                "950f",
                "0x1p3",
                "Infinity",
                "NaN",
                "1e999",
                "１２",
                "9\n",
                "\t9",
                ".",
                "",
                "1 2",
            ]
        ),
    },
    cells.to_integer: {
        **{"+7": 7, "-0": 0, "007": 7, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(
            ["9223372036854775808", " 7", "7\n", "7.0", "7L", "７", "+", ""]
        ),
    },
    cells.is_malformed: {
        None: False,
        " -  ": False,
        "0": False,
        "12": False,
        " ": True,
        "": True,
        "-": True,
    },
    cells.to_day: {
        **{
            "2024-02-29": date(2024, 2, 29),
            "2022/03/05": date(2022, 3, 5),
            "2022-03-05 or so": date(2022, 3, 5),
        },
        **dict.fromkeys(
            [
                "2023-02-29",
                "2022-13-01",
                "2022-03/05",
                "2022-3-5",
                " 2022-03-05",
                "2022",
            ]
        ),
    },
    without_byte_order_mark: {
        BYTE_ORDER_MARK + "a": "a",
        "a" + BYTE_ORDER_MARK: "a" + BYTE_ORDER_MARK,
    },
    split_fields: {
        **{
            " a ,,": [" a ", "", ""],
            '"a,b","""",""': ["a,b", '"', ""],
            '"a\\",b': ["a\\", "b"],
            "": [""],
        },
        **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a"",b']),
    },
}


def apply(spark, function, inputs, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in inputs], f"cell {data_type}")
    return dict(df.select("cell", function(col("cell"))).collect())


@pytest.mark.parametrize("function", CASES)
def test_parsing_functions_return_expected_values(spark, function):
    assert apply(spark, function, CASES[function]) == CASES[function]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a", \\税', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records_by_line = {}
    for record in [*records, ['",' * 50_000, "x" * 100_000], ['"'] * 20_000]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        records_by_line[buffer.getvalue()] = record
    assert apply(spark, split_fields, records_by_line) == records_by_line


def test_integer_field_pattern_matches_exactly_the_int64_range(spark):
    boundary_values = [
        2**63 + sign * 10**power for sign in (-1, 0, 1) for power in range(20)
    ]
    literals = [
        f"{prefix}{number}"
        for number in (0, 7, *boundary_values)
        if number >= 0
        for prefix in ("", "+", "-", "000", "-0")
    ]
    expected = {
        template.format(text): -(2**63) <= int(text) < 2**63
        for text in literals
        for template in ("{}", '"{}"')
    }
    expected |= {"": True, '""': True} | dict.fromkeys(
        ["+", "+-1", " 1", "1 ", "1.0", '"1', '1"', "1\n", "\uff11"], False
    )
    assert (
        apply(
            spark, lambda line: matches_field_patterns(line, [INTEGER_FIELD]), expected
        )
        == expected
    )


def test_clamp_preserves_nulls(spark):
    expected = {50.0: 100.0, 100.0: 100.0, None: None, 6e9: 5e9}
    assert (
        apply(spark, lambda number: cells.clamp(number, 100.0, 5e9), expected, "double")
        == expected
    )


def test_nullifies_zero_and_nan_except_in_id_columns(spark):
    df = create_local_df(
        spark,
        [(0, 0, 0.0), (1, -1, math.nan), (2, None, -1.0)],
        "id bigint, whole int, number double",
    )
    assert rows(nullify_missing(df, ["id"], [])) == [
        (0, None, None),
        (1, -1, None),
        (2, None, -1.0),
    ]


def test_extract_label_drops_only_zero_and_null_targets(spark):
    df = create_local_df(
        spark, [(0.0,), (-0.0,), (None,), (-5.0,), (10.0,)], "price double"
    )
    assert rows(extract_label(df, "price")) == [(-5.0,), (10.0,)]


def test_strict_validation_error_lists_malformed_columns(spark, awkward_dir):
    with pytest.raises(ValueError, match=r"land_sqft \(\d+ cells\), gross_sqft"):
        cleaning.validate_number_text(spark, awkward_dir, strict=True)


@pytest.mark.parametrize("job", [cleaning.null_markers_and_cast, cleaning.clean_train])
def test_malformed_cells_are_reported(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    malformed = to_indexed_pandas(
        cleaning.validate_number_text(spark, awkward_dir).where("dataset = 'train'")
    )
    assert (
        Output(spark, str(tmp_path)).read_report()["malformed_cells"]
        == malformed.column_name.value_counts().to_dict()
    )
