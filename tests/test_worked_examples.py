"""Test reports against hand-computed values for a small set of synthetic deeds."""

import math

import pyarrow as pa
import pytest

from deedworth.plans import associations, loading, profiling
from tests import awkward_tables
from tests.compare import rows

COLUMNS = (
    "row_id",
    "sale_price",
    "district",
    "neighborhood",
    "tax_class",
    "gross_sqft",
    "year_built",
)
DEEDS = [
    (0, "10", 1, "A", "x", "100", 1900),
    (1, "20", 1, "A", "y", "100", 1900),
    (2, "60", 1, "A", "x", "250", 1900),
    (3, "30", 2, None, "y", "400", 0),
    (4, "80", 2, " -  ", "x", "1,250", None),
    (5, " -  ", 2, "0", "y", "120", 1900),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("worked")
    train = [dict(zip(COLUMNS, row)) for row in DEEDS]
    test = [
        {"row_id": 0, "gross_sqft": "119.9"},
        {"row_id": 1, "gross_sqft": "380"},
        {"row_id": 2, "gross_sqft": "0"},
    ]
    awkward_tables.write_table(
        folder, "deeds_train", awkward_tables.make_deed_table(train)
    )
    awkward_tables.write_table(
        folder, "deeds_test", awkward_tables.make_deed_table(test, "test")
    )
    csv_lines = [
        "\ufeffwhole,gap,marked,void",
        "1,2,0,",
        '"-3",, -  ,""',
        "",
        "cut,off",
        '1,2"x,3,4',
    ]
    line_metadata = {
        "line_id": range(6),
        "dataset": ["train"] * 6,
        "file_name": ["f"] * 6,
        "line_no": range(6),
    }
    awkward_tables.write_table(
        folder, "deed_csv_lines", pa.table(line_metadata | {"line_text": csv_lines})
    )
    return str(folder)


def collect_by_key(report, num_keys: int = 1) -> dict:
    return {
        row[:num_keys] if num_keys > 1 else row[0]: row[num_keys:]
        for row in rows(report)
    }


def test_category_associations(spark, folder):
    """All three missing-value markers count as one neighborhood. Each tax class has a 2:1 split between districts."""
    result = collect_by_key(associations.category_associations(spark, folder), 2)
    conditional_entropy = -(2 / 3 * math.log2(2 / 3) + 1 / 3 * math.log2(1 / 3))
    assert result["neighborhood", "district"] == pytest.approx((2, 1))
    assert result["district", "tax_class"] == pytest.approx(
        (4, 1 - conditional_entropy)
    )
    assert result["district", "address"] == pytest.approx((2, 0))
    assert result["address", "district"] == (2, None)


def test_category_price_strength(spark, folder):
    """Mean price is 40 and total sum of squares is 3400. Means are 30 and 55 by neighborhood, 50 and 25 by tax class."""
    result = collect_by_key(associations.category_price_strength(spark, folder))
    assert result["neighborhood"] == pytest.approx(
        (2, math.sqrt((3 * 10**2 + 2 * 15**2) / 3400))
    )
    assert result["tax_class"] == pytest.approx(result["neighborhood"])
    assert result["address"] == pytest.approx((1, 0))


def test_price_by_category(spark, folder):
    result = collect_by_key(profiling.price_by_category(spark, folder), 2)
    assert result["neighborhood", "A"] == (3, 30, 20)
    assert result["neighborhood", None] == (2, 55, 55)
    assert result["address", None] == (5, 40, 30)


def test_price_by_numeric_bin(spark, folder):
    """Of the four non-null areas, none is below the tied value 100, two are below 250 and three are below 400."""
    result = (
        profiling.price_by_numeric_bin(spark, folder)
        .where("feature = 'gross_sqft'")
        .drop("feature")
    )
    assert rows(result) == [
        (-1, 1, None, None, 80),
        (0, 2, 100, 100, 15),
        (5, 1, 250, 250, 60),
        (7, 1, 400, 400, 30),
    ]


def test_compare_histograms(spark, folder):
    """Areas range from 100 to 400 in left-closed bins of width 20. The last bin also includes the maximum."""
    result = collect_by_key(profiling.compare_histograms(spark, folder), 2)
    expected_counts = {0: (2, 1), 1: (1, 0), 7: (1, 0), 14: (1, 1)}
    for bin_index in range(15):
        assert result["gross_sqft", bin_index] == (
            100 + 20 * bin_index,
            *expected_counts.get(bin_index, (0, 0)),
        )
    assert result["year_built", 0] == (1900, 4, 0)
    assert {name for name, _ in result} == {"district", "gross_sqft", "year_built"}


def test_select_by_correlation(spark, folder):
    result = collect_by_key(associations.select_by_correlation(spark, folder))
    assert result["district"] == pytest.approx((5, 30 / math.sqrt(1.2 * 3400), 2, True))
    assert result["gross_sqft"] == pytest.approx(
        (4, 4500 / math.sqrt(61875 * 1400), 1, True)
    )
    assert result["commercial_units"] == (0, None, 3, False)
    assert result["year_built"] == (3, None, 8, False)


def test_column_roles(spark, folder):
    report = profiling.column_roles(spark, folder)
    result = collect_by_key(
        report.select(
            "dataset", "column_name", "role", "fill", "table_rows", "known_rows"
        ),
        2,
    )
    assert result["train", "sale_price"] == ("target", None, 6, 5)
    assert result["train", "neighborhood"] == ("categorical", None, 6, 3)
    assert result["train", "year_built"] == ("numeric", "mode", 6, 4)
    assert result["train", "easement"] == ("dropped", None, 6, 0)
    assert result["test", "gross_sqft"] == ("numeric", "group_mean", 3, 2)


def test_csv_infer_types(spark, folder):
    assert rows(loading.csv_infer_types(spark, folder).drop("file_name")) == [
        (0, "whole", 2, 0, "bigint"),
        (1, "gap", 2, 1, "double"),
        (2, "marked", 2, 0, "string"),
        (3, "void", 2, 2, "double"),
    ]
