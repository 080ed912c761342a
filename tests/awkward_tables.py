"""Small input tables full of edge cases. All of it is made up for the tests, the corrupted text included.

One address and one neighborhood hold a third of the deeds, one notice and one valuation a third of their feeds, and
every table is spread over several files in no particular order.
"""

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedworth.deeds import FIELDS, LAYOUTS, NUMERIC_STRING_COLUMNS
from deedworth.functions.csv_text import BYTE_ORDER_MARK

TRAIN_ROWS = 420
TEST_ROWS = 150

_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}
_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "node_value": pa.float64(),
        "cover": pa.int64(),
    }
)
TREE_SCHEMA = pa.schema({"tree_id": pa.int64(), "nodes": pa.list_(_NODE_TYPE)})

_EDGE_CASE_NUMBERS = (
    *(None, " -  ", "0", "0.0", " 950 ", "+950", "13e2", "950.", ".5", "-7"),
    *(
        "1,250",
        "950f",
        "950d",
        "0x10",
        "-",
        " ",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "１２００",
        "950\n",
        "\t950",
        "1_000",
    ),
)
_NEIGHBORHOODS = (
    "OLD",
    "old",
    "OLD ",
    "CAF\u00c9",
    "CAFE\u0301",
    "新村",
    "\U0001f3e0",
    "\uff5e",
    "",
    "-",
    "00",
)
_ADDRESSES = (
    '5 "THE" ROW',
    "5, THE ROW",
    "5 THE ROW\\",
    "`5`.ROW",
    "'; --",
    "LONG WAY " * 700,
)
_TAX_CLASSES = ("R1", "r1", "C.2", " ", "a`b", "税")
_DATES = (
    "2022-03-05",
    "2023/11/30",
    "2022-12-31 23:59:00",
    "2023-02-30",
    "2022-03/05",
    "2022-3-5",
    " -  ",
    None,
)


def make_deed_table(deeds: Sequence[Mapping], dataset: str = "train") -> pa.Table:
    """Build a deeds table with the storage schema; columns missing from a row are null."""
    schema = pa.schema(
        {"row_id": pa.int64()}
        | {field.name: _ARROW_TYPES[field.data_type] for field in LAYOUTS[dataset]}
    )
    return pa.Table.from_pylist(list(deeds), schema)


def make_notice_table(
    notices: Sequence[tuple[int, int | None, str | None, int]],
) -> pa.Table:
    """Build a price notice table from ``(notice_id, row_id, sale_price, day of January 2022)`` tuples."""
    schema = pa.schema(
        {
            "notice_id": "int64",
            "row_id": "int64",
            "sale_price": "string",
            "recorded_at": "timestamp[us]",
        }
    )
    rows = [
        dict(zip(schema.names, (*notice, datetime(2022, 1, day)), strict=True))
        for *notice, day in notices
    ]
    return pa.Table.from_pylist(rows, schema)


def write_table(
    data_dir: Path, name: str, table: pa.Table, files: int = 1, first_file: int = 0
) -> None:
    """Write a table as a directory of Parquet files."""
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    size = math.ceil(table.num_rows / files)
    for part in range(files):
        pq.write_table(
            table.slice(part * size, size),
            data_dir / f"{name}.parquet" / f"{first_file + part:03d}.parquet",
        )


def write_all_tables(data_dir: Path) -> None:
    """Write every input table."""
    rng = random.Random(7)
    train = make_deeds(rng, TRAIN_ROWS)
    test = make_deeds(rng, TEST_ROWS, with_unseen=True)
    tables = {
        "deeds_train": make_deed_table(train),
        "deeds_test": make_deed_table(test, "test"),
        "deed_csv_lines": _make_csv_lines_table(rng),
        "closing_prices": _make_notices(rng, [deed["row_id"] for deed in test]),
        "valuations": _make_valuations(rng, [deed["row_id"] for deed in train]),
        "stored_trees": _make_stored_trees(rng),
        "embeddings": _make_embeddings(rng),
    }
    for name, table in tables.items():
        write_table(
            data_dir,
            name,
            table.take(rng.sample(range(table.num_rows), table.num_rows)),
            files=3,
        )


def make_deeds(rng: random.Random, count: int, with_unseen: bool = False) -> list[dict]:
    """Generate deeds with extreme and negative row ids, including duplicates that differ only in row id."""
    deeds = []
    for row_id in [-(2**63), 2**63 - 1, *range(-30, 3 * (count - 12), 3)]:
        deed = (
            dict(rng.choice(deeds))
            if deeds and rng.random() < 0.05
            else _make_deed(rng, with_unseen)
        )
        deeds.append(deed | {"row_id": row_id})
    return deeds


def _make_deed(rng: random.Random, with_unseen: bool) -> dict:
    is_hot_key = rng.random() < 1 / 3
    neighborhood_idx = 2 if is_hot_key else rng.randrange(len(_NEIGHBORHOODS))
    units = (
        rng.choice([1, 1, 1, 2, 2, 3, 0, 12])
        if rng.random() < 0.96
        else rng.choice([60, 77])
    )
    area = 500 + 650 * units + rng.randrange(900)
    deed = {
        "district": neighborhood_idx % 5 + 1,
        "neighborhood": _NEIGHBORHOODS[neighborhood_idx],
        "address": (
            "1 MARKET SQUARE"
            if is_hot_key
            else rng.choice(
                [*_ADDRESSES, *(f"{n} LANE {neighborhood_idx}" for n in range(40))]
            )
        ),
        "building_type": (
            "TOWER" if units > 50 else rng.choice(["HOUSE", "HOUSE   ", "FLAT, SHARED"])
        ),
        "tax_class": rng.choice(_TAX_CLASSES),
        "easement": " ",
        "apartment_no": rng.choice([" ", " ", " ", "1A", "1a", "2B"]),
        "zip_code": 61000 + 100 * (neighborhood_idx % 5) + rng.randrange(60),
        "residential_units": units,
        "commercial_units": rng.choice([0, 0, 0, 2]),
        "total_units": units + rng.choice([0, 0, 1]),
        "land_sqft": str(area + rng.randrange(500)),
        "gross_sqft": str(area),
        "year_built": 1900 + rng.randrange(120),
        "sale_price": str(
            300 * area + 40_000 * neighborhood_idx + rng.randrange(200_000)
        ),
        "sale_date": rng.choice(_DATES),
    }
    if rng.random() < 0.04:
        deed["sale_price"] = rng.choice(
            ["1", "100", "99.5", "-250000", "5000000000", "6e9"]
        )
    for field in FIELDS:
        if field.name in NUMERIC_STRING_COLUMNS and rng.random() < 0.25:
            deed[field.name] = rng.choice(_EDGE_CASE_NUMBERS)
        elif rng.random() < 0.05:
            deed[field.name] = rng.choice(
                [None, 0] if field.data_type == "bigint" else [None, " -  ", "0"]
            )
        elif (
            with_unseen
            and field.name not in NUMERIC_STRING_COLUMNS
            and rng.random() < 0.05
        ):
            deed[field.name] = 9 if field.data_type == "bigint" else "NEVER SEEN"
    if units == 77:
        deed["gross_sqft"] = deed["land_sqft"] = " -  "
    return deed


def make_csv_lines(
    deeds: Sequence[Mapping], dataset: str, quoting: int = csv.QUOTE_MINIMAL
) -> list[str]:
    """Return a header and one well-formed CSV line per deed."""
    buffer = io.StringIO()
    records = (
        [str(deed[field.name] or "").replace("\n", "") for field in LAYOUTS[dataset]]
        for deed in deeds
    )
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    return [
        ",".join(field.header for field in LAYOUTS[dataset]),
        *buffer.getvalue().split("\n")[:-1],
    ]


def make_csv_files(rng: random.Random) -> dict[str, list[str]]:
    """Return the lines of well-formed and malformed CSV files, keyed by file name."""
    train = make_csv_lines(make_deeds(rng, 260), "train")
    test = make_csv_lines(make_deeds(rng, 70, with_unseen=True), "test")
    other_fields = "N,A,B,R1, , ,61000,1,0,1,900,800,1950,250000,2022-01-01"
    districts = (
        "+3",
        '"4"',
        "-0",
        " 3",
        "3.0",
        "３",
        "9223372036854775808",
        "x",
        '3"',
        '"3"x',
        '"3',
        '""',
        "3,3",
    )
    malformed = [
        "",
        train[0],
        train[5][:20],
        "," * 15,
        " ",
        *(f"{district},{other_fields}" for district in districts),
    ]
    return {
        "train_a.csv": [
            BYTE_ORDER_MARK + train[0],
            *train[1:120],
            *malformed,
            *train[120:],
        ],
        "train_b.csv": make_csv_lines(make_deeds(rng, 40), "train", csv.QUOTE_ALL),
        "train_header_only.csv": train[:1],
        "train_wrong_header.csv": test[:6],
        "test_a.csv": [*test, "", test[3], train[3]],
        "test_other_names.csv": [
            "a,,a,b",
            "1,,2.5,x",
            "+2,,,7",
            '"3","",1e3, -  ',
            "too,short",
        ],
    }


def _make_csv_lines_table(rng: random.Random) -> pa.Table:
    files = make_csv_files(rng)
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts)
    ]
    lines += [
        ("train_headless.csv", line_no, text)
        for line_no, text in enumerate(files["train_b.csv"][:4], start=1)
    ]
    return pa.Table.from_pylist(
        [
            {
                "line_id": 5 * i,
                "dataset": name.split("_")[0],
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
            }
            for i, (name, line_no, text) in enumerate(lines)
        ]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 1, 31, 23, 30) + timedelta(
        days=rng.choice([0, 0, 28, 400]), hours=rng.randrange(2)
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        [*rows, *rng.sample(rows, 30), *[rows[0]] * (len(rows) // 2)]
    )


def _make_notices(rng: random.Random, row_ids: list[int]) -> pa.Table:
    notices = [
        {
            "notice_id": notice_id,
            "row_id": rng.choice([*row_ids, *[0] * 40, *[None] * 8, 1, 2]),
            "sale_price": (
                rng.choice(_EDGE_CASE_NUMBERS)
                if rng.random() < 0.25
                else str(rng.randrange(10**5, 10**7))
            ),
            "recorded_at": _random_timestamp(rng),
        }
        for notice_id in range(300)
    ]
    return _with_duplicates(rng, notices)


def _make_valuations(rng: random.Random, row_ids: list[int]) -> pa.Table:
    valuations = []
    for valuation_id in range(400):
        valuer = rng.choice(
            ["ames", "Ames", "a/b=c & co.", "估价", "", "..", "steady", "W" * 400]
        )
        estimate = rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -math.inf,
                1e-7,
                *(rng.uniform(-1e5, 3e7) for _ in range(30)),
            ]
        )
        valuations.append(
            {
                "valuation_id": valuation_id,
                "valuer": valuer if valuation_id > 3 else f"once {valuation_id}",
                "row_id": rng.choice([*row_ids, *[3] * 200, *[None] * 10, 1, 2]),
                "estimate": 0.1 if valuer == "steady" else estimate,
                "issued_at": _random_timestamp(rng),
            }
        )
    return _with_duplicates(rng, valuations)


def make_tree(
    rng: random.Random,
    thresholds: Mapping[str, Sequence[float]],
    max_depth: int,
    leaf_probability=0.15,
) -> list[dict]:
    """Generate the nodes of a random decision tree. A path may split on the same feature more than once."""
    nodes = []

    def build_subtree(depth: int) -> int:
        node_idx = len(nodes)
        nodes.append(
            {"node_value": rng.uniform(-1e5, 5e6), "cover": rng.randint(1, 50)}
        )
        if depth < max_depth and (depth == 0 or rng.random() > leaf_probability):
            feature = rng.choice(list(thresholds))
            left = build_subtree(depth + 1)
            right = build_subtree(depth + 1)
            nodes[node_idx] |= {
                "feature": feature,
                "threshold": rng.choice(thresholds[feature]),
            }
            nodes[node_idx] |= {
                "left_child": left,
                "right_child": right,
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
            }
        return node_idx

    build_subtree(0)
    return nodes


def _make_stored_trees(rng: random.Random) -> pa.Table:
    """Build the stored trees table. No tree splits on total_units, and many thresholds equal actual feature values."""
    thresholds = {
        "district": (1, 2.5, 3),
        "zip_code": (61050, 61230),
        "residential_units": (1, 2, 20),
        "gross_sqft": (950, 1500, 2400.5),
        "year_built": (1930, 1980),
    }
    trees = [
        {"tree_id": 10 * depth, "nodes": make_tree(rng, thresholds, depth)}
        for depth in range(7)
    ]
    return pa.Table.from_pylist(trees, TREE_SCHEMA)


def _make_embeddings(rng: random.Random) -> pa.Table:
    vectors = [[0.25, *(rng.gauss(0, 1) for _ in range(63))] for _ in range(90)]
    invalid_vectors = [[value, *vectors[0][1:]] for value in (None, math.nan, math.inf)]
    vectors += [
        vectors[0],
        vectors[0],
        None,
        [],
        vectors[1][:63],
        [*vectors[1], 1.0],
        *invalid_vectors,
    ]
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
