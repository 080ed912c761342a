"""Tests for CSV input, submission files, published outputs and the CLI, using synthetic deeds written to disk."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from deedworth import cli
from deedworth.catalog import JOBS
from deedworth.plans import loading, loading_sql, submitting
from deedworth.session import temporary_settings
from deedworth.sources.outputs import Output
from deedworth.sources.scratch import get_shared_folder
from deedworth.sources.submissions import (
    SubmissionLayout,
    read_submission,
    write_submission,
)
from deedworth.sources.text_lines import read_lines
from deedworth.streaming import ingest
from tests import awkward_tables, brute_force
from tests.compare import assert_close, to_indexed_pandas, rows, run_sql


def write_lines(path: Path, lines: list[str], line_end: str = "\n") -> None:
    path.write_bytes("".join(line + line_end for line in lines).encode())


def read_submission_records(folder: str, header: bytes) -> list[list[str]]:
    """Check each submission file's header and parse its records with the standard library CSV reader."""
    files = [path.read_bytes() for path in sorted(Path(folder).glob("*.csv"))]
    assert files
    assert all(content.startswith(header + b"\n") for content in files)
    return [
        record
        for content in files
        for record in csv.reader(content.decode().splitlines()[1:])
    ]


PLAIN_HEADER = "出售价格".encode("utf-8-sig")
INDEXED_HEADER = b",0"


@pytest.fixture
def csv_dir(tmp_path: Path) -> Path:
    files = awkward_tables.make_csv_files(random.Random(5))
    write_lines(tmp_path / "train.csv", files["train_a.csv"], "\r\n")
    write_lines(tmp_path / "test.csv", files["test_a.csv"])
    return tmp_path


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    files = {
        "a b.txt": [f"a{n}" if n % 9 else "" for n in range(900)],
        "b.txt": ["only"],
        "c.txt": ["同"] * 2_000,
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = rows(
            read_lines(spark, str(tmp_path)).select("line_id", "line_no", "line_text")
        )
    numbered_lines = [line for lines in files.values() for line in enumerate(lines)]
    assert actual == [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


def test_csv_directory_round_trip(spark, tmp_path):
    deeds = awkward_tables.make_deeds(random.Random(4), 60)
    lines = awkward_tables.make_csv_lines(deeds, "train")
    write_lines(tmp_path / "train_1.csv", [*lines[:31], "cut,off"])
    write_lines(tmp_path / "train_2.csv", [lines[0], *lines[31:]])
    loaded = (
        loading.csv_load_deeds(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("record_no")
        .toArrow()
        .to_pylist()
    )
    assert awkward_tables.make_csv_lines(loaded, "train") == lines
    rejected_df = (Output(spark, str(tmp_path / "out")) / "rejected_lines").read()
    assert rows(rejected_df.select("line_no", "reason", "line_text")) == [
        (31, "shape", "cut,off")
    ]


@pytest.mark.parametrize(
    ("layout", "header"),
    [
        (SubmissionLayout.PLAIN, PLAIN_HEADER),
        (SubmissionLayout.INDEXED, INDEXED_HEADER),
    ],
)
def test_submission_preserves_price_precision_and_order(
    spark, tmp_path, layout, header
):
    prices = (
        spark.range(500)
        .selectExpr("id AS file_row", "sin(id) * pow(10, id % 20 - 5) AS price")
        .repartition(5)
    )
    folder = str(tmp_path / "submission")
    write_submission(prices, folder, layout, "price")
    assert [
        float(record[-1]) for record in read_submission_records(folder, header)
    ] == [price for _, price in rows(prices)]
    assert rows(read_submission(spark, folder, layout, "price")) == rows(prices)


def test_submissions_are_partitioned_by_valuer_and_replaced_on_rerun(
    spark, awkward_dir, small_dir, tmp_path
):
    submitting.export_ordered_submissions(spark, small_dir, str(tmp_path))
    result = to_indexed_pandas(
        submitting.export_ordered_submissions(spark, awkward_dir, str(tmp_path)),
        "valuer",
        "layout",
        "file_row",
    )
    folder = Path((Output(spark, str(tmp_path)) / "submissions").current())
    valuers = pd.read_parquet(folder / "valuers")
    assert len(
        {path.name.lower() for path in folder.glob("plain/submission=*")}
    ) == len(valuers)
    for valuer, name in zip(valuers.valuer, valuers.submission):
        records = read_submission_records(
            f"{folder}/plain/submission={name}", PLAIN_HEADER
        )
        assert [float(price) for (price,) in records] == result.estimate[
            valuer, "plain"
        ].tolist()


def test_submission_export_is_empty_without_valid_valuations(
    spark, small_dir, tmp_path
):
    valuations = spark.read.parquet(f"{small_dir}/valuations.parquet").where(
        "isnan(estimate)"
    )
    awkward_tables.write_table(tmp_path, "valuations", valuations.toArrow())
    assert rows(submitting.export_ordered_submissions(spark, str(tmp_path))) == []


def expected_submission(data_dir: str) -> pd.DataFrame:
    records = (
        run_sql(data_dir, loading_sql.LOADED_DEEDS)
        .to_pandas()
        .set_index("line_id")
        .sort_index()
    )
    train = brute_force.PreparedData(records[records.dataset == "train"])
    test = brute_force.PreparedData(
        records[records.dataset == "test"].drop(columns="sale_price")
    )
    fill_values = {
        name: train.means[name] if name in train.codes else 0.0
        for name in train.features
        if name not in test.features
    }
    prices = brute_force.predict(
        brute_force.ridge(train.features, train.label),
        test.features.assign(**fill_values),
    )
    return pd.DataFrame({"file_row": range(len(prices)), "prediction": prices})


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_ridge_submission(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_close(
        to_indexed_pandas(
            submitting.ridge_submission_from_csv(spark, data_dir), "line_id"
        ),
        expected_submission(data_dir),
        atol=0.01,
    )


@pytest.mark.parametrize(
    ("options", "header", "figure"),
    [
        ([], PLAIN_HEADER, "r2"),
        (["--model", "forest", "--max-depth", "2"], INDEXED_HEADER, "holdout_rmse"),
    ],
    ids=["ridge", "forest"],
)
def test_cli_submit(spark, csv_dir, capsys, options, header, figure):
    output = Output(spark, str(csv_dir / "out"))
    cli.main(
        [
            "submit",
            "--train",
            f"{csv_dir}/train.csv",
            "--test",
            f"{csv_dir}/test.csv",
            "--output",
            output.path,
            *options,
        ]
    )
    folder = (output / "submission").current()
    assert folder in capsys.readouterr().out
    assert len(read_submission_records(folder, header)) == 71
    assert figure in output.read_report()
    assert (output / "rejected_lines").read().count() > 0


def test_table_jobs_accept_csv_directory(spark, csv_dir, caplog):
    loaded = to_indexed_pandas(
        loading.csv_load_deeds(spark, str(csv_dir)).where("dataset = 'train'"),
        "record_no",
    )
    prices = to_indexed_pandas(
        JOBS["price_clip"](spark, str(csv_dir)), "row_id"
    ).sale_price
    assert_close(prices.reset_index(drop=True), brute_force.typed(loaded).sale_price)
    assert "train lines cannot be loaded" in caplog.text


def test_every_input_file_is_loaded_or_rejected(spark, tmp_path):
    input_dir = tmp_path / "data"
    awkward_tables.write_table(
        input_dir,
        "closing_prices",
        awkward_tables.make_notice_table([(1, 0, "100", 5)]),
    )
    pq.write_table(
        awkward_tables.make_notice_table([]), input_dir / "valuations.parquet"
    )
    file_names = ("train_a.csv", "Train_b.csv", "train_c.CSV", "deeds_2023.csv")
    for name in file_names:
        write_lines(
            input_dir / name,
            awkward_tables.make_csv_lines(
                awkward_tables.make_deeds(random.Random(1), 5), "train"
            ),
        )
    write_lines(input_dir / "notes.txt", ["a,b", "1,2", "3,4"])

    assert rows(
        loading.csv_load_deeds(spark, str(input_dir)).groupBy("dataset").count()
    ) == [("train", 20)]
    rejected_df = loading.csv_rejected_lines(spark, str(input_dir))
    assert rows(rejected_df.select("reason", "line_text")) == [
        ("header", "1,2"),
        ("header", "3,4"),
    ]
    ledger_df = ingest.stream_csv_ingest(spark, str(input_dir), files_per_batch=3)
    line_counts = {
        Path(row.file_name).name: (row.accepted_lines, row.rejected_lines)
        for row in ledger_df.collect()
    }
    assert line_counts == {**dict.fromkeys(file_names, (5, 0)), "notes.txt": (0, 2)}


def test_schema_inference_uses_per_file_headers(spark, tmp_path):
    input_dir = tmp_path / "data"
    input_dir.mkdir()
    header = 'id,"a,b",size'
    write_lines(
        input_dir / "1.csv",
        ["\ufeff" + header, '1," x ",2.5', header, "", "2,0,", "3,cut", '4,"o"k,1'],
    )
    write_lines(input_dir / "2.txt", ["size,ID,id", " 7 ,8,+9"])
    write_lines(input_dir / "3.csv", ["id,id", "5,6"])
    output = Output(spark, str(tmp_path / "out"))
    cells_df = loading.load_inferred_files(
        spark, {"sales": str(input_dir)}, output.path
    )

    sales_df = (output / "table_sales").read().drop("line_id")
    expected_types = {
        "record_no": "bigint",
        "id": "bigint",
        "a,b": "string",
        "size": "double",
        "ID_": "double",
    }
    assert sales_df.dtypes == list(expected_types.items())
    assert rows(sales_df) == [
        (0, 1, " x ", 2.5, None),
        (1, 2, "0", None, None),
        (2, 9, None, 7.0, 8.0),
    ]
    assert rows(
        cells_df.where("record_no = 2").drop("line_id", "dataset", "record_no")
    ) == [
        ("ID", "double", None, 8.0, None),
        ("a,b", "string", None, None, None),
        ("id", "bigint", 9, None, None),
        ("size", "double", None, 7.0, None),
    ]
    rejected_df = (output / "rejected_lines").read().select("reason", "line_text")
    assert rows(rejected_df) == [
        ("header", "5,6"),
        ("shape", "3,cut"),
        ("shape", '4,"o"k,1'),
    ]
    assert [
        name
        for name, role in output.read_report()["columns"]["sales"].items()
        if role != "numeric"
    ] == ["a,b"]


def test_inferred_tables_include_records_accepted_by_strict_loader(spark, small_dir):
    strict_records = (
        run_sql(small_dir, loading_sql.LOADED_DEEDS).to_pandas().set_index("line_id")
    )
    cells = to_indexed_pandas(
        loading.csv_load_inferred(spark, small_dir), "header_name", "line_id"
    )
    addresses = cells.loc["地址"]
    assert (
        addresses.string_value[strict_records.index].tolist()
        == strict_records.address.tolist()
    )
    assert (
        addresses.record_no.tolist() == addresses.groupby("dataset").cumcount().tolist()
    )


def test_header_mismatch_raises(spark, csv_dir):
    with pytest.raises(ValueError, match="No train line has the expected header"):
        submitting.ridge_submission_from_files(
            spark, f"{csv_dir}/test.csv", f"{csv_dir}/train.csv"
        )


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    cli.main(["run", "missing_report", "--data", small_dir, "--output", str(tmp_path)])
    assert rows((Output(spark, str(tmp_path)) / "result").read()) == rows(
        JOBS["missing_report"](spark, small_dir)
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read()
    output.write(spark.range(1))
    with pytest.raises(Exception, match="made to fail"):
        output.write(
            spark.range(5).selectExpr(
                "if(id < 4, id, raise_error('made to fail')) AS id"
            )
        )
    assert rows(output.read()) == [(0,)]
    output.write(spark.range(5, 6))
    assert rows(output.read()) == [(5,)]


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
