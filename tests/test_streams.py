"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworth.deeds import CATEGORICALS, NUMERIC_FEATURES
from deedworth.plans import closings, evaluation, loading_sql
from deedworth.sources.local import create_local_df
from deedworth.sources.outputs import Output
from deedworth.streaming import (
    feeds,
    feeds_sql,
    ingest,
    ingest_sql,
    pricing,
    statistics,
    statistics_sql,
)
from deedworth.streaming.batches import (
    AppendTable,
    UpsertTable,
    deduplicate_stream,
    run_stream,
)
from tests import awkward_tables, brute_force
from tests.compare import (
    assert_close,
    assert_same_table,
    to_indexed_pandas,
    rows,
    run_sql,
)


def split_into_thirds(table: pa.Table) -> list[pa.Table]:
    """Split a table into three parts round-robin, keeping lines from the same CSV file together."""
    if "file_name" in table.column_names:
        file_names = table["file_name"].unique()
        return [
            table.filter(pc.field("file_name").isin(file_names[start::3]))
            for start in range(3)
        ]
    return [table[start::3] for start in range(3)]


def run_with_batch_replay(spark, job, source_dir: str, table: str, work_dir: Path):
    """Run a job on one batch, resume with two more, then delete the last commit and rerun to replay that batch."""
    input_dir = work_dir / "data"
    output_dir = work_dir / "output"
    if table != "deeds_train":
        awkward_tables.write_table(
            input_dir, "deeds_train", pq.read_table(f"{source_dir}/deeds_train.parquet")
        )
    first_batch, *remaining_batches = split_into_thirds(
        pq.read_table(f"{source_dir}/{table}.parquet")
    )
    awkward_tables.write_table(input_dir, table, first_batch)
    job(spark, str(input_dir), str(output_dir), files_per_batch=1)
    for batch_id, batch in enumerate(remaining_batches, start=1):
        awkward_tables.write_table(input_dir, table, batch, first_file=batch_id)
    job(spark, str(input_dir), str(output_dir), files_per_batch=1)
    for file_name in ("2", ".2.crc"):
        (output_dir / "checkpoint" / "commits" / file_name).unlink()
    return job(spark, str(input_dir), str(output_dir), files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(
            statistics.stream_missing_counts,
            "deeds_train",
            statistics_sql.MISSING_COUNTS_BY_MONTH,
            id="gaps",
        ),
        pytest.param(
            statistics.stream_area_fill_means,
            "deeds_train",
            statistics_sql.AREA_FILL_MEANS,
            id="areas",
        ),
        pytest.param(
            statistics.stream_category_means,
            "deeds_train",
            statistics_sql.CATEGORY_MEANS,
            id="categories",
        ),
        pytest.param(
            feeds.stream_valuation_errors,
            "valuations",
            feeds_sql.MONTHLY_VALUATION_ERRORS,
            id="valuations",
        ),
    ],
)
def test_running_aggregates_resume(spark, awkward_dir, tmp_path, job, table, statement):
    assert_same_table(
        run_with_batch_replay(spark, job, awkward_dir, table, tmp_path).toArrow(),
        run_sql(awkward_dir, statement),
    )


def test_label_upsert_resumes_and_quarantines_null_row_ids_once(
    spark, awkward_dir, tmp_path
):
    labels = run_with_batch_replay(
        spark,
        feeds.stream_closing_price_upsert,
        awkward_dir,
        "closing_prices",
        tmp_path,
    )
    assert_same_table(labels.toArrow(), run_sql(awkward_dir, feeds_sql.CURRENT_LABELS))
    unmatched = feeds.read_unmatched_notices(Output(spark, str(tmp_path / "output")))
    assert_same_table(
        unmatched.toArrow(),
        run_sql(
            awkward_dir, "SELECT DISTINCT * FROM closing_prices WHERE row_id IS NULL"
        ),
    )


def test_deduplicate_stream_emits_rows_once_and_stores_only_keys_in_state(
    spark, tmp_path
):
    output = Output(spark, str(tmp_path / "output"))
    emitted = []
    for batch_id, ids in enumerate(
        [[1] * 25_000 + [2, None, None], [3, 2, 1, None, 3]]
    ):
        feed = pa.table({"id": ids, "note": [f"note {id_}" for id_ in ids]})
        awkward_tables.write_table(tmp_path, "feed", feed, first_file=batch_id)
        stream = spark.readStream.schema("id bigint, note string").parquet(
            str(tmp_path / "feed.parquet")
        )
        run_stream(
            deduplicate_stream(stream, "id"),
            output,
            lambda batch, _: emitted.append(rows(batch.select("note"))),
        )
    assert emitted == [[("note 1",), ("note 2",), ("note None",)], [("note 3",)]]
    state = (
        spark.read.format("statestore")
        .load(f"{output.path}/checkpoint")
        .select("key.*")
    )
    assert (state.columns, state.count()) == (["id"], 4)


def test_ingest_resumes_and_matches_batch_load(spark, awkward_dir, tmp_path):
    ledger = run_with_batch_replay(
        spark, ingest.stream_csv_ingest, awkward_dir, "deed_csv_lines", tmp_path
    )
    output = Output(spark, str(tmp_path / "output"))
    assert_same_table(ledger.toArrow(), run_sql(awkward_dir, ingest_sql.FILE_LEDGER))
    rejected = run_sql(awkward_dir, loading_sql.REJECTED_LINES).drop_columns("line_id")
    assert_same_table(ingest.read_quarantined_lines(output).toArrow(), rejected)
    for dataset in ("train", "test"):
        deeds = ingest.read_ingested_deeds(output, dataset).drop("file_name", "line_no")
        expected = run_sql(awkward_dir, loading_sql.LOADED_DEEDS).filter(
            pc.field("dataset") == dataset
        )
        assert_same_table(deeds.toArrow(), expected.select(deeds.columns))


def test_ingest_processes_csv_files_incrementally(spark, tmp_path):
    header = awkward_tables.make_csv_lines([], "test")[0]
    ledgers = []
    for name, lines in {
        "test_1.csv": [header, "," * 14, "", "cut,off"],
        "train_1.csv": [header, "," * 15],
    }.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8-sig")
        ledgers.append(
            rows(
                ingest.stream_csv_ingest(
                    spark, str(tmp_path), str(tmp_path / "output")
                ).drop("file_name")
            )
        )
    assert ledgers == [[(4, 1, 1, 1)], [(2, 0, 0, 1), (4, 1, 1, 1)]]


def test_scoring_resumes_with_the_same_model(spark, awkward_dir, tmp_path):
    result = to_indexed_pandas(
        run_with_batch_replay(
            spark, pricing.stream_score_deeds, awkward_dir, "deeds_test", tmp_path
        ),
        "row_id",
    )
    train = brute_force.PreparedData(brute_force.read_deeds(awkward_dir))
    test = brute_force.read_deeds(awkward_dir, "test")
    assert_close(
        result.prediction,
        brute_force.predict(
            brute_force.ridge(train.features, train.label), train.apply(test)
        ),
        atol=0.01,
    )
    typed_test = brute_force.typed(test)
    unseen_counts = sum(
        typed_test[name].notna() & ~typed_test[name].isin(train.cleaned[name])
        for name in CATEGORICALS
    )
    assert_close(result.unseen_categories, unseen_counts)
    assert len((Output(spark, str(tmp_path / "output")) / "model").versions()) == 1


def test_refitting_resumes(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        run_with_batch_replay(
            spark, pricing.stream_ridge_refit, data_dir, "deeds_train", tmp_path
        ),
        "feature",
    )
    deeds = (
        brute_force.typed(brute_force.read_deeds(data_dir))[
            [*NUMERIC_FEATURES, "sale_price"]
        ]
        .dropna()
        .query("sale_price != 0")
    )
    expected = brute_force.ridge(
        deeds[list(NUMERIC_FEATURES)], deeds.sale_price
    ).to_frame("weight")
    assert_close(result, expected.assign(fit_rows=len(deeds)), rtol=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        pricing.stream_ridge_refit,
        statistics.stream_area_fill_means,
        statistics.stream_category_means,
    ],
)
def test_all_null_deeds_produce_empty_result(spark, tmp_path, job):
    awkward_tables.write_table(
        tmp_path, "deeds_train", awkward_tables.make_deed_table([{"row_id": 1}])
    )
    assert rows(job(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("merge_bytes", "folders"), [(2**20, 2), (0, 5)], ids=["small", "large"]
)
def test_appends_are_idempotent_and_small_batches_are_compacted(
    spark, tmp_path, merge_bytes, folders
):
    table = AppendTable(
        Output(spark, str(tmp_path)), "id bigint", fan_in=2, merge_bytes=merge_bytes
    )
    assert rows(table.read()) == []
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert rows(table.read()) == [(i,) for i in range(batch_id + 1)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == folders


def test_upserts_are_idempotent_across_snapshots_and_replays(spark, tmp_path):
    schema = "id int, total bigint"
    table = UpsertTable(
        Output(spark, str(tmp_path)), schema, add_totals, snapshot_every=2
    )
    assert rows(table.read()) == []
    for batch_id in (0, 0, 1, 2, 2, 3, 3, 4):
        table.upsert(create_local_df(spark, [(-1, 1), (batch_id, 7)], schema), batch_id)
        assert rows(table.read()) == [
            (-1, batch_id + 1),
            *((i, 7) for i in range(batch_id + 1)),
        ]
    assert list((table.output / "snapshots").versions()) == [0, 2, 4]


def add_totals(table: DataFrame) -> DataFrame:
    return table.groupBy("id").agg(F.sum("total").alias("total"))


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (closings.align_test_with_closings, "deeds_test"),
        (closings.errors_against_closings, "deeds_test"),
        (closings.retrain_with_closings, "deeds_test"),
        (evaluation.valuer_error_metrics, "deeds_train"),
        (feeds.stream_valuation_errors, "deeds_train"),
    ],
)
def test_feed_joins_do_not_fall_back_to_csv_deeds(
    spark, small_dir, tmp_path, job, absent
):
    for table in {
        "deeds_train",
        "deeds_test",
        "deed_csv_lines",
        "closing_prices",
        "valuations",
    } - {absent}:
        awkward_tables.write_table(
            tmp_path, table, pq.read_table(f"{small_dir}/{table}.parquet")
        )
    with pytest.raises(FileNotFoundError, match=f"needs the table {absent}"):
        job(spark, str(tmp_path))
