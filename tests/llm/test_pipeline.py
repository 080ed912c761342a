"""Test the pipeline end to end, and each stage on edge-case and empty inputs."""

import pytest
from pyspark.sql.functions import isnotnull, when

import corpus_pipeline
from deedworth.llm import queries_sql
from tests import brute_force
from tests.compare import to_indexed_pandas, rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, documents

STAGES = dict(corpus_pipeline.STAGES)


def test_removes_low_quality_duplicate_and_contaminated_docs_and_keeps_clean_docs(
    spark, medium_dir
):
    encoded = to_indexed_pandas(corpus_pipeline.run(spark, medium_dir), "doc_id")
    quality = brute_force.read(medium_dir, "labels").set_index("doc_id").quality
    components = (
        run_sql(medium_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
        .to_pandas()
        .set_index("doc_id")
    )
    contaminated_ids = run_sql(medium_dir, queries_sql.BENCHMARK_LEAKS)[
        "doc_id"
    ].to_pylist()
    clean_ids = quality.index[
        (quality == 1)
        & (components.n_links[quality.index] == 0)
        & ~quality.index.isin(contaminated_ids)
    ]

    assert encoded.lossless.all()
    assert components.component_id[encoded.index].is_unique
    assert not encoded.index.isin(
        [*contaminated_ids, *quality.index[quality == 0]]
    ).any()
    assert clean_ids.isin(encoded.index).all()


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", None),
        ("language", {0, 1, 2, 4, 13}),
        ("near_duplicates", {10, 12}),
        ("decontamination", set()),
    ],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    spark, small_dir, stage, dropped
):
    def make_input_df(records):
        return documents(spark, records).withColumn(
            "lang", when(isnotnull("doc_id"), "xx")
        )

    filtered_df = STAGES[stage](spark, make_input_df(EDGE_CASE_ROWS), small_dir)
    assert filtered_df.dtypes == make_input_df([]).dtypes
    if dropped is None:
        assert set(rows(filtered_df)) <= set(rows(make_input_df(EDGE_CASE_ROWS)))
    else:
        assert rows(filtered_df) == rows(
            make_input_df(
                row for index, row in enumerate(EDGE_CASE_ROWS) if index not in dropped
            )
        )


def test_encoding_stage_is_lossless_on_edge_case_rows(spark, small_dir):
    encoded = corpus_pipeline.encode_pieces(
        spark, documents(spark, EDGE_CASE_ROWS), small_dir
    )
    assert rows(encoded.groupBy("lossless").count()) == [(True, len(EDGE_CASE_ROWS))]


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_produces_empty_output(spark, small_dir, stage):
    assert rows(STAGES[stage](spark, documents(spark, []), small_dir)) == []
