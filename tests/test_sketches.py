"""Test that approximate profiling results are within their stated error bounds of the exact values."""

from deedworth.deeds import CATEGORICALS, NUMERIC_COLUMNS
from deedworth.operators.profile import estimate_modes
from deedworth.plans import profiling
from tests import brute_force
from tests.compare import to_indexed_pandas, rows


def read_non_null_values(data_dir: str) -> dict:
    tables = {
        dataset: brute_force.typed(brute_force.read_deeds(data_dir, dataset))
        for dataset in ("train", "test")
    }
    return {
        (dataset, name): values.dropna()
        for dataset, deeds in tables.items()
        for name, values in deeds.items()
    }


def test_distinct_estimates(spark, data_dir):
    result = to_indexed_pandas(
        profiling.approx_distinct_counts(spark, data_dir), "dataset", "column_name"
    )
    non_null = read_non_null_values(data_dir)
    assert set(result.index) == set(non_null)
    for column, non_null_count, estimate in result.itertuples():
        assert non_null_count == len(non_null[column])
        assert abs(estimate - non_null[column].nunique()) <= max(
            0.05 * non_null[column].nunique(), 2
        )


def test_quantile_estimates(spark, data_dir):
    result = to_indexed_pandas(
        profiling.approx_quantile_profile(spark, data_dir),
        "dataset",
        "column_name",
        "pct",
    )
    non_null = {
        column: values
        for column, values in read_non_null_values(data_dir).items()
        if column[1] in NUMERIC_COLUMNS
    }
    assert len(result) == len(non_null) * len(profiling.PERCENTILES)
    for (dataset, name, percentile), non_null_count, estimate in result.itertuples():
        values = non_null[dataset, name]
        assert non_null_count == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * non_null_count + 1
        assert (values <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * non_null_count - 1


def test_mode_estimates(spark, data_dir):
    result = to_indexed_pandas(
        profiling.approx_column_modes(spark, data_dir), "dataset", "column_name"
    )
    non_null = read_non_null_values(data_dir)
    assert len(result) == 2 * len(CATEGORICALS)
    for column, non_null_count, mode, estimated_count in result.itertuples():
        exact_counts = non_null[column].value_counts()
        assert non_null_count == exact_counts.sum()
        assert exact_counts.max() - exact_counts[mode] <= 0.001 * non_null_count
        assert abs(estimated_count - exact_counts[mode]) <= 0.001 * non_null_count


def test_mode_estimates_with_more_distinct_values_than_counters(spark):
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        "string(id) AS unique", "string(if(id % 500 = 0, -1, id)) AS led"
    )
    heavy_hitter_row, unique_row = rows(estimate_modes(df, df.columns))
    assert heavy_hitter_row[:3] == ("led", 200_000, "-1")
    assert abs(heavy_hitter_row[3] - 400) <= 200
    assert unique_row == ("unique", 200_000, "0", 1)
