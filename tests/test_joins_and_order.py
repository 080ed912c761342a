"""Tests for lookups, row numbers, running totals and splits, covering correctness and partition balance under skew."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from deedworth.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from deedworth.operators.ordering import (
    add_row_number,
    add_group_row_number,
    add_running_total,
)
from deedworth.operators.split import exact_holdout, stable_holdout
from deedworth.operators.tables import full_outer_join, drop_columns, get_latest_per_key
from deedworth.session import temporary_settings
from deedworth.sources.local import create_local_df
from tests.compare import get_physical_plan, rows

PARTITIONS = 16


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    return spark.range(12_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )


def test_small_lookup_uses_broadcast_join(spark, skewed):
    lookup = Lookup.measure(
        create_local_df(spark, [("hot", 1)], "key string, value int"), "key"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(lookup.attach(skewed, "id"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_large_lookup_balances_hot_and_null_keys_across_partitions(spark, skewed):
    lookup_df = (
        skewed.where("id % 7 > 0")
        .dropna()
        .groupBy("key")
        .agg(F.max("id").alias("value"))
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(PARTITIONS)}):
        joined_df = Lookup.build(lookup_df, "key").attach(skewed, "id")
        assert rows(joined_df) == rows(
            skewed.join(lookup_df, "key", "left").select("id", "key", "value")
        )
        assert largest_partition_share(joined_df) < 2 / PARTITIONS


def test_large_lookup_is_pruned_by_semi_join_for_small_input(spark, skewed):
    lookup_df = skewed.dropna().groupBy("key").count()
    small_df = skewed.where("id < 30")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        joined_df = Lookup.build(lookup_df, "key").attach(small_df, "id")
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(
        small_df.join(lookup_df, "key", "left").select("id", "key", "count")
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_large_lookup_handles_empty_input(skewed):
    assert (
        rows(
            Lookup.build(skewed.dropna().groupBy("key").count(), "key").attach(
                skewed.limit(0), "id"
            )
        )
        == []
    )


def test_global_and_group_row_numbers_match_window_functions(skewed):
    df = skewed.dropna()
    numbered_df = add_group_row_number(
        add_row_number(df, ["key", desc("id")], "place"), "place", "key", "within"
    )
    global_window = Window.orderBy("key", desc("id"))
    group_window = Window.partitionBy("key").orderBy(desc("id"))
    assert rows(numbered_df) == rows(
        df.select(
            "*",
            row_number().over(global_window) - 1,
            row_number().over(group_window) - 1,
        )
    )
    assert rows(add_row_number(df.limit(0), ["id"], "place")) == []


def test_running_total_balances_hot_key_across_partitions(spark, skewed):
    df = skewed.withColumn("weight", col("id") % 5)
    group_window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.sum("weight").over(group_window.orderBy("id")) - col("weight"),
        F.sum("weight").over(group_window),
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(PARTITIONS)}):
        totals_df = add_running_total(df, ["key"], "id", "weight")
        assert rows(totals_df) == rows(expected_df)
        assert (
            largest_partition_share(totals_df.where("weight_before >= 0"))
            < 2 / PARTITIONS
        )


@pytest.mark.parametrize("count", [0, 1, 5, 11, 50_001])
def test_exact_holdout_size_is_one_fifth_rounded_up(spark, count):
    df = spark.range(count)
    assert df.where(exact_holdout(df, "id")).count() == math.ceil(count / 5)


def test_exact_holdout_depends_on_seed_not_partitioning_or_row_order(spark):
    df = spark.range(-500, 500)
    reordered_df = df.repartition(7).sortWithinPartitions(desc("id"))
    holdout_rows = rows(df.where(exact_holdout(df, "id")))
    assert rows(reordered_df.where(exact_holdout(reordered_df, "id"))) == holdout_rows
    assert rows(df.where(exact_holdout(df, "id", seed=0))) != holdout_rows
    assert df.where(exact_holdout(df, "id", share=Fraction(1))).count() == 1000


def test_exact_holdout_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        exact_holdout(spark.range(10).select(lit(1).alias("id")), "id")


def test_stable_holdout_preserves_assignments_when_rows_are_added(spark):
    is_holdout = stable_holdout("id")
    assert rows(spark.range(5_000).where(is_holdout).where("id < 100")) == rows(
        spark.range(100).where(is_holdout)
    )


def test_full_outer_join_keeps_unmatched_rows_and_suffixes_duplicate_columns(spark):
    left_df = create_local_df(spark, [(0, "a"), (1, None)], "id int, text string")
    right_df = create_local_df(spark, [(1, None), (2, "c")], "id int, text string")
    joined_df = full_outer_join(left_df, right_df, "id")
    assert joined_df.columns == ["id", "text", "text_right", "side"]
    assert rows(joined_df) == [
        (0, "a", None, "left_only"),
        (1, None, None, "both"),
        (2, None, "c", "right_only"),
    ]


def test_get_latest_per_key_keeps_latest_row_with_null_value(spark):
    df = create_local_df(
        spark,
        [(1, 5, 1, "a"), (1, 5, 2, None), (1, 4, 3, "c")],
        "id int, day int, serial int, text string",
    )
    assert rows(get_latest_per_key(df, ["id"], ["day", "serial"])) == [(1, 5, 2, None)]


def test_drop_columns_raises_on_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks these columns: price, area"):
        drop_columns(spark.range(1), ["id", "price", "area"])
