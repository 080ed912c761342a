"""Helpers for choosing partition counts and repartitioning DataFrames."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_SUMMARY_TASKS_PER_CORE = 4
_CHECKPOINT_PARTITION_ROWS = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_summary_tasks(spark: SparkSession) -> int:
    """Return the task limit for a stage where each task emits a large summary, such as a sketch or a matrix.

    Coalescing to this limit makes the cost of merging the summaries scale with cluster size instead of data size.
    """
    return max(
        _SUMMARY_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark),
    )


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cluster has cores. Use before expensive per-row work.

    Pass a scan or a checkpoint: Spark would have to execute a join to count its partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )


def repartition_for_checkpoint(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition based on row count before a checkpoint, unless the rows fit in one small partition per core.

    Scan partitions are sized in compressed bytes and are many times larger as uncompressed checkpoint rows.
    """
    num_partitions = math.ceil(num_rows / _CHECKPOINT_PARTITION_ROWS)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Assign consecutive group IDs to partitions round-robin. Hash partitioning would distribute them unevenly."""
    cast_df = df.withColumn(group_id_col, col(group_id_col).cast("int"))
    return cast_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), col(group_id_col)
    )
