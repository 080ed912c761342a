"""Row numbers and running totals without a window over an entire table or group.

Rows are range-partitioned and counted within each partition; global offsets need only one total per partition.
The partitions are checkpointed first, because range boundaries are sampled and would change on re-evaluation.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from deedworth.functions.literals import array_literal
from deedworth.operators.lookup import Lookup
from deedworth.operators.partitions import repartition_round_robin
from deedworth.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the high bits.
_ROW_OFFSET_BITS = 33


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 0-based row number ordered by ``order_by``, which must have no ties."""
    return zip_with_index(checkpoint(df.orderBy(*order_by)), output_col)


def zip_with_index(checkpointed_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based index in the existing row order, without a shuffle.

    The order must be deterministic: ``checkpointed_df`` must be a checkpoint, or a filter or projection of one.
    """
    counts = dict(checkpointed_df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=0,
    )
    id_deltas = [
        offset - (partition << _ROW_OFFSET_BITS)
        for partition, offset in enumerate(offsets)
    ]
    return checkpointed_df.withColumn(
        output_col,
        monotonically_increasing_id()
        + array_literal(id_deltas, "bigint")[spark_partition_id()],
    )


def add_group_row_number(
    df: DataFrame, row_col: str, group_col: str, output_col: str
) -> DataFrame:
    """Add a 0-based row number per group from ``row_col``, whose values must be consecutive within each group."""
    offsets = Lookup.build(
        df.groupBy(group_col).agg(F.min(row_col).alias("_start")), group_col
    )
    return (
        offsets.attach(df, spread_by=row_col)
        .withColumn(output_col, col(row_col) - col("_start"))
        .drop("_start")
    )


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``count_col`` ordered by ``order_by``, which must have no ties."""
    range_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(range_df.groupBy("_range").sum(count_col).collect())
    offsets = accumulate(
        (totals.get(partition, 0) for partition in range(max(totals, default=0))),
        initial=0,
    )
    local_sum, _ = _prefix_sum_and_total(count_col, ["_range"], *order_by)
    return range_df.withColumn(
        output_col, local_sum + array_literal(offsets, "bigint")[col("_range")]
    ).drop("_range")


def add_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: str, weight_col: str
) -> DataFrame:
    """Add each group's exclusive running total as ``weight_before`` and its overall total as ``weight_total``.

    ``order_by`` must have no ties within a group. Large groups are split across range partitions, and so across tasks.
    """
    range_df = checkpoint(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_df = range_df.withColumn("_group", struct(*group_cols))

    # Only a partition's first and last groups can cross its boundaries, so keep at most two rows per partition.
    subtotal = struct("_group", "_weight")
    boundary_df = (
        range_df.groupBy("_range", "_group")
        .agg(F.sum(weight_col).alias("_weight"))
        .groupBy("_range")
        .agg(array_distinct(array(F.min(subtotal), F.max(subtotal))).alias("_pieces"))
        .select("_range", inline("_pieces"))
    )
    offset, total = _prefix_sum_and_total("_weight", ["_group"], "_range")
    offsets_df = boundary_df.select(
        "_range", "_group", offset.alias("_carried"), total.alias("_total")
    )

    local_sum, local_total = _prefix_sum_and_total(
        weight_col, ["_range", *group_cols], order_by
    )
    repartitioned_df = repartition_round_robin(range_df, "_range")
    return repartitioned_df.join(
        broadcast(offsets_df), ["_range", "_group"], "left"
    ).select(
        *df.columns,
        (local_sum + coalesce("_carried", lit(0))).alias("weight_before"),
        coalesce("_total", local_total).alias("weight_total"),
    )


def _prefix_sum_and_total(
    weight_col: str, partition_by: Sequence[str], *order_by: str
) -> tuple[Column, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_total = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return running_total - col(weight_col), total


def rank_features(report_df: DataFrame, score: Column) -> DataFrame:
    """Add a 1-based rank, ``place``, to a per-feature report: by descending score, nulls last, ties broken by name."""
    ranked_df = add_row_number(
        checkpoint(report_df), [score.desc_nulls_last(), "feature"], "place"
    )
    return ranked_df.withColumn("place", (col("place") + 1).cast("int"))
