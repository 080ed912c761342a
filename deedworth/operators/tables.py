"""DataFrame helpers for column validation, unions, unpivoting, deduplication and joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from deedworth.functions.literals import quote_identifier
from deedworth.operators.partitions import get_shuffle_partitions
from deedworth.sources.local import create_local_df

# Unpivoted values are stored in one of three typed columns to avoid lossy casts of integers and strings.
CELL_TYPES = {"whole": "bigint", "number": "double", "text": "string"}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [
        name for name in dict.fromkeys(columns) if name not in existing_cols
    ]
    if missing_cols:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_cols)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def split_columns_by_type(
    df: DataFrame, exclude: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric column names and the string column names, each in schema order."""
    fields = [field for field in df.schema.fields if field.name not in exclude]
    return (
        [field.name for field in fields if isinstance(field.dataType, NumericType)],
        [field.name for field in fields if isinstance(field.dataType, StringType)],
    )


def union_tables(
    tables: Mapping[str, DataFrame], source_col: str = "dataset"
) -> DataFrame:
    """Union tables by column name, with the source table's name as the first column. Missing columns are null."""
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot mixed-type columns to ``keep``, column_name, and the value in one of the ``CELL_TYPES`` columns.

    This allows any number of columns to be aggregated with one scan and one shuffle.
    """
    stack_args = []
    for name in columns:
        target_col = _value_column_for_type(df.schema[name].dataType)
        stack_args.append(lit(name))
        stack_args += [
            expr(
                f"{sql_type}({quote_identifier(name) if value_col == target_col else 'null'})"
            )
            for value_col, sql_type in CELL_TYPES.items()
        ]
    return df.select(
        *keep, stack(lit(len(columns)), *stack_args).alias("column_name", *CELL_TYPES)
    )


def _value_column_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "number" if isinstance(data_type, NumericType) else "text"


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to ``(*keep, column_name, category)``, casting values to string and preserving nulls."""
    return _cast_and_unpivot(df, columns, keep, "string", "category")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to ``(*keep, column_name, value)``, casting values to double and preserving nulls."""
    return _cast_and_unpivot(df, columns, keep, "double", "value")


def _cast_and_unpivot(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    sql_type: str,
    value_col: str,
) -> DataFrame:
    if not columns:
        return df.select(
            *keep,
            lit("").alias("column_name"),
            lit(None).cast(sql_type).alias(value_col),
        ).limit(0)
    cast_exprs = [
        expr(f"{sql_type}({quote_identifier(name)}) as {quote_identifier(name)}")
        for name in columns
    ]
    return df.select(*keep, *cast_exprs).unpivot(
        list(keep), list(columns), "column_name", value_col
    )


def fill_missing_keys(
    report_df: DataFrame,
    key: str,
    expected_keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return a report row for each of ``expected_keys``, even from empty input. ``count_cols`` default to 0."""
    keys_df = create_local_df(
        report_df.sparkSession, [(name,) for name in expected_keys], f"{key} string"
    )
    return keys_df.join(broadcast(report_df), key, "left").fillna(0, list(count_cols))


def blocked_cross_join(
    left: DataFrame, right: DataFrame, block_rows: int = 1024
) -> DataFrame:
    """Cross join ``left`` and ``right``, for reports that require the full Cartesian product.

    Both sides are hashed into blocks and each task expands one pair of blocks at a time, so neither is broadcast.
    """
    tables = {"_left": left, "_right": right}
    block_counts = {side: df.count() // block_rows + 1 for side, df in tables.items()}

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        block_id = pmod(xxhash64(*tables[side].columns), lit(block_counts[side])).alias(
            side
        )
        blocks_df = (
            tables[side]
            .groupBy(block_id)
            .agg(collect_list(struct("*")).alias(f"{side}_rows"))
        )
        replicated_df = blocks_df.withColumn(
            other_side,
            explode(sequence(lit(0), lit(block_counts[other_side] - 1).cast("bigint"))),
        )
        return replicated_df.repartition(
            get_shuffle_partitions(left.sparkSession), *tables
        )

    block_pairs_df = replicate_blocks("_left", "_right").join(
        replicate_blocks("_right", "_left").hint("merge"), list(tables)
    )
    return block_pairs_df.select(inline("_left_rows"), "_right_rows").select(
        *left.columns, inline("_right_rows")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    sides: tuple[str, str] = ("left_only", "right_only"),
) -> DataFrame:
    """Full outer join two DataFrames on a key that is unique in each.

    The added ``side`` column is ``both`` for matched rows and one of ``sides`` for unmatched rows. Right columns
    whose names collide with a left column get the suffix ``_right``.
    """
    renames = {
        name: f"{name}_right"
        for name in right.columns
        if name != join_key and name in left.columns
    }
    joined_df = left.withColumn("_left", lit(True)).join(
        right.withColumnsRenamed(renames).withColumn("_right", lit(True)),
        join_key,
        "full",
    )
    side = (
        when(isnull("_right"), sides[0])
        .when(isnull("_left"), sides[1])
        .otherwise("both")
    )
    return joined_df.withColumn("side", side).drop("_left", "_right")
