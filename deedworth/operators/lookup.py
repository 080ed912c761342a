"""Many-to-one joins that handle skewed keys and lookup tables of any size.

The join strategy depends on the lookup's measured size. Small lookups are broadcast. Large ones, such as a value per
address, use a shuffle join with hot keys salted so that rows are distributed evenly across tasks.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from deedworth.operators.partitions import get_shuffle_partitions
from deedworth.sources.files import read_json, write_json
from deedworth.sources.local import create_local_df
from deedworth.sources.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.deedworth.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8

# Number of hash buckets per shuffle partition used to count key frequencies.
_BUCKETS_PER_PARTITION = 32
# Hot buckets are salted into chunks of at most this fraction of an average partition.
_CHUNK_FRACTION = 0.125


def broadcast_limit(spark: SparkSession) -> int:
    """Return this library's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _variable_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row's string, binary and numeric array fields."""
    sizes = [
        octet_length(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, StringType | BinaryType)
    ]
    sizes += [
        _FIELD_BYTES * array_size(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, ArrayType)
    ]
    return sum((coalesce(size, lit(0)) for size in sizes), lit(0))


def _row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row with a flat schema."""
    return _variable_bytes(df) + _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per ``key``, and its measured size."""

    table: DataFrame
    key: str
    size_bytes: int

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> "Lookup":
        """Create a lookup without checkpointing. Use for tables that are cheap to re-read."""
        return cls(table, key, table.agg(F.sum(_row_bytes(table))).first()[0] or 0)

    @classmethod
    def build(cls, table: DataFrame, key: str) -> "Lookup":
        """Checkpoint the table and create a lookup. Use to avoid recomputing a table such as an aggregate."""
        return cls.measure(checkpoint(table), key)

    @property
    def is_broadcast(self) -> bool:
        """Whether the lookup is small enough to broadcast, avoiding a shuffle."""
        return self.size_bytes <= broadcast_limit(self.table.sparkSession)

    def attach(
        self, df: DataFrame, spread_by: str, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Left join the lookup onto ``df``. The added columns are null for null or unmatched keys.

        ``spread_by`` names a column that distinguishes rows with the same join key, such as a row ID. Salts are hashed
        from it, so partitioning is deterministic across task retries. ``key_source`` optionally provides the join keys
        of ``df`` in a DataFrame that is cheaper to count.
        """
        if self.is_broadcast:
            joined_df = df.join(broadcast(self.table), self.key, "left")
        else:
            joined_df = self._salted_join(
                df, spread_by, df if key_source is None else key_source
            )
        return joined_df.select(
            *df.columns, *(name for name in self.table.columns if name != self.key)
        )

    def _salted_join(
        self, df: DataFrame, spread_by: str, key_source: DataFrame
    ) -> DataFrame:
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        bucket = pmod(xxhash64(self.key), lit(_BUCKETS_PER_PARTITION * num_partitions))
        bucket_ids, counts = (
            column.to_pylist()
            for column in key_source.groupBy(bucket).count().toArrow().columns
        )
        chunk_rows = _CHUNK_FRACTION * sum(counts) / num_partitions
        salt_counts = [
            (b, math.ceil(rows / chunk_rows))
            for b, rows in zip(bucket_ids, counts)
            if rows > chunk_rows
        ]
        hot_buckets_df = broadcast(
            create_local_df(spark, salt_counts, "_bucket bigint, _salts int")
        )

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            input_df = input_df.withColumn("_bucket", bucket).join(
                hot_buckets_df, "_bucket", "left"
            )
            return input_df.withColumn("_salt", salt).drop("_bucket", "_salts")

        num_salts = coalesce("_salts", lit(1))
        left_df = add_salt(df, pmod(xxhash64(spread_by), num_salts).cast("int"))
        right_df = add_salt(
            self._entries_for(key_source, sum(counts)),
            explode(sequence(lit(0), num_salts - 1)),
        )
        # Force a sort-merge join: a size estimate based on compressed files could otherwise trigger a broadcast.
        return left_df.join(right_df.hint("merge"), [self.key, "_salt"], "left")

    def _entries_for(self, key_source: DataFrame, num_rows: int) -> DataFrame:
        """Return the lookup table, pre-filtered by key hash if the input is much smaller, such as a micro-batch."""
        key_bytes = num_rows * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES)
        if key_bytes > min(
            broadcast_limit(key_source.sparkSession), self.size_bytes / 10
        ):
            return self.table
        key_hashes_df = broadcast(
            key_source.select(xxhash64(self.key).alias("_wanted"))
        )
        return self.table.join(
            key_hashes_df, xxhash64(self.key) == col("_wanted"), "semi"
        )

    def save(self, path: str) -> None:
        """Write the lookup to a new directory."""
        self.table.write.parquet(path)
        write_json(
            self.table.sparkSession,
            f"{path}/_lookup.json",
            {"key": self.key, "size_bytes": self.size_bytes},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lookup":
        """Load a saved lookup."""
        return cls(spark.read.parquet(path), **read_json(spark, f"{path}/_lookup.json"))


@dataclass(frozen=True)
class CategoryLookup:
    """A ``(column_name, category, value)`` lookup table for multiple categorical columns, with per-column sizes.

    Each column is joined separately, so a high-cardinality column does not force a shuffle join for the others.
    """

    table: DataFrame
    size_bytes: Mapping[str, int]

    @staticmethod
    def size_of(num_categories: int, variable_bytes: int) -> int:
        """Estimate the broadcast size in bytes of one column's entries."""
        return (
            num_categories * (_ROW_OVERHEAD_BYTES + 2 * _FIELD_BYTES) + variable_bytes
        )

    @classmethod
    def measure(cls, table: DataFrame) -> "CategoryLookup":
        """Create a lookup without checkpointing. Use for tables that are cheap to re-read."""
        sizes_df = table.groupBy("column_name").agg(
            count("*"), F.sum(_variable_bytes(table.drop("column_name")))
        )
        return cls(
            table,
            {column: cls.size_of(*sizes) for column, *sizes in sizes_df.collect()},
        )

    def union(self, other: "CategoryLookup") -> "CategoryLookup":
        """Combine two lookups that cover disjoint sets of columns."""
        return CategoryLookup(
            self.table.unionByName(other.table), {**self.size_bytes, **other.size_bytes}
        )

    def attach(
        self, df: DataFrame, output_cols: Mapping[str, str], spread_by: str
    ) -> DataFrame:
        """Add the lookup value for each categorical column, or null if the category is unmatched.

        ``output_cols`` maps input columns to output columns. Mapping a column to itself overwrites it.
        """
        lookups = [self._of_column(column) for column in output_cols]
        joined_df = df
        # Run broadcast joins first: when they replace strings with numbers, there is less data to shuffle.
        for lookup in sorted(lookups, key=lambda lookup: lookup.size_bytes):
            joined_df = lookup.attach(joined_df, spread_by, key_source=df)
            joined_df = joined_df.withColumn(
                output_cols[lookup.key], col("_value")
            ).drop("_value")
        return joined_df

    def add_to(
        self, df: DataFrame, total_col: str, spread_by: str, factor: float = 1.0
    ) -> DataFrame:
        """Add ``factor`` times the sum of a row's lookup values to ``total_col``. Unmatched categories contribute 0."""
        value_cols = {column: f"_value_{column}" for column in self.size_bytes}
        total = sum(
            (factor * coalesce(name, lit(0.0)) for name in value_cols.values()),
            col(total_col),
        )
        return (
            self.attach(df, value_cols, spread_by)
            .withColumn(total_col, total)
            .drop(*value_cols.values())
        )

    def _of_column(self, column: str) -> Lookup:
        entries_df = self.table.where(col("column_name") == column)
        return Lookup(
            entries_df.select("category", "value").toDF(column, "_value"),
            column,
            self.size_bytes.get(column, 0),
        )

    def save(self, path: str) -> None:
        """Write the lookup to a new directory as Parquet, partitioned by ``column_name``."""
        self.table.write.partitionBy("column_name").parquet(path)
        metadata = {"schema": self.table.schema.toDDL(), "size_bytes": self.size_bytes}
        write_json(self.table.sparkSession, f"{path}/_lookup.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryLookup":
        """Load a saved lookup."""
        metadata = read_json(spark, f"{path}/_lookup.json")
        return cls(
            spark.read.schema(metadata["schema"]).parquet(path), metadata["size_bytes"]
        )
