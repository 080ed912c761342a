"""Streaming query helpers and table sinks for micro-batches.

After a failure, Spark replays the last micro-batch with the same batch id. Outputs are versioned by that id, so the
retry replaces the first attempt and no row is lost or duplicated.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedworth.operators.tables import get_latest_per_key
from deedworth.session import temporary_settings
from deedworth.sources.files import list_dir, size_of
from deedworth.sources.outputs import Output

# Process a backlog in micro-batches of at most this many files to limit the work lost on failure.
FILES_PER_BATCH = 10_000

# Per-address or per-notice state outgrows the heap, so use RocksDB unless the session configures another provider.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    output: Output,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with ``handle_batch``, then stop."""
    spark = stream.sparkSession
    default_settings = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output.path}/checkpoint"
    )
    with temporary_settings(spark, default_settings):
        query = writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, emitting each row in the first batch it appears in. Rows sharing a key must be identical.

    The state store holds only the keys. There is no watermark because duplicates can arrive arbitrarily late. Each
    Arrow batch is deduplicated before the shuffle so that a hot key does not overload one task.
    """

    def deduplicate_arrow_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


def read_latest_snapshot(output: Output, schema: str) -> DataFrame:
    """Read the latest version of a table that each batch rewrites in full with ``output.write(df, batch_id)``."""
    return _read_parquet(output.spark, list(output.versions().values())[-1:], schema)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with tiered compaction of small batches.

    Every ``fan_in`` batches are compacted into one file, as are every ``fan_in`` compacted files, provided their total
    size is within ``merge_bytes``. The number of directories to read therefore scales with table size rather than
    stream age, and large batches are written only once.
    """

    output: Output
    schema: str
    fan_in: int = 16
    merge_bytes: int = 256 * 2**20

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch. Only earlier batches are compacted, because this one may still be retried."""
        spark, span = self.output.spark, self.fan_in
        self.output.write(df, batch_id)
        while batch_id and batch_id % span == 0:
            paths = [
                path
                for start_id, path in self._folders().items()
                if batch_id - span <= start_id < batch_id
            ]
            if sum(size_of(spark, path) for path in paths) > self.merge_bytes:
                break
            compacted_df = _read_parquet(spark, paths, self.schema).coalesce(1)
            (self.output / "merged" / str(span)).write(compacted_df, batch_id - span)
            span *= self.fan_in

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return _read_parquet(self.output.spark, self._folders().values(), self.schema)

    def _folders(self) -> dict[int, str]:
        """Return the fewest directories that cover every batch exactly once, keyed by starting batch id."""
        paths, compaction_root = self.output.versions(), self.output / "merged"
        for span in sorted(
            map(int, list_dir(compaction_root.spark, compaction_root.path))
        ):
            compacted = (compaction_root / str(span)).versions()
            paths = {
                start_id: path
                for start_id, path in paths.items()
                if start_id - start_id % span not in compacted
            } | compacted
        return paths


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for keyed data too large to rewrite in every batch.

    Each batch writes only its changes, which readers merge into the latest snapshot. Every ``snapshot_every`` batches
    the merged result is written as a new snapshot. ``merge`` must reduce any set of the table's rows to one per key.
    """

    output: Output
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 16

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one batch's changes, which must contain at most one row per key."""
        previous_paths = self._folders(before=batch_id)
        if 0 < len(previous_paths) < self.snapshot_every:
            (self.output / "changes").write(changes, batch_id)
            return
        if previous_paths:
            changes = self.merge(
                changes.unionByName(
                    _read_parquet(changes.sparkSession, previous_paths, self.schema)
                )
            )
        (self.output / "snapshots").write(changes, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        paths = self._folders()
        df = _read_parquet(self.output.spark, paths, self.schema)
        return self.merge(df) if len(paths) > 1 else df

    def _folders(self, before: float = float("inf")) -> list[str]:
        """Return the paths of the latest snapshot and subsequent changes, limited to batch ids below ``before``."""
        snapshots = {
            batch_id: path
            for batch_id, path in (self.output / "snapshots").versions().items()
            if batch_id < before
        }
        if not snapshots:
            return []
        snapshot_id = max(snapshots)
        changes = (self.output / "changes").versions()
        return [
            snapshots[snapshot_id],
            *(
                path
                for batch_id, path in changes.items()
                if snapshot_id < batch_id < before
            ),
        ]


def upsert_stream_aggregate(
    aggregate_df: DataFrame, output: Output, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated groups into a table, and return that table."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, keys, ["batch_id"])

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    table = UpsertTable(
        output / table_name,
        f"{aggregate_df.schema.toDDL()}, batch_id bigint",
        get_latest_records,
    )
    run_stream(aggregate_df, output, handle_batch, "update")
    return table.read().drop("batch_id")


def _read_parquet(spark: SparkSession, paths: Iterable[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)
