"""Indexed WARC archives with random access to records.

Writing produces ``.warc.gz`` files and a Parquet index with the file, offset, length, URL and digest of every record.
Files from other crawlers can be indexed in a single scan. Readers query the index with ordinary filters and joins.
Selected records are sorted by file and offset, and nearby records are coalesced into one byte-range read, so fetching
a few records never requires a full scan.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from deedworth.llm import storage
from deedworth.llm.columns import limit_arrow_batch_size, valid_text
from deedworth.llm.tables import materialise
from deedworth.llm.warc_records import format_record, parse_record, scan_records
from deedworth.operators.lookup import Lookup
from deedworth.operators.partitions import get_shuffle_partitions
from deedworth.sources.files import qualify_path

_COMMON_FIELDS = {
    "page_id": pa.int64(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _COMMON_FIELDS
    | {
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    _COMMON_FIELDS | {"target_uri": pa.string(), "payload": pa.binary()}
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcArchive:
    """A folder of WARC files and their index.

    Records at most ``gap_bytes`` apart are fetched together, up to ``read_bytes`` per read.
    """

    spark: SparkSession
    folder: str
    gap_bytes: int = 64 * 2**10
    read_bytes: int = 8 * 2**20

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        *,
        min_revisit_bytes: int = 100,
        file_bytes: int = 2**30,
        captured: datetime | None = None,
    ) -> "WarcArchive":
        """Write one record per ``(page_id, url, html)`` row to an unused folder accessible to all executors.

        The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
        deduplicated: the page with the lowest ID is written as a response and the rest as revisits. Null IDs sort last
        and ties are broken by URL. Rows with the same ID and URL as the first are also written as responses. A null URL
        is written to the record as ``about:blank``.
        """
        spark = pages.sparkSession
        limit_arrow_batch_size(spark)
        payload = coalesce(col("html"), lit("")).cast("binary")
        records = pages.select(
            col("page_id").cast("bigint"),
            valid_text("url").alias("url"),
            payload.alias("payload"),
        )
        records = records.withColumns(
            {"size": octet_length("payload"), "digest": sha2("payload", 256)}
        )

        first_page = F.min(struct(isnull("page_id"), "page_id", "url")).alias("first")
        by_digest = (
            records.where(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(first_page, count("*").alias("n"))
        )
        first_captures = by_digest.where("n > 1").selectExpr(
            "digest", "n", "first.page_id first_id", "first.url first_url"
        )
        records = Lookup.measure(
            materialise(first_captures, "first-captures"), "digest"
        ).attach(records, spread_by="page_id")
        is_revisit = expr(
            "n IS NOT NULL AND NOT (page_id <=> first_id AND url <=> first_url)"
        )
        records = records.withColumns(
            {
                "record_type": when(is_revisit, "revisit").otherwise("response"),
                "refers_to": when(is_revisit, col("first_id")),
            }
        )

        date = (
            (captured or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write = partial(
            _write_files, qualify_path(spark, f"{folder}/records"), date, file_bytes
        )
        records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{folder}/index"
        )
        return cls(spark, folder)

    @classmethod
    def index_files(cls, spark: SparkSession, files: str, folder: str) -> "WarcArchive":
        """Index the responses and revisits of existing archives into an unused folder, without moving the archives.

        ``files`` is a file, folder or glob pattern. Each record must be a separate gzip member; any other file raises
        an error with its path. Missing page IDs become null. Payloads are read exactly as the server sent them.
        """
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(files)
        )
        paths = files_df.select("_metadata.file_path")
        scan = partial(_scan_files, cls.read_bytes)
        paths.mapInArrow(scan, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
            f"{folder}/index"
        )
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return one row per record: ``page_id, record_type, refers_to, digest, url, file, offset, length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, selection: DataFrame) -> DataFrame:
        """Read the records for the selected index rows. Revisits get their original response's payload, if indexed."""
        is_response = col("record_type") == "response"
        revisits = selection.where(~is_response)
        originals = (
            self.index()
            .where(is_response)
            .join(revisits.select("digest").distinct(), "digest", "semi")
        )
        payloads = materialise(
            self.fetch(originals.dropDuplicates(["digest"])).select(
                "digest", "payload"
            ),
            "payloads",
        )
        unresolved = (
            self.fetch(revisits)
            .drop("payload")
            .withColumn("page", xxhash64("page_id", "target_uri"))
        )
        resolved = (
            Lookup.measure(payloads, "digest")
            .attach(unresolved, "page", revisits)
            .drop("page")
        )
        return self.fetch(selection.where(is_response)).unionByName(resolved)

    def fetch(self, selection: DataFrame) -> DataFrame:
        """Read the records for the selected index rows as stored, leaving revisit payloads null."""
        locations = selection.select("file", "offset", "length")
        locations = locations.repartitionByRange(
            get_shuffle_partitions(self.spark), "file", "offset"
        )
        read = partial(
            _read_ranges,
            qualify_path(self.spark, f"{self.folder}/records"),
            self.gap_bytes,
            self.read_bytes,
        )
        return locations.sortWithinPartitions("file", "offset").mapInArrow(
            read, from_arrow_schema(_RECORD_SCHEMA)
        )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int, read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` ranges into reads. A read exceeds ``read_bytes`` only if a single range does."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > gap_bytes or end - group[0][0] > read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_and_index(pages: Iterator[dict]) -> Iterator[dict]:
        for first_page in pages:
            name = f"{storage.generate_unique_name()}.warc.gz"
            offset = 0
            with storage.create(folder, name) as file:
                for page in chain([first_page], pages):
                    length = file.write(format_record(page, date))
                    yield page | {
                        "payload": None,
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
                    offset += length
                    if offset >= file_bytes:
                        break

    return _rows_to_batches(write_and_index(_rows(batches)), _INDEX_SCHEMA)


def _scan_files(
    read_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in map(itemgetter("file_path"), _rows(batches)):
        with pa.BufferedInputStream(storage.open_file(uri), read_bytes) as file:
            pages = (
                page
                for page in scan_records(file)
                if page["record_type"] in ("response", "revisit")
            )
            entries = (
                page | {"payload": None, "url": page["target_uri"], "file": uri}
                for page in pages
            )
            try:
                yield from _rows_to_batches(entries, _INDEX_SCHEMA)
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{uri} is no sound archive: {error}") from error


def _read_ranges(
    folder: str, gap_bytes: int, read_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, entries in groupby(_rows(batches), itemgetter("file")):
        # The archive's own files are indexed by relative name so it can be moved. External files use full URIs.
        with storage.open_file(name if "/" in name else f"{folder}/{name}") as file:
            byte_ranges = (
                (entry["offset"], entry["offset"] + entry["length"])
                for entry in entries
            )
            for group in coalesce_ranges(byte_ranges, gap_bytes, read_bytes):
                base = group[0][0]
                data = memoryview(file.read_at(group[-1][1] - base, base))
                yield from _rows_to_batches(
                    (
                        parse_record(data[start - base : end - base])
                        for start, end in group
                    ),
                    _RECORD_SCHEMA,
                )
