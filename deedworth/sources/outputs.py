"""Versioned job outputs with atomic publishing.

Every write goes to a new version directory and becomes visible only once it is complete. A rerun therefore replaces
the previous result without exposing partial data to readers, and a failed run leaves the previous result current.
Nothing is ever deleted here: expiring superseded versions is left to the storage retention policy.
"""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deedworth.sources.files import list_dir, read_json, write_bytes, write_json
from deedworth.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

_PUBLISHED = "_published"


@dataclass(frozen=True)
class Output:
    """A job's output directory. ``output / "name"`` is one of the job's results, stored as numbered versions."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Output":
        """Return an output at ``path``, defaulting to a new scratch directory on shared storage."""
        if not path:
            path = new_scratch_path(spark, "output")
            logger.warning(
                "No output folder was given, so a rerun will start afresh; this run writes to %s",
                path,
            )
        return cls(spark, path)

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.path}/{name}")

    def versions(self) -> dict[int, str]:
        """Map each published version number to its directory, in ascending order."""
        version_names = sorted(list_dir(self.spark, f"{self.path}/{_PUBLISHED}"))
        return {
            int(name[1 : name.index("-")]): f"{self.path}/{name}"
            for name in version_names
        }

    def current(self) -> str:
        """Return the directory of the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return versions[max(versions)]

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a unique version directory and publish it if the block succeeds.

        Only one attempt per ``version`` is visible to readers, which makes micro-batch retries idempotent.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        name = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        write_bytes(self.spark, f"{self.path}/{_PUBLISHED}/{name}", b"")

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish ``df`` as a Parquet table and return the written table."""
        with self.new_version(version) as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.parquet(self.current())

    def report(self, **metrics) -> None:
        """Log a job's metrics and publish them as ``report``."""
        logger.info("%s: %s", self.path, json.dumps(metrics, ensure_ascii=False))
        with (self / "report").new_version() as version_dir:
            write_json(self.spark, f"{version_dir}/report.json", metrics)

    def read_report(self) -> dict:
        """Read the metrics reported by the latest run."""
        return read_json(self.spark, f"{(self / 'report').current()}/report.json")
