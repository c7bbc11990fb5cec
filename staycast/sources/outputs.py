"""Versioned outputs that are replaced atomically, without deleting earlier results.

An output is a folder of numbered versions such as ``v000002-run``. A job writes a new version and then
commits it with a marker file; readers use the latest committed version. A rerun therefore replaces the
previous result atomically, and an interrupted run leaves it readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.session import new_scratch_dir, session_settings, get_shared_dir
from staycast.sources import files

COMPLETE_MARKER = "_COMPLETE"
VERSION_PATTERN = "v[0-9][0-9][0-9][0-9][0-9][0-9]*-*"
# Consecutive wide rows are highly repetitive, which dictionary encoding would hide from the compression codec.
# Row groups are small because a task buffers one per output partition at the same time.
WIDE_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}
_MAX_OPEN_FILES = 16
_UNSORTED_WRITES_LOCK = threading.RLock()


@dataclass(frozen=True, order=True)
class Version:
    """One version of an output. Its ``tag`` identifies the source, such as a batch ID or an input fingerprint."""

    number: int
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse the version number and tag from a folder name."""
        number, _, tag = posixpath.basename(path).partition("-")
        return cls(int(number[1:]), tag, path)


@dataclass(frozen=True)
class Output:
    """A named job output and all its versions."""

    spark: SparkSession
    path: str

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None, name: str) -> Output:
        """Return the output ``name`` under ``output_dir``, defaulting to a new scratch folder."""
        return cls(spark, f"{output_dir or new_scratch_dir(spark)}/{name}")

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = files.glob(
            self.spark, f"{self.path}/{VERSION_PATTERN}/{COMPLETE_MARKER}"
        )
        return sorted(Version.at(posixpath.dirname(marker)) for marker in markers)

    def current(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No complete output in {self.path}")
        return versions[-1]

    def is_current(self, tag: str) -> bool:
        """Return whether the latest committed version has ``tag``."""
        return any(version.tag == tag for version in self.versions()[-1:])

    @contextmanager
    def publish(self, tag: str = "run") -> Iterator[str]:
        """Yield a new folder to write to, and commit it as the current version if the block succeeds."""
        existing_numbers = [
            Version.at(path).number
            for path in files.glob(self.spark, f"{self.path}/{VERSION_PATTERN}")
        ]
        folder = f"{self.path}/v{max(existing_numbers, default=0) + 1:06d}-{tag}"
        files.make_folder(self.spark, folder)
        yield folder
        files.write_json(
            self.spark,
            f"{folder}/{COMPLETE_MARKER}",
            {"application": self.spark.sparkContext.applicationId},
        )

    def ensure(self, tag: str, write_fn: Callable[[str], None]) -> Version:
        """Run a restartable stage: call ``write_fn`` on a new folder unless the current version has ``tag``."""
        if not self.is_current(tag):
            with self.publish(tag) as folder:
                write_fn(folder)
        return self.current()

    def replace(self, rows: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Publish a single Parquet table as the current version and read it back."""
        with self.publish() as folder:
            return write_table(rows, f"{folder}/rows", partition_cols)

    def append_once(self, tag: str, write_fn: Callable[[str], None]) -> Version:
        """Idempotently add to an append-only output: call ``write_fn`` on a new folder unless any version has ``tag``."""
        matching_versions = [
            version for version in self.versions() if version.tag == tag
        ]
        return matching_versions[0] if matching_versions else self.ensure(tag, write_fn)

    def read_all(self, table_name: str, schema: str | StructType) -> DataFrame:
        """Read a Parquet table across all committed versions of an append-only output."""
        committed_paths = {
            f"{version.path}/{table_name}" for version in self.versions()
        }
        paths = [
            path
            for path in files.glob(
                self.spark, f"{self.path}/{VERSION_PATTERN}/{table_name}"
            )
            if path in committed_paths
        ]
        return self.spark.read.schema(schema).parquet(*paths)


def write_table(
    rows: DataFrame, path: str, partition_cols: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.options(**options).partitionBy(*partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks avoid sorting by partition column and spilling."""
    with _UNSORTED_WRITES_LOCK, session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    ):
        yield


def write_temporary_table(
    rows: DataFrame, partition_cols: Sequence[str] = (), **options: str
) -> DataFrame:
    """Materialize ``rows`` as a table in the shared folder, kept until the application exits.

    Like a checkpoint, it survives executor loss. Unlike a checkpoint, it supports column and partition
    pruning and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    return write_table(
        rows,
        f"{files.make_temporary_folder(spark, get_shared_dir(spark))}/rows",
        partition_cols,
        **options,
    )


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Only for jobs that run their steps sequentially."""
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


@contextmanager
def streamed_groups(spark: SparkSession) -> Iterator[None]:
    """Temporarily use sort-based aggregation for input already sorted by its grouping key, avoiding another sort."""
    with session_settings(
        spark, {"spark.sql.execution.replaceHashWithSortAgg": "true"}
    ):
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Call ``write_temporary_table`` with immediate shuffle cleanup. Only for jobs that run their steps sequentially."""
    with released_shuffles(rows.sparkSession):
        return write_temporary_table(rows)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the current version's folder if ``path`` is a versioned output, otherwise ``path`` itself."""
    versions = Output(spark, path).versions()
    return versions[-1].path if versions else path
