"""Merge-on-read upserts on plain Parquet: each upsert writes a version containing only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from staycast.sources.outputs import Output, Version

SNAPSHOT_SUFFIX = ".full"


@dataclass(frozen=True)
class KeyedTable:
    """A table whose current state is the latest row for each key.

    After ``compact_after`` versions, the next upsert compacts the table into a full snapshot, so a
    read never has to merge more versions than that.
    """

    output: Output
    keys: Sequence[str]
    compact_after: int = 16

    def read(self, among: DataFrame | None = None) -> DataFrame | None:
        """Return the latest row for each key, or None if nothing has been written yet.

        ``among`` holds a subset of the key columns. If given, it filters rows by semi join before versions are merged.
        """
        versions = _versions_since_snapshot(self.output.versions())
        if not versions:
            return None
        df = self._scan(versions)
        if among is not None:
            df = df.join(among, among.columns, "left_semi").select(df.columns)
        return (df if len(versions) == 1 else self._newest(df)).drop("table_version")

    def has_applied(self, change_id: str) -> bool:
        """Return whether ``change_id`` has already been applied to the table."""
        return any(
            version.tag.removesuffix(SNAPSHOT_SUFFIX) == change_id
            for version in self.output.versions()
        )

    def upsert(self, df: DataFrame, change_id: str) -> None:
        """Atomically upsert ``df``. Does nothing if ``change_id`` has already been applied."""
        if self.has_applied(change_id):
            return
        active_versions = _versions_since_snapshot(self.output.versions())
        df = df.withColumn(
            "table_version",
            lit(active_versions[-1].number + 1 if active_versions else 1),
        )
        if len(active_versions) >= self.compact_after:
            df = self._newest(self._scan(active_versions).unionByName(df))
            change_id = change_id + SNAPSHOT_SUFFIX
        with self.output.publish(change_id) as folder:
            df.write.parquet(f"{folder}/rows")

    def reset(self, df: DataFrame, change_id: str) -> None:
        """Atomically overwrite the table with ``df``. Does nothing if ``change_id`` has already been applied."""
        if not self.has_applied(change_id):
            with self.output.publish(change_id + SNAPSHOT_SUFFIX) as folder:
                df.withColumn("table_version", lit(0)).write.parquet(f"{folder}/rows")

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.output.spark.read.parquet(
            *[f"{version.path}/rows" for version in versions]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("table_version"))
        )
        return df.withColumn("age", version_rank).where("age = 1").drop("age")


def _versions_since_snapshot(versions: Sequence[Version]) -> Sequence[Version]:
    snapshot_indices = [
        index
        for index, version in enumerate(versions)
        if version.tag.endswith(SNAPSHOT_SUFFIX)
    ]
    return versions[max(snapshot_indices, default=0) :]
