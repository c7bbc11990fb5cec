"""Shared infrastructure for streaming jobs: file sources, checkpointing and an exactly-once sink.

A job processes all available files and then stops, so it can be scheduled like a batch job. When rerun
with the same output directory, it resumes from its checkpoint and reads only new files. No watermarks are
used: rows can arrive weeks late and must still count, and state is bounded by the account-weeks in the window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod

from staycast.functions.calendar import LAST_DAY
from staycast.functions.numeric import clamp
from staycast.session import new_scratch_dir, session_settings
from staycast.sources import files
from staycast.sources.keyed_table import KeyedTable
from staycast.sources.outputs import Output
from staycast.sources.schemas import TABLE_SCHEMAS, Columns, to_ddl
from staycast.sources.tables import input_fingerprint, read_table

# Target minimum number of micro-batches for the initial backlog, and the file limit per micro-batch.
NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
INPUT_BYTES_PER_STATE_PARTITION = 128 * 2**20
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that tracks its source directories and stores its checkpoint and sink table in ``folder``."""

    spark: SparkSession
    folder: str
    watched: list[files.PathSignature] = field(default_factory=list)

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None, name: str) -> StreamJob:
        """Create the job ``name`` under ``output_dir``, defaulting to a new scratch directory."""
        return cls(spark, f"{output_dir or new_scratch_dir(spark)}/{name}")

    def read(self, input_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema.

        A directory is streamed in place. A single file is first split into partitions, by arrival day
        if that column exists, so that the backlog is not processed as one oversized micro-batch.
        """
        df = read_table(self.spark, input_dir, table_name)
        path = f"{input_dir}/{table_name}.parquet"
        if files.is_folder(self.spark, path):
            return self.watch(path, TABLE_SCHEMAS[table_name])

        staging_output = Output(self.spark, f"{self.folder}/deliveries/{table_name}")
        fingerprint = input_fingerprint(self.spark, input_dir, [table_name])
        if staging_output.versions() and not staging_output.is_current(fingerprint):
            raise ValueError(
                f"{table_name} changed since the stream in {self.folder} began; use a new output folder."
            )
        version = staging_output.ensure(
            fingerprint,
            lambda version_dir: _write_deliveries(df, f"{version_dir}/rows"),
        )
        return self.watch(f"{version.path}/rows", TABLE_SCHEMAS[table_name])

    def watch(self, path: str, columns: Columns) -> DataFrame:
        """Read a directory of Parquet files as a stream, without skipping files based on age."""
        backlog = files.get_path_signature(self.spark, path)
        self.watched.append(backlog)
        files_per_batch = min(
            max(1, backlog.n_files // NUM_BATCHES), MAX_FILES_PER_BATCH
        )
        reader = self.spark.readStream.schema(to_ddl(columns)).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.option("maxFileAge", "36500d").parquet(path).select(*columns)

    def run(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Process all available data. ``write_batch`` receives a batch name that is stable across replays."""
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch{batch_id}")
            )
        )
        with session_settings(self.spark, self._state_settings()):
            query = writer.start()
        query.awaitTermination()

    def table(self, keys: Sequence[str]) -> KeyedTable:
        """Return the job's sink table."""
        return KeyedTable(Output(self.spark, f"{self.folder}/table"), keys)

    def upsert(
        self,
        stream_df: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, upsert it into the sink table, and return the table's contents."""
        table = self.table(keys)

        def write_batch(batch_df: DataFrame, batch_name: str) -> None:
            if table.has_applied(batch_name):
                # The batch is committed to the table but not to the checkpoint. Evaluate it to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(transform(batch_df), batch_name)

        self.run(stream_df, write_batch)
        result_df = table.read()
        return (
            transform(self.spark.createDataFrame([], stream_df.schema))
            if result_df is None
            else result_df
        )

    def _state_settings(self) -> dict[str, str]:
        """Return defaults for unset session configs. State grows with the account count, so it is stored off-heap."""
        partitions_by_size = (
            sum(source.n_bytes for source in self.watched)
            // INPUT_BYTES_PER_STATE_PARTITION
        )
        defaults = {
            "spark.sql.shuffle.partitions": str(
                max(self.spark.sparkContext.defaultParallelism, partitions_by_size)
            ),
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }


def _write_deliveries(df: DataFrame, path: str) -> None:
    if "arrival_day" in df.columns:
        delivery = clamp(
            ceil(col("arrival_day") / LAST_DAY * NUM_BATCHES), 1, NUM_BATCHES
        )
    else:
        delivery = pmod(F.hash("*"), NUM_BATCHES) + 1
    df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(path)
