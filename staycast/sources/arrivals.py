"""Incrementally track log rows by arrival day, without rescanning processed files.

Each file is hashed when first seen, then identified by its path, size and modification time. A run after a
small batch arrives therefore lists all log files but reads only the new ones. The driver holds one identifier
per file, as it does for any scan.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    unix_millis,
    xxhash64,
)

from staycast.functions.columns import union_by_name
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.outputs import Output
from staycast.sources.schemas import (
    ARRIVAL_COLUMNS,
    LOG_NAMES,
    TABLE_SCHEMAS,
    enforce_schema,
)
from staycast.sources.tables import find_table_paths, read_file, create_small_df

_FILE_STATE_COLUMN = "source_file_state"
_LEDGER_SCHEMA = f"{_FILE_STATE_COLUMN} string, arrival_day int, n_rows bigint, hash_sum decimal(38,0)"


@dataclass(frozen=True)
class Arrivals:
    """The five ``logs``, a content fingerprint per arrival day, and the arrival days in each file."""

    logs: Mapping[str, DataFrame]
    digests: Mapping[int, str]
    days_of_file: Mapping[str, list[int]]

    @classmethod
    def of_folder(cls, spark: SparkSession, input_dir: str, ledger: Output) -> Arrivals:
        """Index the logs in an input directory and record any new files in ``ledger``."""
        logs, listings = zip(
            *run_concurrently(
                spark,
                lambda log_name: _read_log_with_file_states(spark, input_dir, log_name),
                LOG_NAMES,
            )
        )
        logs, current_files = dict(zip(LOG_NAMES, logs)), {
            state for (state,) in union_by_name(listings).collect()
        }
        if new_files := current_files - _known_files(ledger, current_files):
            checksums_df = _sums(
                {
                    log_name: df.where(_file_state_in(new_files))
                    for log_name, df in logs.items()
                },
                _FILE_STATE_COLUMN,
                "arrival_day",
            )
            # Add a marker row with a null arrival_day per file so that empty files are recorded too.
            entries_df = union_by_name(
                [checksums_df, _file_states_to_df(spark, new_files)]
            )
            ledger.append_once(
                files.fingerprint(sorted(new_files)),
                lambda version_dir: entries_df.write.parquet(f"{version_dir}/rows"),
            )
        ledger_df = ledger.read_all("rows", _LEDGER_SCHEMA).where(
            _file_state_in(current_files) & isnotnull("arrival_day")
        )
        per_day_df = ledger_df.groupBy("arrival_day").agg(
            F.sum("n_rows"), F.sum("hash_sum")
        )
        per_file_df = ledger_df.groupBy(_FILE_STATE_COLUMN).agg(
            collect_list("arrival_day")
        )
        daily_checksums, days_by_file = run_concurrently(
            spark, lambda df: df.collect(), [per_day_df, per_file_df]
        )
        return cls(
            logs,
            {day: files.fingerprint(*checksum) for day, *checksum in daily_checksums},
            dict(days_by_file),
        )

    def rows_of(self, days: Collection[int]) -> dict[str, DataFrame]:
        """Filter each log to the given arrival days, pruning files that contain none of them."""
        matching_files = [
            state
            for state, file_days in self.days_of_file.items()
            if not set(file_days).isdisjoint(days)
        ]
        condition = _file_state_in(matching_files) & col("arrival_day").isin(*days)
        return {
            log_name: df.where(condition).drop(_FILE_STATE_COLUMN)
            for log_name, df in self.logs.items()
        }


def arrival_digests(logs: Mapping[str, DataFrame]) -> dict[int, str]:
    """Return a content fingerprint per arrival day, independent of row order and file layout."""
    return {
        day: files.fingerprint(*checksum)
        for day, *checksum in _sums(logs, "arrival_day").collect()
    }


def row_hash(log_name: str) -> Column:
    """Return a row hash over the log name and the columns declared in its schema."""
    return xxhash64(lit(log_name), *TABLE_SCHEMAS[f"{log_name}_log"])


def digest(hash_col: Column) -> list[Column]:
    """Return row count and hash sum aggregates, which form a checksum that is additive across partitions."""
    return [
        count("*").alias("n_rows"),
        F.sum(hash_col.cast("decimal(28,0)")).alias("hash_sum"),
    ]


def _read_log_with_file_states(
    spark: SparkSession, input_dir: str, log_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return a log with a file state column, plus a listing of file states. Filtering on the column prunes files."""
    table = f"{log_name}_log"
    paths = find_table_paths(spark, input_dir, f"{log_name}_log")
    mtime_ms = unix_millis("_metadata.file_modification_time")
    file_state = concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", mtime_ms
    ).alias(_FILE_STATE_COLUMN)
    schema = {**TABLE_SCHEMAS[table], **ARRIVAL_COLUMNS}
    log_df = union_by_name(
        enforce_schema(
            read_file(spark, path, schema).select("*", file_state), schema, table
        )
        for path in paths
    )
    return log_df, spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    ).load(paths).select(file_state)


def _known_files(ledger: Output, current_files: Collection[str]) -> set[str]:
    if not ledger.versions():
        return set()
    markers_df = ledger.read_all("rows", _LEDGER_SCHEMA).where(
        _file_state_in(current_files) & isnull("arrival_day")
    )
    return {state for (state,) in markers_df.select(_FILE_STATE_COLUMN).collect()}


def _sums(logs: Mapping[str, DataFrame], *group_cols: str) -> DataFrame:
    hashes_df = union_by_name(
        df.select(*group_cols, row_hash(log_name).alias("hash"))
        for log_name, df in logs.items()
    )
    return hashes_df.groupBy(*group_cols).agg(*digest(col("hash")))


def _file_state_in(file_states: Collection[str]) -> Column:
    return col(_FILE_STATE_COLUMN).isin(sorted(file_states))


def _file_states_to_df(spark: SparkSession, file_states: Collection[str]) -> DataFrame:
    return create_small_df(
        spark, [(state,) for state in file_states], f"{_FILE_STATE_COLUMN} string"
    )
