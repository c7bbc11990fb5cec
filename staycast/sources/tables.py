"""Read tables from a job's input folder.

Each table is stored as ``{table}.parquet``. Logs, labels and forecasts may instead be CSV files with a header,
named as in ``CSV_NAMES``. The output of the ingest job is also a valid input folder.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from staycast.functions.columns import union_by_name
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.csv_files import read_csv_by_header, read_lines
from staycast.sources.outputs import resolve_path
from staycast.sources.schemas import (
    LOG_NAMES,
    SPLITS,
    TABLE_SCHEMAS,
    Columns,
    enforce_schema,
    to_ddl,
)

CSV_NAMES = {
    **{f"{log}_log": [f"{split}_{log}.csv" for split in SPLITS] for log in LOG_NAMES},
    "account_labels": ["train_label.csv"],
    "submitted_forecasts": ["submitted_forecasts.csv"],
}


def find_table_paths(spark: SparkSession, input_dir: str, table_name: str) -> list[str]:
    """Return a table's paths: either one Parquet file or folder, or its CSV files."""
    if files.exists(spark, f"{input_dir}/{table_name}.parquet"):
        return [f"{input_dir}/{table_name}.parquet"]
    folder = resolve_path(spark, input_dir)
    for file_names in ([f"{table_name}.parquet"], CSV_NAMES.get(table_name, [])):
        paths = [
            f"{folder}/{name}"
            for name in file_names
            if files.exists(spark, f"{folder}/{name}")
        ]
        if paths:
            return paths
    raise FileNotFoundError(f"{input_dir} holds no table {table_name}")


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table from the input folder and enforce its schema."""
    dfs = [
        read_file(spark, path, TABLE_SCHEMAS[table_name])
        for path in find_table_paths(spark, input_dir, table_name)
    ]
    return union_by_name(
        enforce_schema(df, TABLE_SCHEMAS[table_name], table_name) for df in dfs
    )


def read_log(spark: SparkSession, input_dir: str, log: str) -> DataFrame:
    """Read one log across all splits."""
    return read_table(spark, input_dir, f"{log}_log")


def read_logs(
    spark: SparkSession, input_dir: str, log_names: Sequence[str] = LOG_NAMES
) -> dict[str, DataFrame]:
    """Read logs concurrently and return them keyed by name. Defaults to all five logs."""
    return dict(
        zip(
            log_names,
            run_concurrently(
                spark, lambda log: read_log(spark, input_dir, log), log_names
            ),
        )
    )


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the training labels: each account's survival time and spend after the observation window."""
    return read_table(spark, input_dir, "account_labels")


def read_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw CSV lines from the ``log_lines`` table if it exists, otherwise from the files in the input folder."""
    if files.exists(spark, f"{input_dir}/log_lines.parquet"):
        return read_table(spark, input_dir, "log_lines")
    return read_lines(spark, input_dir)


def input_fingerprint(
    spark: SparkSession, input_dir: str, table_names: Iterable[str]
) -> str:
    """Hash the current file metadata of the input tables, so that a rerun can skip completed work."""
    paths = [
        path
        for table_name in table_names
        for path in find_table_paths(spark, input_dir, table_name)
    ]
    return files.fingerprint([files.get_path_signature(spark, path) for path in paths])


def read_file(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a file or folder as Parquet, or as CSV with a header using the types in ``schema``."""
    if path.rstrip("/").endswith(".parquet") or files.find_first_file(
        spark, path, ".parquet"
    ):
        return _read_parquet(spark, path, schema)
    df = read_csv_by_header(spark, path, schema)
    if "split" in schema:
        return df.withColumn("split", lit(posixpath.basename(path).partition("_")[0]))
    return df


def create_small_df(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per feature. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrays = {
        name: [record[index] for record in records]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(arrays), struct_type)


def _read_parquet(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read Parquet, falling back to ``schema`` for an empty partitioned table, which has no files to infer it from."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(to_ddl(schema)).parquet(path)
