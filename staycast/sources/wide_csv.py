"""Read and write a feature matrix as standard CSV with one column per feature, partitioned by split.

With 1,500 columns, every Spark task compiles several projections of that width, which takes longer
than the write itself. The values are plain numbers that need no quoting, so each row is formatted and
parsed as a single line of text instead.
"""

from __future__ import annotations

import csv
import io
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, split, substring_index

from staycast.operators.labels import ROW_KEY
from staycast.operators.matrix import FeatureMatrix, to_list_array, iter_chunks
from staycast.session import session_settings, ship_package
from staycast.sources import files
from staycast.sources.csv_files import write_csv
from staycast.sources.outputs import unsorted_writes
from staycast.sources.schemas import SchemaError
from staycast.sources.tables import create_small_df

# These options make the CSV writer emit a single string column and its header verbatim,
# provided the text contains none of the reserved characters.
RAW_LINE_OPTIONS = {"sep": "\x01", "quote": ""}
RESERVED_CHARS = "\x00\x01\r\n"
INITIAL_READ_BYTES = 2**17
# Maximum cells per compressed file. Gzip is not splittable, so each file is read by a single task.
COMPRESSED_FILE_CELLS = 1 << 25


def case_sensitive_names(*dfs: DataFrame) -> AbstractContextManager:
    """Temporarily enable case sensitivity if needed to write ``dfs`` whose column names differ only in case."""
    if all(len({name.lower() for name in df.columns}) == len(df.columns) for df in dfs):
        return nullcontext()
    return session_settings(dfs[0].sparkSession, {"spark.sql.caseSensitive": "true"})


def write_wide_csv(matrix: FeatureMatrix, path: str, compressed: bool = False) -> None:
    """Write ``acc_id``, ``week`` and all features, with a header in every file. Uses gzip if ``compressed`` is set."""
    spark = matrix.rows.sparkSession
    n_columns = len(ROW_KEY) + len(matrix.names)
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow([*ROW_KEY, *matrix.names])
    options = (
        {"compression": "gzip", "maxRecordsPerFile": COMPRESSED_FILE_CELLS // n_columns}
        if compressed
        else {}
    )

    def serialize_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *keys, features in iter_chunks(batch.columns, n_columns):
                cells = pa.ListArray.from_arrays(
                    _zero_based_offsets(features),
                    features.flatten().cast(pa.string()).fill_null(""),
                )
                yield pa.record_batch(
                    [*keys, pc.binary_join(cells, ",")], ["split", "keys", "cells"]
                )

    with unsorted_writes(spark):
        if not matrix.names or any(
            char in header.getvalue() for char in RESERVED_CHARS
        ):
            wide_df = matrix.to_wide()
            with case_sensitive_names(wide_df):
                write_csv(wide_df, path, ["split"], **options)
        else:
            ship_package(spark)
            keyed_df = matrix.rows.select(
                "split", concat_ws(",", *ROW_KEY).alias("keys"), "features"
            )
            serialized_df = keyed_df.mapInArrow(
                serialize_features, "split string, keys string, cells string"
            )
            line = concat_ws(",", "keys", "cells").alias(header.getvalue())
            write_csv(
                serialized_df.select("split", line),
                path,
                ["split"],
                **RAW_LINE_OPTIONS,
                **options,
            )


def read_wide_csv(
    spark: SparkSession, path: str, names_if_empty: tuple[str, ...] = ()
) -> FeatureMatrix:
    """Read wide CSV files, taking feature names from the header. A mismatched header or cell count is an error."""
    first_file = files.find_first_file(spark, path, (".csv", ".csv.gz"))
    if first_file is None:
        empty_df = create_small_df(
            spark, [], "split string, acc_id bigint, week int, features array<double>"
        )
        return FeatureMatrix(empty_df, names_if_empty)
    columns, header_lines = _read_header(spark, first_file)
    if columns[: len(ROW_KEY)] != ROW_KEY:
        raise SchemaError(f"{first_file}: the first columns must be {ROW_KEY}")
    feature_names = tuple(columns[len(ROW_KEY) :])

    def parse_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for (lines,) in iter_chunks([batch], len(columns)):
                cells = pc.split_pattern(lines, ",")
                if (pc.list_value_length(cells).to_numpy() != len(columns)).any():
                    raise SchemaError(
                        f"A line in {path} does not have the header's {len(columns)} cells"
                    )
                values = (
                    pc.ascii_trim_whitespace(cells.flatten())
                    .cast(pa.float64())
                    .to_numpy()
                )
                yield to_list_array(values.reshape(-1, len(columns))[:, len(ROW_KEY) :])

    ship_package(spark)
    lines_df = (
        spark.read.schema("value string, split string")
        .text(path)
        .where(~col("value").isin(header_lines))
    )
    keys = split(substring_index("value", ",", len(ROW_KEY)), ",")
    features_df = lines_df.select(
        "split",
        keys[0].cast("bigint").alias("acc_id"),
        keys[1].cast("int").alias("week"),
        arrow_udf(parse_features, "array<double>")("value").alias("features"),
    )
    return FeatureMatrix(features_df, feature_names)


def _read_header(
    spark: SparkSession, path: str, size: int = INITIAL_READ_BYTES
) -> tuple[list[str], list[str]]:
    """Return a file's column names and raw header lines. The header spans several lines if a name contains a newline."""
    first_bytes = files.read_first_bytes(spark, path, size)
    content = (
        zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(first_bytes)
        if path.endswith(".gz")
        else first_bytes
    )
    lines = io.StringIO(content.decode(errors="replace"), newline="").readlines()
    reader = csv.reader(lines)
    columns = next(reader, [])
    if reader.line_num == len(lines) and len(first_bytes) == size:
        return _read_header(spark, path, 4 * size)
    return columns, [line.rstrip("\r\n") for line in lines[: reader.line_num]]


def _zero_based_offsets(list_array: pa.ListArray) -> pa.Array:
    return pc.subtract(list_array.offsets, list_array.offsets[0])
