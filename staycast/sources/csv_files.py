"""Read and write CSV files in a single dialect: RFC 4180, UTF-8, header row, no whitespace trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from staycast.functions.columns import quoted
from staycast.session import run_concurrently
from staycast.sources.schemas import TEST_SPLITS, Columns, to_ddl

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null markers that other tools write in numeric columns, matched case-insensitively.
NUMERIC_NULL_VALUES = ("", "nan", "na", "n/a", "null", "none")


def write_csv(
    rows: DataFrame, path: str, partition_cols: Sequence[str] = (), **options: object
) -> None:
    """Write CSV files to a new directory, one per task, each with a header."""
    rows.write.options(**CSV_OPTIONS, **options).partitionBy(*partition_cols).csv(path)


def write_splits(
    rows: DataFrame, output_dir: str, name: str, splits: Sequence[str] = TEST_SPLITS
) -> None:
    """Write each split's rows to ``{split}_{name}``. An empty split produces a header-only file."""

    def write_split(split: str) -> None:
        write_csv(
            rows.where(col("split") == split).drop("split"),
            f"{output_dir}/{split}_{name}",
        )

    run_concurrently(rows.sparkSession, write_split, splits)


def read_csv(
    spark: SparkSession, path: str, schema: Columns, **options: object
) -> DataFrame:
    """Read CSV files whose fields match ``schema`` exactly. A malformed line fails the job."""
    return (
        spark.read.options(**CSV_OPTIONS, mode="FAILFAST", **options)
        .schema(to_ddl(schema))
        .csv(path)
    )


def read_csv_by_header(
    spark: SparkSession, path: str, known_types: Columns
) -> DataFrame:
    """Read external CSV files, taking column names from the header. A malformed line fails the job.

    Columns not in ``known_types`` are inferred as double if they contain only numbers, and as string otherwise.
    """
    raw_df = spark.read.options(**CSV_OPTIONS, mode="FAILFAST").csv(path)
    types = {name: known_types.get(name) for name in raw_df.columns}
    if untyped_cols := [name for name, sql_type in types.items() if sql_type is None]:
        has_text = raw_df.agg(
            *[bool_or(_is_malformed(name, "double")) for name in untyped_cols]
        ).first()
        types |= {
            name: "string" if is_text else "double"
            for name, is_text in zip(untyped_cols, has_text)
        }

    def cast_column(name: str) -> Column:
        if types[name] == "string":
            return col(quoted(name))
        cast_error = raise_error(
            concat(
                lit(f"{path}: {name} must be {types[name]} but holds "), quoted(name)
            )
        )
        return (
            when(_is_malformed(name, types[name]), cast_error)
            .otherwise(_parse_number(name, types[name]))
            .alias(name)
        )

    return raw_df.select(*map(cast_column, types))


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every line of every file in a directory, using the ``log_lines`` table schema.

    ``line_id`` is the 1-based line number within a file, regardless of how the file is split across tasks. Tasks
    read each block in order, so a first pass only needs to count lines, and no text is shuffled or sorted.
    """
    # Spark returns a URI-encoded file name, so escape "+" to keep url_decode from turning it into a space.
    encoded_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    lines_df = spark.read.text(input_dir).select(
        url_decode(encoded_name).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_line = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets_df = blocks_df.select(
        "file_name", "block", "last_place", last_line.alias("last_line")
    )
    line_id = col("last_line") - (col("last_place") - col("place"))
    # Small enough to broadcast: one row per block, and a block can span a task's entire input.
    joined_df = lines_df.join(broadcast(block_offsets_df), ["file_name", "block"])
    return joined_df.select(line_id.alias("line_id"), "file_name", "line_text")


def _parse_number(name: str, sql_type: str) -> Column:
    """Parse a string column as numeric. DataFrame libraries write integers as '12.0' in columns with nulls."""
    text = col(quoted(name))
    return (
        text if sql_type == "double" else regexp_replace(text, r"\.0*\z", "")
    ).try_cast(sql_type)


def _is_malformed(name: str, sql_type: str) -> Column:
    return _parse_number(name, sql_type).isNull() & ~lower(quoted(name)).isin(
        *NUMERIC_NULL_VALUES
    )
