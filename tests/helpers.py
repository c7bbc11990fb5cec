"""Test helpers for building input data, comparing results, inspecting outputs and injecting job failures."""

import csv
import gzip
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from staycast.sources import files
from staycast.sources.outputs import COMPLETE_MARKER
from staycast.sources.schemas import ARRIVAL_COLUMNS, TABLE_SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. Omitted columns are null, but log rows default to 'train' and same-day arrival."""
    columns = TABLE_SCHEMAS[table_name]
    if table_name.endswith("_log"):
        columns, rows = {**columns, **ARRIVAL_COLUMNS}, [
            {"split": "train", "arrival_day": row["day"], **row} for row in rows
        ]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def write_tables(input_dir, **tables):
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{input_dir}/{table_name}.parquet",
        )
    return str(input_dir)


def run_sql(sql, input_dir):
    """Run a DuckDB query against the tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{table_name}.parquet"
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables match, ignoring row order: names and types exactly, doubles within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.type.num_fields:
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        if name in exact_cols:
            assert left.equals(right), name
        else:
            assert left.is_null().equals(right.is_null()), name
            values = left.drop_null().to_numpy(), right.drop_null().to_numpy()
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, equal_nan=False, err_msg=name
            )


def assert_matches_sql(df, sql, input_dir, tolerance=1e-9):
    assert_same_rows(df.toArrow(), run_sql(sql, input_dir), tolerance)


def collect_by_key(df, *keys):
    """Collect a small DataFrame into a dict of rows by key, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def list_complete_versions(root_dir):
    """Return the relative paths of all complete output versions under ``root_dir``."""
    return {
        str(marker.parent.relative_to(root_dir))
        for marker in Path(root_dir).rglob(COMPLETE_MARKER)
    }


def current_version_dir(output_dir):
    """Return the directory of an output's latest complete version."""
    return max(Path(output_dir).glob(f"*/{COMPLETE_MARKER}")).parent


def read_csv_rows(root_dir):
    """Parse all CSV files under ``root_dir`` with Python's csv module and return their shared header and rows."""
    headers, rows = set(), []
    for path in sorted(
        [*Path(root_dir).rglob("*.csv"), *Path(root_dir).rglob("*.csv.gz")]
    ):
        with (gzip.open if path.suffix == ".gz" else open)(
            path, "rt", newline="", encoding="utf-8"
        ) as file:
            header, *body = csv.reader(file)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), rows


def spearman(pdf, left_col, right_col):
    return pdf[left_col].rank().corr(pdf[right_col].rank())


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(monkeypatch, part_of_path, after=False):
    """Fail the job just before (or ``after``) it writes a completion marker whose path contains ``part_of_path``."""
    original_write_json = files.write_json

    def write_json_or_fail(spark, path, content):
        should_fail = path.endswith(COMPLETE_MARKER) and part_of_path in path
        if after or not should_fail:
            original_write_json(spark, path, content)
        if should_fail:
            raise Stopped(f"Stopped at {path}")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped at"):
        patch.setattr(files, "write_json", write_json_or_fail)
        yield
