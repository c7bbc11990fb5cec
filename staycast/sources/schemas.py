"""Schema definitions and validation for all input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staycast.functions.columns import quoted

Columns = Mapping[str, str]

TRAIN = "train"
TEST_SPLITS = ("test1", "test2")
SPLITS = (TRAIN, *TEST_SPLITS)

# The fields of each log, in CSV column order.
LOG_FIELDS: Mapping[str, Columns] = {
    "activity": {
        "acc_id": "bigint",
        "day": "int",
        "char_id": "bigint",
        "server": "string",
        "playtime": "double",
        "party_exp": "double",
        "kills": "int",
        "game_money_change": "double",
        "fishing": "double",
    },
    "payment": {"acc_id": "bigint", "day": "int", "amount_spent": "double"},
    "trade": {
        "source_acc_id": "bigint",
        "target_acc_id": "bigint",
        "day": "int",
        "time": "string",
        "type": "string",
        "server": "string",
        "source_char_id": "bigint",
        "target_char_id": "bigint",
        "item_type": "string",
        "item_amount": "double",
        "item_price": "double",
    },
    "combat": {
        "acc_id": "bigint",
        "day": "int",
        "char_id": "bigint",
        "server": "string",
        "class": "string",
        "level": "string",
        "duels": "int",
        "damage": "double",
    },
    "pledge": {
        "acc_id": "bigint",
        "day": "int",
        "char_id": "bigint",
        "server": "string",
        "pledge_id": "bigint",
        "members_online": "int",
        "guild_points": "double",
        "combat_play_time": "double",
        "non_combat_play_time": "double",
    },
}
LOG_NAMES = tuple(LOG_FIELDS)
FORECAST_COLUMNS: Columns = {
    "acc_id": "bigint",
    "survival_time": "double",
    "amount_spent": "double",
}

# Required columns for each stored table. Logs may have extra columns, such as ``arrival_day``.
TABLE_SCHEMAS: Mapping[str, Columns] = {
    **{
        f"{log}_log": {**fields, "split": "string"}
        for log, fields in LOG_FIELDS.items()
    },
    "log_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "account_labels": {
        "acc_id": "bigint",
        "survival_time": "int",
        "amount_spent": "double",
    },
    "submitted_forecasts": {**FORECAST_COLUMNS, "submission": "string"},
    "legacy_class_scores": {
        "acc_id": "bigint",
        "fold": "int",
        "class_probs": "array<double>",
    },
    "legacy_spend_scores": {"acc_id": "bigint", "fold": "int", "total_spend": "double"},
}
ARRIVAL_COLUMNS: Columns = {"arrival_day": "int"}

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Stored types accepted for each declared type, so that downcast copies stay readable.
COMPATIBLE_TYPES = {
    "int": INTEGER_TYPES,
    "bigint": INTEGER_TYPES,
    "double": (*INTEGER_TYPES, "float", "double"),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(schema: Columns) -> str:
    """Convert a mapping of column names to types into a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def enforce_schema(df: DataFrame, schema: Columns, table_name: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and cast columns to their declared types. Extra columns pass through."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in schema.items()
        if actual_types.get(name) not in COMPATIBLE_TYPES.get(sql_type, (sql_type,))
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    casts = {
        name: df[name].cast(sql_type)
        for name, sql_type in schema.items()
        if actual_types[name] != sql_type
    }
    return df.withColumns(casts) if casts else df
