"""Aggregate logs into account-week features.

Numeric columns are treated as measures and string columns as categorical unless the rollup overrides this,
so new log columns become features without a code change. All aggregates support map-side partial
aggregation: even a hot account with a third of a log's rows sends only one row per task to its reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    posexplode,
    sign,
    substring,
    when,
)
from pyspark.sql.types import NumericType

from staycast.functions.calendar import day_bit, week_of
from staycast.functions.columns import named, quoted
from staycast.operators.matrix import FeatureMatrix

KEY = ["split", "acc_id", "week"]
METADATA_COLUMNS = (*KEY, "day", "arrival_day", "line_id")
# Identifies which side of a log (e.g. seller or buyer) a row represents.
SIDE_COLUMN = "side_no"

# SQL templates for the statistics computed for each measure.
STATISTICS = {
    "sum": "coalesce(sum({}), 0)",
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
}
# Placeholder categories for nulls in the clock_times and null_codes columns.
MISSING_HOUR = "na"
MISSING_CODE = "nan"


@dataclass(frozen=True)
class Rollup:
    """Configuration for aggregating a log, or one side of the trade log, into weekly features."""

    name: str
    log: str
    prefix: str
    suffix: str = ""
    account: str = "acc_id"
    partner: str | None = (
        None  # counterparty account column; only this side counts it, so it needs no suffix
    )
    ids: tuple[str, ...] = ()  # columns whose distinct values are counted
    counts_rows: bool = False
    dropped: tuple[str, ...] = ()
    signed: tuple[str, ...] = ()  # measures whose absolute values are also aggregated
    clock_times: tuple[str, ...] = ()  # time string columns to truncate to the hour
    null_codes: tuple[
        str, ...
    ] = ()  # categorical columns that treat null as a separate category

    def clean(self, log_df: DataFrame) -> DataFrame:
        """Drop the excluded columns and add the derived measures and categories."""
        derived_columns = {
            **{f"{name}_abs": F.abs(name) for name in self.signed},
            **{
                name: coalesce(substring(name, 1, 2), lit(MISSING_HOUR))
                for name in self.clock_times
            },
            **{name: coalesce(name, lit(MISSING_CODE)) for name in self.null_codes},
        }
        return log_df.drop(*self.dropped).withColumns(derived_columns)

    def events(self, log_df: DataFrame) -> DataFrame:
        """Return cleaned rows with a non-null account, keyed by split, account and week."""
        valid_df = self.clean(log_df).where(col(self.account).isNotNull())
        return valid_df.withColumnRenamed(self.account, "acc_id").withColumn(
            "week", week_of()
        )

    def measures(self, events_df: DataFrame) -> list[str]:
        """Return the numeric columns to aggregate, excluding metadata and ID columns."""
        numeric_columns = [
            field.name
            for field in events_df.schema
            if isinstance(field.dataType, NumericType)
        ]
        return [
            name
            for name in numeric_columns
            if name not in (*METADATA_COLUMNS, *self.ids)
        ]

    def aggregates(
        self, events_df: DataFrame, condition: str = "true"
    ) -> dict[str, Column]:
        """Map feature names to single-pass account-week aggregates over the rows matching ``condition``."""
        counts = {
            "daynunique": bit_count(bit_or(when(F.expr(condition), day_bit()))).cast(
                "bigint"
            )
        }
        if self.counts_rows:
            counts["char_idsize"] = count_if(F.expr(condition))
        return {**counts, **measure_statistics(self.measures(events_df), condition)}

    def distinct_features(self) -> dict[str, str]:
        """Map each distinct-count feature name to its ID column."""
        return {f"{name}nunique": name for name in self.ids}

    def panel_name(self, feature: str) -> str:
        """Return the name used in the panel for one of this rollup's features."""
        return f"{self.prefix}{feature}{'' if feature == f'{self.partner}nunique' else self.suffix}"


ACTIVITY = Rollup(
    "activity",
    "activity",
    "act_",
    ids=("char_id",),
    dropped=("fishing",),
    signed=("game_money_change",),
)
PAYMENT = Rollup("payment", "payment", "pay_")
TRADE_SOURCE = Rollup(
    "trade_source",
    "trade",
    "tra_",
    suffix="_x",
    account="source_acc_id",
    partner="target_acc_id",
    ids=("source_char_id", "target_char_id", "target_acc_id"),
    clock_times=("time",),
)
TRADE_TARGET = replace(
    TRADE_SOURCE,
    name="trade_target",
    suffix="_y",
    account="target_acc_id",
    partner="source_acc_id",
    ids=("source_char_id", "target_char_id", "source_acc_id"),
)
COMBAT = Rollup(
    "combat",
    "combat",
    "com_",
    ids=("char_id",),
    counts_rows=True,
    null_codes=("server", "class", "level"),
)
PLEDGE = Rollup(
    "pledge",
    "pledge",
    "ple_",
    ids=("char_id", "pledge_id"),
    counts_rows=True,
    dropped=("combat_play_time", "non_combat_play_time"),
    null_codes=("server",),
)
ROLLUPS = (ACTIVITY, PAYMENT, TRADE_SOURCE, TRADE_TARGET, COMBAT, PLEDGE)


def category_columns(log_df: DataFrame) -> list[str]:
    """Return the categorical columns to one-hot encode."""
    return [
        name
        for name, sql_type in log_df.dtypes
        if sql_type == "string" and name not in METADATA_COLUMNS
    ]


def events_by_side(log_df: DataFrame, sides: Sequence[Rollup]) -> DataFrame:
    """Return the events for the given sides of a log in a single scan. ``SIDE_COLUMN`` indexes into ``sides``."""
    if len(sides) == 1:
        return sides[0].events(log_df).withColumn(SIDE_COLUMN, lit(0))
    accounts = posexplode(array(*[side.account for side in sides])).alias(
        SIDE_COLUMN, "acc_id"
    )
    return (
        sides[0]
        .clean(log_df)
        .withColumn("week", week_of())
        .select("*", accounts)
        .where("acc_id IS NOT NULL")
    )


def measure_statistics(
    measures: Sequence[str], condition: str = "true"
) -> dict[str, Column]:
    """Build each measure's sum, mean, min and max over the rows matching ``condition``, ignoring null and NaN."""
    return {
        f"{measure}{statistic}": F.expr(
            sql.format(f"if({condition}, nanvl(double({quoted(measure)}), null), null)")
        )
        for measure in measures
        for statistic, sql in STATISTICS.items()
    }


def indicator_statistics(n_matches: Column, n_rows: Column) -> Column:
    """Derive the four ``STATISTICS`` of a 0/1 indicator from its count of ones and the group's row count."""
    return array(
        n_matches.cast("double"),
        n_matches / n_rows,
        (n_matches == n_rows).cast("double"),
        sign(n_matches),
    )


def count_distinct_ids(
    sources: Sequence[tuple[DataFrame, Mapping[str, str]]],
) -> DataFrame:
    """Compute exact distinct counts per account-week from (events, ID columns by feature name) pairs.

    The IDs are unpivoted into one narrow table and deduplicated by key and value, which spreads a hot
    account across all tasks. Combining several ``count_distinct`` calls with the other aggregates would
    instead duplicate every wide row once per ID column.
    """
    features = [feature for _, ids in sources for feature in ids]

    def unpivot_ids(events_df: DataFrame, ids: Mapping[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"{features.index(feature)}, {column}" for feature, column in ids.items()
        )
        return events_df.selectExpr(
            *KEY, f"stack({len(ids)}, {stack_args}) AS (position, id)"
        )

    ids_df = reduce(
        DataFrame.union,
        [unpivot_ids(events_df, ids) for events_df, ids in sources if ids],
    )
    counts = {
        feature: F.expr(f"count_if(position = {position})")
        for position, feature in enumerate(features)
    }
    return ids_df.where("id IS NOT NULL").distinct().groupBy(KEY).agg(*named(counts))


def weekly_statistics(log_df: DataFrame, rollup: Rollup) -> DataFrame:
    """Return distinct counts and measure statistics per account-week in wide format, excluding categorical features."""
    events_df = rollup.events(log_df)
    aggregates = rollup.aggregates(events_df)
    ids = rollup.distinct_features()
    weekly_df = events_df.groupBy(KEY).agg(*named(aggregates))
    if ids:
        weekly_df = weekly_df.join(
            count_distinct_ids([(events_df, ids)]), KEY, "left"
        ).fillna(0, list(ids))
    days_column, *stat_columns = aggregates
    return weekly_df.select(*KEY, days_column, *ids, *map(quoted, stat_columns))


def weekly_features(log_df: DataFrame, rollup: Rollup) -> DataFrame:
    """Return the non-zero features in long format, with one row per account-week and feature.

    Categories are never pivoted into columns, so any cardinality is supported and no vocabulary is needed.
    """
    events_df = rollup.events(log_df)
    aggregates = rollup.aggregates(events_df)
    ids = rollup.distinct_features()
    stats_df = events_df.groupBy(KEY).agg(as_features(list(aggregates.values())))
    feature_dfs = [FeatureMatrix(stats_df, tuple(aggregates)).to_long()]
    if ids:
        counts_df = count_distinct_ids([(events_df, ids)]).select(
            *KEY, as_features(list(ids))
        )
        feature_dfs.append(FeatureMatrix(counts_df, tuple(ids)).to_long())
    if category_columns(events_df):
        feature_dfs.append(_indicator_features(events_df))
    return reduce(DataFrame.unionByName, feature_dfs)


def trade_sides(trades_df: DataFrame) -> DataFrame:
    """Return seller and buyer statistics per account-week, with nulls for a side that has no trades.

    Each trade is exploded into a seller row and a buyer row, each populating only its own side's columns.
    This lets both sides share scans and aggregations and avoids a join between them.
    """
    sides = [replace(rollup, prefix="") for rollup in (TRADE_SOURCE, TRADE_TARGET)]
    events_df, aggregates, ids, columns = events_by_side(trades_df, sides), {}, {}, []
    for side_index, side in enumerate(sides):
        is_side = f"{SIDE_COLUMN} = {side_index}"
        features = {
            side.panel_name(name): expr
            for name, expr in side.aggregates(side.events(trades_df), is_side).items()
        }
        id_features = side.distinct_features().items()
        side_ids = {
            side.panel_name(name): when(F.expr(is_side), col(column))
            for name, column in id_features
        }
        aggregates, ids, (days_column, *stat_columns) = (
            aggregates | features,
            ids | side_ids,
            features,
        )
        has_trades = isnotnull(days_column)
        columns += [
            when(has_trades, col(quoted(name))).alias(name)
            for name in (days_column, *side_ids, *stat_columns)
        ]
    counts_df = count_distinct_ids(
        [(events_df.select(*KEY, *named(ids)), {name: name for name in ids})]
    )
    weekly_df = (
        events_df.groupBy(KEY)
        .agg(*named(aggregates))
        .join(counts_df, KEY, "left")
        .fillna(0, list(ids))
    )
    return weekly_df.select(*KEY, *columns)


def as_features(columns: Sequence[Column | str]) -> Column:
    """Pack numeric columns into a ``features`` array."""
    return array(*columns).cast("array<double>").alias("features")


def _indicator_features(events_df: DataFrame) -> DataFrame:
    unpivoted_df = events_df.unpivot(
        KEY,
        [quoted(name) for name in category_columns(events_df)],
        "column_name",
        "category",
    )
    counts_df = unpivoted_df.groupBy(*KEY, "column_name", "category").agg(
        count("*").alias("hits")
    )
    # Nulls are still included here, so a column's category counts sum to the account-week's row count.
    with_totals_df = counts_df.withColumn(
        "n_rows", F.sum("hits").over(Window.partitionBy(*KEY, "column_name"))
    )
    indicators_df = with_totals_df.where("category IS NOT NULL").select(
        *KEY,
        concat_ws("_", "column_name", "category").alias("indicator"),
        indicator_statistics(col("hits"), col("n_rows")).alias("features"),
    )
    long_df = FeatureMatrix(indicators_df, tuple(STATISTICS)).to_long()
    return long_df.select(
        *KEY, concat("indicator", "feature").alias("feature"), "feature_value"
    )
