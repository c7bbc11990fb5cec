"""The account-week panel: one row per account and active week, with features from all logs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    zip_with,
)

from staycast.functions.calendar import LAST_WEEK, WEEKS, in_window, week_of
from staycast.functions.columns import array_literal, let, named, quoted, union_by_name
from staycast.functions.numeric import is_finite, ratio
from staycast.operators.matrix import SparseMatrix, sparse_entry
from staycast.operators.rollup import (
    ACTIVITY,
    KEY,
    ROLLUPS,
    SIDE_COLUMN,
    STATISTICS,
    Rollup,
    as_features,
    indicator_statistics,
    events_by_side,
)
from staycast.operators.vocabulary import Vocabulary
from staycast.sources.schemas import TEST_SPLITS, TRAIN
from staycast.sources.tables import create_small_df

PLAYTIME = "act_playtimesum"
RATIO_PREFIX = "derive"
ENTRY_PREFIX = "enter_"
ENTRY_FLAGS = tuple(f"{ENTRY_PREFIX}week{week}" for week in WEEKS)
# The statistics of the four measures that the activity log reports directly.
ACTIVITY_MEASURES = tuple(
    f"act_{measure}{statistic}"
    for measure in ("playtime", "party_exp", "kills", "game_money_change")
    for statistic in STATISTICS
)
# Key columns ordered for sort performance: Spark resolves most comparisons using only the first column.
_SORT_KEY = ["acc_id", "week", "split"]

FeatureFilter = Callable[[str], bool]


class Indicator(NamedTuple):
    """A category of a column and the feature position of each of its statistics (``None`` if not selected)."""

    column: str
    category: str
    positions: list[int | None]


class RollupLayout(NamedTuple):
    """One roll-up's panel features: ``aggregates`` from position ``start``, category indicators and ID counts."""

    rollup: Rollup
    start: int
    aggregates: list[Column]
    n_rows: Column
    indicators: list[Indicator]
    ids: dict[str, str]


def train_weeks(activity: DataFrame) -> DataFrame:
    """Return the account and week of each panel row in the training split."""
    train_activity = activity.where(in_window() & (col("split") == TRAIN))
    return train_activity.select("acc_id", week_of().alias("week")).distinct()


def is_forecast_row() -> Column:
    """Return a predicate for the panel rows to forecast: test accounts in the last week of the window."""
    return col("split").isin(*TEST_SPLITS) & (col("week") == LAST_WEEK)


def build_panel(
    logs: Mapping[str, DataFrame],
    vocabulary: Vocabulary,
    feature_filter: FeatureFilter = lambda name: True,
    by_account: bool = False,
) -> SparseMatrix:
    """Left-join the weekly roll-ups of ``logs`` onto active account-weeks. Missing and non-finite values become 0.

    The roll-ups are already partitioned by the panel key, so the joins need no extra shuffle. Only the logs and
    columns needed for features matching ``feature_filter`` are read, and a category adds cost only for rows that
    contain it. Each log is scanned once each for measures, IDs and categories, regardless of its number of sides.
    Combining the last two would save a scan of the key, but send every ID through the sort that collects categories.

    ``by_account`` repartitions and sorts by account before the counts are expanded into features, so downstream
    per-account steps avoid shuffling and sorting much wider rows.
    """
    logs_in_window = {name: log.where(in_window()) for name, log in logs.items()}
    layouts, names = _build_layout(logs_in_window, vocabulary, feature_filter)
    layouts_by_log = {
        log: list(log_layouts)
        for log, log_layouts in groupby(layouts, lambda layout: layout.rollup.log)
    }
    aggregate_dfs = [
        _aggregate_statistics(logs_in_window[log], log_layouts)
        for log, log_layouts in layouts_by_log.items()
    ]
    feature_arrays = [
        _positions_and_values(
            f"{layout.rollup.name}_statistics", layout.start, len(layout.aggregates)
        )
        for layout in layouts
    ]

    if id_features := [name for layout in layouts for name in layout.ids]:
        aggregate_dfs.append(_id_counts(logs_in_window, layouts))
        feature_arrays.append(
            _positions_and_values("distinct_ids", len(names), len(id_features))
        )
        names += id_features
    unpacked_columns = {}
    if any(layout.indicators for layout in layouts):
        category_hits, unpacked_columns = _count_category_hits(logs_in_window, layouts)
        aggregate_dfs.append(category_hits)
        sizes = array(*[f"{layout.rollup.name}_rows" for layout in layouts])
        feature_arrays.append((col("hit_positions"), let(sizes, _indicator_values)))

    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), _SORT_KEY, "left"),
        aggregate_dfs,
    )
    if by_account:
        joined = joined.repartition("acc_id").sortWithinPartitions("acc_id")
    joined = joined.withColumns(unpacked_columns)
    # Spark lambdas are interpreted, so keep positions and values as plain arrays and filter with a single lambda.
    feature_map = map_from_arrays(
        *[flatten(array_compact(array(*arrays))) for arrays in zip(*feature_arrays)]
    )
    sparse_features = map_filter(
        feature_map,
        lambda position, value: (value != 0) & is_finite(value) & (position >= 0),
    )
    return SparseMatrix(
        joined.select(*KEY, sparse_features.alias("features")), tuple(names)
    )


def activity_measures(activity: DataFrame) -> SparseMatrix:
    """Build a panel containing only ``ACTIVITY_MEASURES``."""
    return build_panel(
        {"activity": activity}, {}, lambda name: name in ACTIVITY_MEASURES
    )


def is_total(name: str) -> bool:
    """Return whether a panel feature is a weekly total. Trade totals are excluded, as their names end in the side."""
    return name.endswith("sum")


def with_playstyle_ratios(panel: SparseMatrix) -> SparseMatrix:
    """Add each weekly total normalised by minutes played, to separate play style from play volume."""
    total_names = [name for name in panel.names if is_total(name) and name != PLAYTIME]
    index_by_name = {name: index for index, name in enumerate(total_names)}
    ratio_indices = array_literal(
        [index_by_name.get(name) for name in panel.names], "int"
    )

    def divide_by_playtime(weekly_stats: Column) -> Column:
        return transform(
            weekly_stats["totals"],
            lambda entry: sparse_entry(
                ratio_indices[entry["key"]],
                ratio(entry["value"], weekly_stats["playtime"]),
            ),
        )

    total_entries = map_entries(
        map_filter("features", lambda position, _: ratio_indices[position].isNotNull())
    )
    weekly_stats = struct(
        total_entries.alias("totals"), panel.value(PLAYTIME).alias("playtime")
    )
    return panel.extend(
        [RATIO_PREFIX + name for name in total_names],
        let(weekly_stats, divide_by_playtime),
    )


def entry_weeks(activity: DataFrame) -> DataFrame:
    """Return each account's first active week in the window, across splits, as a number and as one-hot flags."""
    first_weeks = (
        activity.where(in_window())
        .groupBy("acc_id")
        .agg(F.min(week_of()).alias("entry_week"))
    )
    return first_weeks.select("*", *named(_entry_flags(col("entry_week"))))


def with_entry_flags(panel: SparseMatrix) -> SparseMatrix:
    """Add one-hot flags for the account's first panel week. An account has at most one row per split and week."""
    first_week = F.min("week").over(Window.partitionBy("acc_id"))
    with_entry_week = SparseMatrix(
        panel.rows.withColumn("entry", first_week), panel.names
    )
    with_flags = with_entry_week.extend(
        ENTRY_FLAGS, array(sparse_entry(col("entry") - WEEKS[0], lit(1.0)))
    )
    return SparseMatrix(with_flags.rows.drop("entry"), with_flags.names)


def _entry_flags(entry_week: Column) -> dict[str, Column]:
    return {
        flag: (entry_week == week).cast("int") for flag, week in zip(ENTRY_FLAGS, WEEKS)
    }


def _build_layout(
    logs: Mapping[str, DataFrame], vocabulary: Vocabulary, feature_filter: FeatureFilter
) -> tuple[list[RollupLayout], list[str]]:
    """Return layouts for activity and any roll-up with selected features, plus feature names excluding ID counts."""
    layouts, names = [], []
    for rollup in (rollup for rollup in ROLLUPS if rollup.log in logs):
        start = len(names)
        side_predicate = f"{SIDE_COLUMN} = {sum(layout.rollup.log == rollup.log for layout in layouts)}"
        aggregates = _select_features(
            rollup,
            rollup.aggregates(rollup.events(logs[rollup.log]), side_predicate),
            feature_filter,
        )
        names += aggregates
        indicators = _place_indicators(
            rollup, vocabulary.get(rollup.log, {}), feature_filter, names
        )
        id_features = _select_features(
            rollup, rollup.distinct_features(), feature_filter
        )
        if rollup == ACTIVITY or aggregates or indicators or id_features:
            layouts.append(
                RollupLayout(
                    rollup,
                    start,
                    list(aggregates.values()),
                    count_if(expr(side_predicate)),
                    indicators,
                    id_features,
                )
            )
    return layouts, names


def _select_features(
    rollup: Rollup, features: Mapping, feature_filter: FeatureFilter
) -> dict:
    return {
        rollup.panel_name(name): feature
        for name, feature in features.items()
        if feature_filter(rollup.panel_name(name))
    }


def _place_indicators(
    rollup: Rollup,
    categories: Mapping[str, Sequence[str]],
    feature_filter: FeatureFilter,
    names: list[str],
) -> list[Indicator]:
    """Append each category's selected statistics to ``names`` in place and return indicators with their positions."""
    indicators = []
    for column, values in categories.items():
        for value in values:
            statistic_names = [
                rollup.panel_name(f"{column}_{value}{statistic}")
                for statistic in STATISTICS
            ]
            positions = {
                name: position
                for position, name in enumerate(
                    filter(feature_filter, statistic_names), len(names)
                )
            }
            names += positions
            if positions:
                indicators.append(
                    Indicator(
                        column, value, [positions.get(name) for name in statistic_names]
                    )
                )
    return indicators


def _aggregate_statistics(log: DataFrame, layouts: Sequence[RollupLayout]) -> DataFrame:
    """Compute the aggregates and row count for each side of a log, per account-week."""
    columns = {
        f"{layout.rollup.name}_statistics": as_features(layout.aggregates)
        for layout in layouts
    }
    columns |= {f"{layout.rollup.name}_rows": layout.n_rows for layout in layouts}
    return (
        events_by_side(log, [layout.rollup for layout in layouts])
        .groupBy(_SORT_KEY)
        .agg(*named(columns))
    )


def _id_counts(
    logs: Mapping[str, DataFrame], layouts: Sequence[RollupLayout]
) -> DataFrame:
    """Count ``distinct_ids`` per account-week. Deduplicating by key and ID reduces skew from hot accounts."""
    columns = [
        (layout.rollup, column) for layout in layouts for column in layout.ids.values()
    ]
    counts = [expr(f"count_if(column_no = {index})") for index in range(len(columns))]
    return (
        _unpivot_columns(logs, columns, "id")
        .distinct()
        .groupBy(_SORT_KEY)
        .agg(as_features(counts).alias("distinct_ids"))
    )


def _count_category_hits(
    logs: Mapping[str, DataFrame], layouts: Sequence[RollupLayout]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return bit-packed category counts (``hits``) per account-week and the expressions that unpack them.

    All logs share one count aggregation, regardless of vocabulary size. Each category code and its count are
    shuffled as one integer, then unpacked into ``hit_counts``, ``hit_sides`` and four ``hit_positions``. Each
    unselected statistic gets a unique negative position.
    """
    indicators = [
        (layout.rollup, indicator)
        for layout in layouts
        for indicator in layout.indicators
    ]
    columns = list(
        dict.fromkeys((rollup, indicator.column) for rollup, indicator in indicators)
    )
    unpivoted = _unpivot_columns(logs, columns, "category")
    codes = [
        (columns.index((rollup, indicator.column)), indicator.category, code)
        for code, (rollup, indicator) in enumerate(indicators)
    ]
    # Safe to broadcast: the vocabulary passed a size check when it was collected.
    code_lookup = broadcast(
        create_small_df(
            unpivoted.sparkSession, codes, "column_no int, category string, code int"
        )
    )
    category_counts = (
        unpivoted.join(code_lookup, ["column_no", "category"])
        .groupBy(*_SORT_KEY, "code")
        .agg(F.count("*").alias("n"))
    )
    code_bits = len(codes).bit_length()
    sentinel_positions = count(-1, -1)
    category_hits = category_counts.groupBy(_SORT_KEY).agg(
        collect_list(shiftleft("n", code_bits) + col("code")).alias("hits")
    )
    positions = [
        [
            next(sentinel_positions) if position is None else position
            for position in indicator.positions
        ]
        for _, indicator in indicators
    ]
    side_indices = [
        index for index, layout in enumerate(layouts) for _ in layout.indicators
    ]

    def lookup_by_code(lookup_array: Column) -> Column:
        return transform(
            "hits",
            lambda hit: lookup_array[hit.bitwiseAND((1 << code_bits) - 1).cast("int")],
        )

    return category_hits, {
        "hit_counts": transform("hits", lambda hit: shiftright(hit, code_bits)),
        "hit_sides": lookup_by_code(array_literal(side_indices, "int")),
        "hit_positions": flatten(
            lookup_by_code(array_literal(positions, "array<int>"))
        ),
    }


def _unpivot_columns(
    logs: Mapping[str, DataFrame],
    columns: Sequence[tuple[Rollup, str]],
    value_column: str,
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null value, with its account-week, ``column_no`` and ``value_column``."""
    unpivoted_dfs = []
    for log, log_columns in groupby(enumerate(columns), lambda entry: entry[1][0].log):
        rollup_args = [
            (rollup, f"{rollup.account}, {index}, {quoted(column)}")
            for index, (rollup, column) in log_columns
        ]
        rollups, stack_args = zip(*rollup_args)
        stack_expr = expr(f"stack({len(stack_args)}, {', '.join(stack_args)})").alias(
            "acc_id", "column_no", value_column
        )
        unpivoted_dfs.append(
            rollups[0]
            .clean(logs[log])
            .withColumn("week", week_of())
            .select(stack_expr, "week", "split")
        )
    return union_by_name(unpivoted_dfs).where(
        isnotnull("acc_id") & isnotnull(value_column)
    )


def _positions_and_values(
    array_column: str, start: int, size: int
) -> tuple[Column, Column]:
    """Return the positions and values of an array of consecutive features. Both are null if the array is null."""
    return when(
        isnotnull(array_column), array_literal(range(start, start + size), "int")
    ), col(array_column)


def _indicator_values(sizes: Column) -> Column:
    return flatten(
        zip_with(
            "hit_counts",
            "hit_sides",
            lambda hit_count, side_index: indicator_statistics(
                hit_count, sizes[side_index]
            ),
        )
    )
