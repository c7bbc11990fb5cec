"""Week-over-week changes in panel features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from staycast.functions.calendar import LAST_WEEK
from staycast.operators.matrix import SparseMatrix, feature_name
from staycast.operators.ranking import exact_quantiles, sorted_value_counts
from staycast.session import materialize

_CHANGES = """map_zip_with(before, after, (position, old, new) ->
    named_struct('old', coalesce(old, 0), 'change', coalesce(new, 0) - coalesce(old, 0)))"""


def pair_consecutive_weeks(panel: SparseMatrix) -> DataFrame:
    """Pair each row's features (``before``) with the account's features in the next week (``after``).

    Expects one row per account and week. Rows in the last week start no pair, and the output ``week`` is the later
    of the two. If the next week has no row, the account is flagged as ``lapsed`` and all ``after`` features are 0.
    """
    window = Window.partitionBy("acc_id").orderBy("week")
    next_features = when(
        lead("week").over(window) == col("week") + 1, lead("features").over(window)
    )
    paired = panel.rows.withColumn("after", next_features).where(
        col("week") < LAST_WEEK
    )
    updates = {
        "week": col("week") + 1,
        "lapsed": isnull("after"),
        "after": coalesce("after", create_map()),
    }
    return paired.withColumns(updates).withColumnRenamed("features", "before")


def change_statistics(panel: SparseMatrix, by: Sequence[str] = ()) -> DataFrame:
    """Compute change statistics per ``feature``, group and ``week`` over accounts with a row in the previous week.

    Returns ``n_accounts``, ``n_lapsed``, ``mean_before`` and the changes' mean, exact median and population standard
    deviation. Only features that are nonzero in either week are exploded into rows. The implicit zeros are added to
    the moments in closed form, and to the median as a single zero change weighted by their count.
    """
    week_keys = [*by, "week"]
    pairs = materialize(pair_consecutive_weeks(panel))
    group_keys = [*week_keys, "position"]
    cells = pairs.selectExpr(
        *week_keys, f"explode({_CHANGES}) AS (position, cell)"
    ).select(*group_keys, "cell.*")
    moments = {
        "n_cells": "count(*)",
        "total": "sum(old)",
        "mean": "avg(change)",
        "variance": "var_pop(change)",
    }
    sparse_stats = cells.groupBy(group_keys).agg(
        *[expr(f"{sql} AS {name}") for name, sql in moments.items()]
    )
    counts = pairs.groupBy(week_keys).agg(
        count("*").alias("n_accounts"), count_if("lapsed").alias("n_lapsed")
    )
    feature_grid = counts.withColumn(
        "position", explode(sequence(lit(0), lit(len(panel.names) - 1)))
    )
    summary = materialize(
        feature_grid.join(sparse_stats, group_keys, "left").fillna(0, list(moments))
    )

    zeros = summary.selectExpr(
        *group_keys, "0D AS value", "n_accounts - n_cells AS n"
    ).where("n > 0")
    changes = cells.selectExpr(*group_keys, "change AS value", "1L AS n").union(zeros)
    medians = exact_quantiles(
        sorted_value_counts(changes, group_keys, col("n")),
        group_keys,
        {"median_change": 0.5},
    )
    density = col("n_cells") / col("n_accounts")
    return summary.join(medians, group_keys).select(
        feature_name(panel.names).alias("feature"),
        *week_keys,
        "n_accounts",
        "n_lapsed",
        (col("total") / col("n_accounts")).alias("mean_before"),
        (density * col("mean")).alias("mean_change"),
        "median_change",
        sqrt(density * (col("variance") + (1 - density) * F.pow("mean", 2))).alias(
            "stddev_change"
        ),
    )
