"""Build the category vocabulary from the logs. Only categories present in every split become features."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least, lit

from staycast.functions.columns import named, quoted
from staycast.operators.rollup import ROLLUPS, category_columns
from staycast.sources.schemas import SPLITS

# Sorted category values, by log and column.
Vocabulary = Mapping[str, Mapping[str, list[str]]]

# Each shared category adds ten or more columns to the feature table. Exceeding this limit suggests a string
# column holds IDs, so the job fails instead of collecting it to the driver. Any job can override it via the setting.
MAX_SHARED_CATEGORIES = 10_000
MAX_CATEGORIES_SETTING = "spark.staycast.maxSharedCategories"


def count_categories(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per split for each log, column and category, and flag the categories present in every split."""
    rollups_by_log = {rollup.log: rollup for rollup in ROLLUPS}
    cleaned = {name: rollups_by_log[name].clean(df) for name, df in logs.items()}
    long_df = reduce(
        DataFrame.union,
        [
            _unpivot_categories(name, df)
            for name, df in cleaned.items()
            if category_columns(df)
        ],
    )
    counts = {f"{split}_rows": count_if(col("split") == split) for split in SPLITS}
    counts_df = (
        long_df.where("category IS NOT NULL")
        .groupBy("log_name", "column_name", "category")
        .agg(*named(counts))
    )
    return counts_df.withColumn("is_common", least(*counts) > 0)


def fit_vocabulary(
    logs: Mapping[str, DataFrame], max_categories: int | None = None
) -> Vocabulary:
    """Collect the categories shared by all splits, which determine the panel's columns."""
    shared_df = (
        count_categories(logs)
        .where("is_common")
        .select("log_name", "column_name", "category")
    )
    if max_categories is None:
        max_categories = int(
            shared_df.sparkSession.conf.get(
                MAX_CATEGORIES_SETTING, str(MAX_SHARED_CATEGORIES)
            )
        )
    category_rows = (
        shared_df.orderBy(shared_df.columns).limit(max_categories + 1).collect()
    )
    if len(category_rows) > max_categories:
        raise ValueError(
            f"The splits share more than {max_categories} categories. "
            f"Drop the column that holds ids, or raise {MAX_CATEGORIES_SETTING}."
        )
    vocabulary: dict[str, dict[str, list[str]]] = defaultdict(dict)
    for log_name, column, category in category_rows:
        vocabulary[log_name].setdefault(column, []).append(category)
    return dict(vocabulary)


def _unpivot_categories(log_name: str, log_df: DataFrame) -> DataFrame:
    long_df = log_df.unpivot(
        "split",
        [quoted(name) for name in category_columns(log_df)],
        "column_name",
        "category",
    )
    return long_df.withColumn("log_name", lit(log_name))
