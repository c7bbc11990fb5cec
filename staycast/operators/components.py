"""Per-feature PCA that reduces each feature's four weekly values to one score.

Hundreds of four-column fits share a single aggregation. Only per-feature means and covariances are collected,
so the data sent to the driver scales with the number of features rather than the number of accounts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    create_map,
    explode,
    expr,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_zip_with,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    transform_keys,
    when,
)

from staycast.functions.calendar import WEEKS
from staycast.functions.columns import any_of, array_literal, let, named
from staycast.operators.matrix import (
    FeatureMatrix,
    SparseMatrix,
    to_list_array,
    feature_name,
    iter_chunks,
)
from staycast.operators.rollup import KEY
from staycast.session import materialize, ship_package

WEEK_COLUMNS = tuple(f"week{week}" for week in WEEKS)
SCORE_PREFIX = "pca_"
# Eigenvalues or loading entries within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9
# Target number of values per chunk when a task groups by account and feature, sized to fit in the CPU cache.
PORTION_VALUES = 1 << 17
# Sentinel position used to count all accounts, including those with no feature values.
_ACCOUNT_COUNT_POSITION = -1


@dataclass(frozen=True)
class AccountHistories:
    """A sparse panel with each account's rows collected into a ``weeks`` array, at most one per split and week."""

    rows: DataFrame
    owner: tuple[str, ...]
    names: tuple[str, ...]

    @classmethod
    def of(
        cls, panel: SparseMatrix, owner: tuple[str, ...] = ("acc_id",)
    ) -> AccountHistories:
        """Group a panel by the account key columns in ``owner``. Splits are pooled unless ``split`` is a key."""
        week_struct = struct(
            *[column for column in panel.rows.columns if column not in owner]
        )
        return cls(
            panel.rows.groupBy(*owner).agg(collect_list(week_struct).alias("weeks")),
            owner,
            panel.names,
        )

    def materialized(self) -> AccountHistories:
        """Materialize the histories so they are computed once for both fitting and scoring."""
        return replace(self, rows=materialize(self.rows))

    def where(self, condition: Column) -> AccountHistories:
        """Filter accounts by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def ordered_weeks(self) -> Column:
        """Return ``weeks`` ordered by split, so that floating-point sums are deterministic."""
        if "split" in self.owner:
            return transform("weeks", lambda row: row.withField("split", col("split")))
        return array_sort("weeks", _compare_by_split)

    def by_split(self) -> DataFrame:
        """Return one row per ``acc_id`` and ``split`` it appears in, each with the account's full ``weeks`` array."""
        accounts = self.rows.select("acc_id", self.ordered_weeks().alias("weeks"))
        return accounts.withColumn("split", explode(array_distinct("weeks.split")))

    @classmethod
    def from_splits(
        cls, accounts: DataFrame, names: tuple[str, ...]
    ) -> AccountHistories:
        """Rebuild pooled histories by deduplicating the output of ``by_split`` to one row per account."""
        deduplicated = accounts.where(col("split").eqNullSafe(col("weeks")[0]["split"]))
        return cls(deduplicated.drop("split"), ("acc_id",), names)

    def courses(self) -> Column:
        """Build a map from feature position to the account's weekly values, summed across splits.

        The map contains features that are nonzero in at least one week; unpack its values with ``weekly_values``.
        Spark interprets higher-order function lambdas, so those evaluated per feature only combine pairs of values.
        """

        def add_features(acc: Column, row: Column) -> Column:
            merged = map_zip_with(
                acc, row["features"], lambda _, old, new: coalesce(old + new, old, new)
            )
            return when(size(acc) == 0, row["features"]).otherwise(merged)

        def sum_week(week: int) -> Column:
            rows = F.filter("weeks", lambda row: row["week"] == week)
            # Sum splits in a fixed order to keep floating-point rounding deterministic.
            sorted_rows = (
                rows if "split" in self.owner else array_sort(rows, _compare_by_split)
            )
            return aggregate(
                sorted_rows, create_map().cast("map<int, double>"), add_features
            )

        return _zip_maps(list(map(sum_week, WEEKS)))

    def nonzero_series(self) -> DataFrame:
        """Return one row per account and feature ``position`` with a column per week, excluding all-zero series."""
        cells = self.rows.select(
            *self.owner, explode(self.courses()).alias("position", "course")
        )
        series = cells.select(
            *self.owner, "position", *named(weekly_values(col("course")))
        )
        return series.where(any_of(col(week) != 0 for week in WEEK_COLUMNS))


def weekly_values(
    series: Column, weeks: Sequence[str] = WEEK_COLUMNS
) -> dict[str, Column]:
    """Unpack a map value from ``AccountHistories.courses`` into a column per week, filling missing values with 0."""
    if len(weeks) == 1:
        return {weeks[0]: coalesce(series, lit(0.0))}
    mid = len(weeks) // 2
    return weekly_values(series["early"], weeks[:mid]) | weekly_values(
        series["late"], weeks[mid:]
    )


@dataclass(frozen=True, eq=False)
class PcaFit:
    """Fitted PCA parameters. Arrays have one row per feature and, except for ``eigenvalues``, one column per week."""

    names: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray
    eigenvalues: np.ndarray

    @property
    def score_names(self) -> tuple[str, ...]:
        """Feature names of the component scores."""
        return tuple(SCORE_PREFIX + name for name in self.names)

    def standardize(self, histories: AccountHistories) -> DataFrame:
        """Return weekly z-scores with one row per account and feature. Zero-variance weeks get a z-score of 0."""
        position = col("position")
        all_positions = sequence(lit(0), lit(len(self.names) - 1))
        dense = let(
            self._checked(histories).courses(),
            lambda sparse: transform(all_positions, lambda i: sparse[i]),
        )
        series = histories.rows.select(
            *histories.owner, posexplode(dense).alias("position", "course")
        )
        values = weekly_values(col("course")).values()
        z_scores = [
            ((value - _lookup(mean, position)) * _lookup(scale, position)).alias(
                f"z{week}"
            )
            for week, value, mean, scale in zip(
                WEEKS, values, self.means.T, _safe_reciprocal(self.deviations).T
            )
        ]
        return series.select(
            *histories.owner, feature_name(self.names).alias("feature"), *z_scores
        )

    def scores(self, histories: AccountHistories) -> DataFrame:
        """Return component scores with one row per account and feature."""
        accounts = self._checked(histories).rows.withColumn(
            "weeks", histories.ordered_weeks()
        )
        score = posexplode(self.values(accounts, self.score_names, lit(0))).alias(
            "position", "score"
        )
        cells = accounts.select(*histories.owner, score)
        return cells.select(
            *histories.owner, feature_name(self.score_names).alias("feature"), "score"
        )

    def extend_panel(self, histories: AccountHistories) -> ScoredPanel:
        """Return the underlying panel of ``histories`` with the account's scores appended to each row."""
        return ScoredPanel.of(self._checked(histories).by_split(), self)

    def values(
        self, accounts: DataFrame, names: Sequence[str], row_index: Column
    ) -> Column:
        """Build a dense array of the features and scores in ``names`` for each account's ``weeks[row_index]``.

        This is the only step that densifies rows, since even an all-zero feature has a score. Standardisation is
        folded into the weights and intercepts, and only the features required by ``names`` are densified.
        """
        index = {
            name: position
            for position, name in enumerate((*self.names, *self.score_names))
        }
        is_score, base_positions = np.divmod(
            np.array([index[name] for name in names], int), len(self.names)
        )
        required, columns = np.unique(base_positions, return_inverse=True)
        # Map unused features to an extra trailing column that is discarded.
        column_map = np.full(len(self.names), len(required))
        column_map[required] = np.arange(len(required))
        weights = self.loadings * _safe_reciprocal(self.deviations)
        intercepts, weights = (0.0 - (weights * self.means).sum(axis=1))[
            required
        ], weights[required]
        columns = columns + is_score * len(required)

        def densify_and_score(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in iter_chunks(batch, len(column_map)):
                    row_features, weekly_sums = _densify_histories(
                        *chunk, column_map, len(weights)
                    )
                    totals = sum(
                        weekly_sums[:, week] * weight
                        for week, weight in enumerate(weights.T)
                    )
                    yield to_list_array(
                        np.hstack([row_features, intercepts + totals]).take(
                            columns, axis=1
                        )
                    )

        ship_package(accounts.sparkSession)
        return arrow_udf(densify_and_score, "array<double>")(
            "weeks.week", "weeks.features", row_index
        )

    def _checked(self, histories: AccountHistories) -> AccountHistories:
        if histories.names != self.names:
            raise ValueError(
                "The components were fitted on other features, or on another order of them."
            )
        return histories


@dataclass(frozen=True)
class ScoredPanel(FeatureMatrix):
    """A feature matrix backed by sparse ``accounts`` from ``AccountHistories.by_split`` and fitted ``components``.

    Dense rows are tens of times larger, so densification is deferred until after row filtering, feature selection
    and any shuffle or write.
    """

    accounts: DataFrame
    components: PcaFit
    condition: Column

    @classmethod
    def of(
        cls,
        accounts: DataFrame,
        components: PcaFit,
        names: Sequence[str] | None = None,
        condition: Column | None = None,
    ) -> ScoredPanel:
        """Build a panel with the features in ``names`` (all by default), filtered by ``condition``."""
        names = (
            (*components.names, *components.score_names)
            if names is None
            else tuple(names)
        )
        condition = lit(True) if condition is None else condition
        entries = posexplode(
            arrays_zip(
                col("weeks.split").alias("split"), col("weeks.week").alias("week")
            )
        )
        rows = accounts.select("*", entries.alias("place", "entry")).withColumn(
            "week", col("entry.week")
        )
        rows = rows.where(col("entry.split").eqNullSafe(col("split")))
        features = components.values(rows, names, col("place")).alias("features")
        extra_columns = [
            column for column in accounts.columns if column not in (*KEY, "weeks")
        ]
        return cls(
            rows.select(*KEY, features, *extra_columns).where(condition),
            names,
            accounts,
            components,
            condition,
        )

    def where(self, condition: Column | str) -> FeatureMatrix:
        """Filter rows by ``condition``. Conditions that reference ``features`` require dense rows."""
        condition = expr(condition) if isinstance(condition, str) else condition
        if "features" in str(condition).lower():
            return FeatureMatrix(self.rows.where(condition), self.names)
        return replace(
            self, rows=self.rows.where(condition), condition=self.condition & condition
        )

    def select(self, names: Sequence[str]) -> ScoredPanel:
        """Select the features in ``names``, in the given order."""
        self.positions(names)
        return self.of(self.accounts, self.components, names, self.condition)

    def materialized(self) -> ScoredPanel:
        """Return the panel with ``accounts`` materialized for reuse by multiple consumers."""
        return self.of(
            materialize(self.accounts), self.components, self.names, self.condition
        )

    def join_weeks(self, weeks: DataFrame) -> DataFrame:
        """Join to a narrow DataFrame on ``acc_id`` and ``week``, shuffling each account only once."""
        target_weeks = weeks.withColumnRenamed("week", "wanted_week").hint(
            "shuffle_hash"
        )
        condition = self.condition & (col("week") == col("wanted_week"))
        joined = self.of(
            self._narrowed().join(target_weeks, "acc_id"),
            self.components,
            self.names,
            condition,
        )
        return joined.rows.drop("wanted_week")

    def stripped(self) -> ScoredPanel:
        """Return an equivalent panel with features outside ``names`` pruned from ``accounts`` and ``components``.

        A score whose source feature is pruned can no longer be derived, so it is precomputed and stored as a feature.
        """
        fit, selected = self.components, set(self.names)
        retained = [
            position for position, name in enumerate(fit.names) if name in selected
        ]
        orphan_scores = [
            score
            for name, score in zip(fit.names, fit.score_names)
            if score in selected and name not in selected
        ]
        position_map = {
            position: new_position for new_position, position in enumerate(retained)
        }
        new_positions = array_literal(
            [position_map.get(position) for position in range(len(fit.names))], "int"
        )
        scores = (
            fit.values(self.accounts, orphan_scores, lit(0))
            if orphan_scores
            else array_literal([], "double")
        )
        score_map = map_from_arrays(
            array_literal(
                range(len(retained), len(retained) + len(orphan_scores)), "int"
            ),
            col("scores"),
        )

        def remap_features(row: Column) -> Column:
            filtered = map_filter(
                row["features"], lambda position, _: new_positions[position].isNotNull()
            )
            return row.withField(
                "features",
                map_concat(
                    transform_keys(filtered, lambda i, _: new_positions[i]), score_map
                ),
            )

        accounts = self.accounts.withColumn("scores", scores).withColumn(
            "weeks", transform("weeks", remap_features)
        )
        arrays = fit.means, fit.deviations, fit.loadings, fit.eigenvalues
        padded = [
            np.concatenate(
                [array[retained], np.zeros((len(orphan_scores), *array.shape[1:]))]
            )
            for array in arrays
        ]
        components = PcaFit(
            (*[fit.names[position] for position in retained], *orphan_scores), *padded
        )
        return self.of(accounts.drop("scores"), components, self.names, self.condition)

    def _narrowed(self) -> DataFrame:
        """Return ``accounts`` pruned to the values required by the features and scores in ``names``."""
        selected = set(self.names)
        required_mask = [
            not selected.isdisjoint(pair)
            for pair in zip(self.components.names, self.components.score_names)
        ]
        if all(required_mask):
            return self.accounts
        is_required = array_literal(required_mask, "boolean")

        def prune_features(row: Column) -> Column:
            return row.withField(
                "features",
                map_filter(row["features"], lambda position, _: is_required[position]),
            )

        return self.accounts.withColumn("weeks", transform("weeks", prune_features))


def fit_components(histories: AccountHistories) -> PcaFit:
    """Standardise each feature's weekly values across all accounts and fit their first principal component."""
    means, covariances = _compute_moments(histories)
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
    scales = _safe_reciprocal(stddevs)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariances * scales[:, :, None] * scales[:, None, :]
    )
    loadings = np.array(
        [leading_eigenvector(*pair) for pair in zip(eigenvalues, eigenvectors)]
    ).reshape(means.shape)
    return PcaFit(histories.names, means, stddevs, loadings, eigenvalues[:, -1])


def leading_eigenvector(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray
) -> np.ndarray:
    """Return the unit vector in the leading eigenspace with the largest entry, breaking ties by earliest week.

    This resolves both sign ambiguity and tied eigenvalues. The unit vector in a subspace with the largest i-th
    entry is the normalised projection of the i-th axis onto it, so only the four projections need to be compared.
    """
    basis = eigenvectors[:, eigenvalues >= eigenvalues.max() - TIE_TOLERANCE]
    projection_norms = np.linalg.norm(basis, axis=1)
    week = int(np.argmax(projection_norms >= projection_norms.max() - TIE_TOLERANCE))
    return basis @ basis[week] / projection_norms[week]


def _compute_moments(histories: AccountHistories) -> tuple[np.ndarray, np.ndarray]:
    """Compute weekly means and population covariances per feature. Covariances of a constant week are exactly 0.

    Spark aggregates only the nonzero series, and the implicit zeros are added in closed form. Raises
    ``OverflowError`` if values are large enough to overflow the variance.
    """
    n_weeks = len(WEEK_COLUMNS)
    means = np.zeros((len(histories.names), n_weeks))
    covariances = np.zeros((len(histories.names), n_weeks, n_weeks))
    week_pairs = list(combinations_with_replacement(WEEK_COLUMNS, 2))
    summaries = (
        _build_weekly_series(histories)
        .groupBy("position")
        .agg(
            count("*").alias("n"),
            F.array(*map(avg, WEEK_COLUMNS)).alias("mean"),
            F.array(*map(F.min, WEEK_COLUMNS)).alias("low"),
            F.array(*map(F.max, WEEK_COLUMNS)).alias("high"),
            F.array(*[covar_pop(*pair) for pair in week_pairs]).alias("covariance"),
        )
        .collect()
    )
    n_accounts = sum(
        summary.n
        for summary in summaries
        if summary.position == _ACCOUNT_COUNT_POSITION
    )
    upper_indices = np.triu_indices(n_weeks)
    for position, n, *arrays in (
        summary for summary in summaries if summary.position != _ACCOUNT_COUNT_POSITION
    ):
        mean, minimum, maximum, upper_triangle = map(np.array, arrays)
        density = n / n_accounts
        covariance = np.zeros((n_weeks, n_weeks))
        covariance[upper_indices] = covariance[upper_indices[::-1]] = upper_triangle
        with np.errstate(over="ignore", invalid="ignore"):
            covariance = density * (covariance + (1 - density) * np.outer(mean, mean))
        if not np.isfinite(covariance).all():
            raise OverflowError(
                f"{histories.names[position]} has values too large for their variance to be computed."
            )
        has_variance = (minimum != maximum) | ((maximum != 0) & (n < n_accounts))
        means[position] = density * mean
        covariances[position] = np.where(
            np.outer(has_variance, has_variance), covariance, 0.0
        )
    return means, covariances


def _build_weekly_series(histories: AccountHistories) -> DataFrame:
    """Pivot weeks into columns, with one row per account and stored feature ``position``.

    Also emits one sentinel row per account so that accounts can be counted.
    """
    values_per_chunk = PORTION_VALUES

    def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_values = int(np.ptp(batch["features"].flatten().offsets.to_numpy()))
            rows_per_chunk = max(
                1, len(batch) * values_per_chunk // max(values_per_chunk, n_values)
            )
            for start in range(0, len(batch), rows_per_chunk):
                yield _build_series_batch(*batch.slice(start, rows_per_chunk).columns)

    ship_package(histories.rows.sparkSession)
    accounts = histories.rows.select(histories.ordered_weeks().alias("weeks")).select(
        "weeks.week", "weeks.features"
    )
    return accounts.mapInArrow(
        pivot_batches,
        ", ".join(["position int", *[f"{week} double" for week in WEEK_COLUMNS]]),
    )


def _build_series_batch(weeks: pa.Array, features: pa.Array) -> pa.RecordBatch:
    """Build one output batch for ``_build_weekly_series``, preserving account order within each feature."""
    n, (sizes, keys, values) = len(weeks), _entries(features)
    account_indices = np.repeat(np.arange(n), np.diff(weeks.offsets.to_numpy())).repeat(
        sizes
    )
    week_indices = (weeks.flatten().to_numpy().astype(int) - WEEKS[0]).repeat(sizes)
    series_keys, series_indices = np.unique(
        keys.astype(int) * n + account_indices, return_inverse=True
    )
    positions = np.append(series_keys // n, np.full(n, _ACCOUNT_COUNT_POSITION)).astype(
        np.int32
    )
    sums = np.bincount(
        week_indices * len(positions) + series_indices,
        values,
        len(WEEKS) * len(positions),
    )
    weekly_sums = sums.astype(float, copy=False).reshape(len(WEEKS), -1)
    return pa.record_batch([positions, *weekly_sums], ["position", *WEEK_COLUMNS])


def _entries(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of sparse rows into per-row sizes and concatenated keys and values."""
    maps = features.flatten()
    offsets = maps.offsets.to_numpy()
    keys, values = (
        array.to_numpy()[offsets[0] : offsets[-1]] for array in (maps.keys, maps.items)
    )
    return np.diff(offsets), keys, values


def _densify_histories(
    weeks: pa.Array,
    features: pa.Array,
    row_indices: pa.Array,
    column_map: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each history's dense row selected by ``row_indices``, and its weekly sums across splits.

    ``column_map`` maps feature positions to output columns.
    """
    n, lengths, (sizes, keys, values) = (
        len(row_indices),
        np.diff(weeks.offsets.to_numpy()),
        _entries(features),
    )
    rows = np.zeros((len(sizes), width + 1))
    rows[np.repeat(np.arange(len(sizes)), sizes), column_map[keys]] = values
    rows = rows[:, :width]
    starts = np.cumsum(lengths) - lengths
    week_indices = weeks.flatten().to_numpy() - WEEKS[0]
    weekly_sums = np.zeros((n, len(WEEKS), width))
    for i in range(lengths.max()):
        account_indices = np.flatnonzero(lengths > i)
        weekly_sums[account_indices, week_indices[starts[account_indices] + i]] += rows[
            starts[account_indices] + i
        ]
    return rows[starts + row_indices.to_numpy()], weekly_sums


def _lookup(feature_values: np.ndarray, position: Column) -> Column:
    return array_literal(feature_values.tolist(), "double")[position]


def _safe_reciprocal(stddevs: np.ndarray) -> np.ndarray:
    return np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)


def _zip_maps(maps: Sequence[Column]) -> Column:
    """Recursively zip maps by key into a single map of nested (``early``, ``late``) structs."""
    if len(maps) == 1:
        return maps[0]
    halves = _zip_maps(maps[: len(maps) // 2]), _zip_maps(maps[len(maps) // 2 :])
    return map_zip_with(
        *halves, lambda _, early, late: struct(early.alias("early"), late.alias("late"))
    )


def _compare_by_split(left: Column, right: Column) -> Column:
    return (left["split"] > right["split"]).cast("int") - (
        left["split"] < right["split"]
    ).cast("int")
