"""Deterministic, exact-size cross-validation folds and training samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from staycast.functions.targets import spend_bin
from staycast.operators.labels import ROW_KEY
from staycast.operators.ranking import SEED, shuffle_key, with_random_rank
from staycast.session import materialize

NUM_FOLDS = 5
# Spend sampling draws up to BIN_CAP rows per target bin, then keeps only targets below TARGET_CUTOFF.
BIN_CAP = 46
TARGET_CUTOFF = 40.0
CAP_SALTS = 256
# Matches the rows used to train or validate a fold's model.
IS_USED = "row_role IN ('train', 'valid')"


def assign_folds(
    df: DataFrame,
    keys: Sequence[str] = ROW_KEY,
    strata: Sequence[str] = (),
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``fold`` column. Within each stratum, fold sizes differ by at most one row."""
    ranked_df = with_random_rank(materialize(df), keys, strata, seed, "fold")
    return ranked_df.select(
        *df.columns, (col("rank") % folds).cast("int").alias("fold")
    )


def assign_account_folds(
    weekly_df: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign all weeks of an account to the same ``fold`` to prevent leakage between training and validation."""
    weekly_df = materialize(weekly_df)
    account_folds_df = assign_folds(
        weekly_df.select("acc_id").distinct(), ["acc_id"], folds=folds, seed=seed
    )
    return weekly_df.join(account_folds_df, "acc_id")


def undersample(
    df: DataFrame, group_by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add ``sample_size``, the smallest bucket's row count, and flag that many rows per bucket as ``in_sample``.

    If ``group_by`` is given, each group is balanced independently.
    """
    class_keys = [*group_by, "bucket"]
    min_class_size = F.min(count("*")).over(Window.partitionBy(*group_by))
    sizes_df = df.groupBy(*class_keys).agg(min_class_size.alias("sample_size"))
    ranked_df = with_random_rank(
        df, [*group_by, *ROW_KEY], class_keys, seed, "undersample"
    )
    # Safe to broadcast: at most eleven rows for each fold's training or validation set.
    joined_df = ranked_df.join(broadcast(sizes_df), class_keys)
    return joined_df.select(
        *df.columns,
        "sample_size",
        (col("rank") < col("sample_size")).alias("in_sample"),
    )


def with_target_bin(labelled: DataFrame) -> DataFrame:
    """Select the row keys and spend target, and add the ``target_bin``."""
    return labelled.select(
        *ROW_KEY,
        "total_amount_spent",
        spend_bin(col("total_amount_spent")).alias("target_bin"),
    )


def cap_bins(
    df: DataFrame,
    group_by: Sequence[str] = (),
    seed: int = SEED,
    cap: int = BIN_CAP,
    cutoff: float = TARGET_CUTOFF,
) -> DataFrame:
    """Flag up to ``cap`` rows per target bin as ``drawn``, and drawn rows below ``cutoff`` as ``in_sample``.

    The non-payer bin holds a third of the rows, so to limit skew each bin is first capped within ``CAP_SALTS``
    salted partitions. For small caps, Spark also applies the limit before the shuffle.
    """
    keys, sampled_df = [*group_by, *ROW_KEY], df
    sort_key = shuffle_key(keys, seed, "cap")
    for salt in ([pmod(sort_key, lit(CAP_SALTS))], []):
        window = Window.partitionBy(*group_by, "target_bin", *salt).orderBy(
            sort_key, *keys
        )
        sampled_df = sampled_df.withColumn("draw", row_number().over(window)).where(
            col("draw") <= cap
        )
    sampled_df = sampled_df.select(*keys, "draw")
    is_drawn = col("draw").isNotNull()
    in_sample = is_drawn & (col("total_amount_spent") < cutoff)
    return df.join(sampled_df, keys, "left").select(
        *df.columns, is_drawn.alias("drawn"), in_sample.alias("in_sample")
    )


def survival_training_sets(
    labelled: DataFrame,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    whole_accounts: bool = False,
) -> DataFrame:
    """Assign each row a ``row_role`` per fold: 'valid', 'train' (in the balanced sample) or 'unused'.

    Folds are stratified by class, or grouped by account if ``whole_accounts`` is set.
    """
    folds_df = _expand_folds(
        labelled.select(*ROW_KEY, "bucket"), ["bucket"], folds, seed, whole_accounts
    )
    role = (
        when(col("held_out"), "valid")
        .when(col("in_sample"), "train")
        .otherwise("unused")
    )
    return undersample(folds_df, ["fold", "held_out"], seed).select(
        "fold", *ROW_KEY, "bucket", role.alias("row_role")
    )


def spend_training_sets(
    labelled: DataFrame,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    whole_accounts: bool = False,
    cap: int = BIN_CAP,
    cutoff: float = TARGET_CUTOFF,
) -> DataFrame:
    """Assign each row a ``row_role`` per fold: 'valid', 'train', 'cut' (drawn, target >= ``cutoff``) or 'unused'."""
    folds_df = _expand_folds(with_target_bin(labelled), [], folds, seed, whole_accounts)
    sampled_df = cap_bins(folds_df, ["fold", "held_out"], seed, cap, cutoff)
    role = (
        when(col("held_out"), "valid")
        .when(col("in_sample"), "train")
        .when(col("drawn"), "cut")
    )
    return sampled_df.select(
        "fold",
        *ROW_KEY,
        "total_amount_spent",
        "target_bin",
        role.otherwise("unused").alias("row_role"),
    )


def _expand_folds(
    weekly_df: DataFrame,
    strata: Sequence[str],
    folds: int,
    seed: int,
    whole_accounts: bool,
) -> DataFrame:
    """Replicate each row per ``fold``, flagged ``held_out`` in its assigned fold. Held-out rows are sampled separately."""
    if whole_accounts:
        assigned_df = assign_account_folds(weekly_df, folds, seed)
    else:
        assigned_df = assign_folds(weekly_df, ROW_KEY, strata, folds, seed)
    materialized_df = materialize(assigned_df).withColumnRenamed("fold", "own_fold")
    exploded_df = materialized_df.withColumn(
        "fold", explode(sequence(lit(0), lit(folds - 1)))
    )
    return exploded_df.withColumn("held_out", col("fold") == col("own_fold")).drop(
        "own_fold"
    )
