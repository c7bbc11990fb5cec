"""Salted join for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# Number of salt buckets per join key.
NUM_SALTS = 256


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Join ``skewed`` to a lookup table with one or a few rows per ``join_key``.

    Each key's rows are distributed across ``NUM_SALTS`` buckets by hashing ``salt_columns``. Lookup rows are
    replicated only for the salts that occur for their key, which avoids needless copies for rare keys.
    """
    salted = skewed.withColumn("salt", pmod(F.hash(*salt_columns), lit(NUM_SALTS)))
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], how).drop("salt")
