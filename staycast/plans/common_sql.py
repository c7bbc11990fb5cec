"""Building blocks of the DuckDB statements in the ``*_sql`` modules.

Those statements say in plain SQL what the jobs beside them return, and the tests hold the jobs to them.
They share no code with the jobs, so that a mistake in one is unlikely to be in the other.
"""

WEEK = "(floor((day::BIGINT - 1) / 7.0) + 1)::INTEGER"


def nan_to_null(column: str) -> str:
    """The column as a double, with NaN as null."""
    return f"if(isnan({column}::DOUBLE), NULL, {column}::DOUBLE)"


def bucket(days: str) -> str:
    """The survival class of a number of days."""
    return f"(CASE WHEN {days} >= 64 THEN 64 ELSE greatest(1, 7 * (({days}) // 7)) END)::INTEGER"


def statistics(column: str, suffix: str = "") -> str:
    """The sum, mean, minimum and maximum of a column, named after it."""
    value = nan_to_null(column)
    return f"""
        coalesce(sum({value}), 0) AS {column}sum{suffix}, avg({value}) AS {column}mean{suffix},
        min({value}) AS {column}min{suffix}, max({value}) AS {column}max{suffix}"""


PANEL_ROWS = f"SELECT DISTINCT split, acc_id, {WEEK} AS week FROM activity_log WHERE day BETWEEN 1 AND 28"
TRAIN_ROWS = f"SELECT acc_id, week FROM ({PANEL_ROWS}) WHERE split = 'train'"
COMPLETE_LABELS = "SELECT * FROM account_labels WHERE survival_time IS NOT NULL AND NOT isnan(amount_spent)"

# The profit of an offer, from the forecast days and spend (tp, ap) and the actual ones (ta, aa).
PROFIT = """
    CASE WHEN tp + ap + ta + aa IS NULL THEN NULL WHEN tp = 64 THEN 0 ELSE
        CASE WHEN aa = 0 THEN 0 ELSE least(1, greatest(0, (ap / aa - 0.1) / 0.9)) END
        * CASE WHEN ta = 64 THEN 0 ELSE 30 * exp(-(tp - ta) * (tp - ta) / 450) END * aa - 0.3 * ap
    END"""
