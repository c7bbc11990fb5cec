"""DuckDB SQL for the weekly series and their principal components."""

from staycast.plans.panel_sql import ACTIVITY_MEASURE_CELLS, EXTENDED_CELLS, PANEL_CELLS


def _steps(
    cells_sql: str, key_columns: str = "acc_id", fit_condition: str = "true"
) -> str:
    """Build the ``moments``, ``standardized``, ``loadings`` and ``scores`` CTEs for a query of panel cells.

    Repeatedly squaring a covariance matrix converges to the projection onto its leading eigenvectors. The
    loading is the column of that projection with the largest diagonal entry. Squaring also amplifies rounding
    errors, so the means use compensated summation: the error in a plain mean can break a tie between eigenvalues.
    """
    return f"""
        WITH RECURSIVE series AS MATERIALIZED (
            SELECT {key_columns}, feature, w::INTEGER AS w, sum(if(week = w, feature_value, 0)) AS v
            FROM ({cells_sql}), range(1, 5) AS weeks(w) GROUP BY ALL
        ), means AS (
            SELECT feature, w, favg(v) AS week_mean FROM series WHERE {fit_condition} GROUP BY ALL
        ), moments AS MATERIALIZED (
            SELECT feature, w, week_mean, if(min(v) = max(v), 0, sqrt(favg((v - week_mean) ** 2))) AS week_stddev
            FROM series JOIN means USING (feature, w) WHERE {fit_condition} GROUP BY ALL
        ), standardized AS MATERIALIZED (
            SELECT {key_columns}, feature, list(if(week_stddev = 0, 0, (v - week_mean) / week_stddev) ORDER BY w) AS z
            FROM series JOIN moments USING (feature, w) GROUP BY ALL
        ), covariances AS MATERIALIZED (
            SELECT feature, [{", ".join(f"favg(z[{i}] * z[{j}])" for i in range(1, 5) for j in range(1, 5))}] AS c
            FROM standardized WHERE {fit_condition} GROUP BY feature
        ), powers(feature, m, previous) AS (
            SELECT feature, [c[n + 1] + (n % 5 = 0)::DOUBLE FOR n IN range(16)], c FROM covariances
            UNION ALL
            SELECT feature, [
                list_sum([m[n // 4 * 4 + k + 1] * m[k * 4 + n % 4 + 1] FOR k IN range(4)]) / list_dot_product(m, m)
                FOR n IN range(16)], m
            FROM powers WHERE list_distance(m, previous) > 1e-8
        ), leading_columns AS (
            SELECT feature, arg_min(m[i * 4 + 1:i * 4 + 4], i) AS u FROM powers, range(4) AS columns(i)
            WHERE list_distance(m, previous) <= 1e-8 AND m[i * 5 + 1] >= greatest(m[1], m[6], m[11], m[16]) - 1e-9
            GROUP BY feature
        ), loadings AS MATERIALIZED (
            SELECT feature, [entry / sqrt(list_dot_product(u, u)) FOR entry IN u] AS loading FROM leading_columns
        ), scores AS (
            SELECT {key_columns}, feature, list_dot_product(z, loading) AS score
            FROM standardized JOIN loadings USING (feature)
        )"""


WEEK_PIVOT = f"""
    FROM (
        SELECT acc_id, feature,
            sum(if(week = 1, feature_value, 0)) AS week1, sum(if(week = 2, feature_value, 0)) AS week2,
            sum(if(week = 3, feature_value, 0)) AS week3, sum(if(week = 4, feature_value, 0)) AS week4
        FROM ({PANEL_CELLS}) GROUP BY ALL
    ) WHERE week1 <> 0 OR week2 <> 0 OR week3 <> 0 OR week4 <> 0"""

STANDARDIZED_WEEKS = f"""
    {_steps(ACTIVITY_MEASURE_CELLS)}
    SELECT acc_id, feature, z[1] AS z1, z[2] AS z2, z[3] AS z3, z[4] AS z4 FROM standardized"""

COMPONENT_LOADINGS = f"""
    {_steps(EXTENDED_CELLS)}
    SELECT feature, w AS week, week_mean, week_stddev, loading[w] AS loading, eigenvalue
    FROM moments JOIN loadings USING (feature)
    JOIN (SELECT feature, var_pop(score) AS eigenvalue FROM scores GROUP BY feature) USING (feature)"""

COMPONENT_SCORES = f"{_steps(EXTENDED_CELLS)} SELECT acc_id, 'pca_' || feature AS feature, score FROM scores"

TRAIN_FITTED_SCORES = f"""
    {_steps(ACTIVITY_MEASURE_CELLS, "split, acc_id", "split = 'train'")}
    SELECT split, acc_id, 'pca_' || feature AS feature, score FROM scores"""
