"""Test product quantization against brute-force k-means, which compares every subvector with every centroid."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import jobs, jobs_sql
from staycast.llm.ball_kmeans import assign, reassign
from staycast.llm.vector_codes import (
    QuantizerConfig,
    compress_vectors,
    with_label_errors,
)
from staycast.sources.tables import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import sort_rows, run_corpus_sql, collect_sorted_tuples

# Use a small coordinate range so that distance ties and duplicate centroids are common.
POINTS_STRATEGY = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=1, max_size=20
)


def make_embeddings_df(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *[f"'theirs' AS {name}" for name in ("code", "error", "components", "group")],
    )


def find_nearest_centroid(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_quantize(rows, quantizer):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = math.ceil(max(len(row[1]) for row in valid_rows) / quantizer.parts)
    codebooks = []
    assignments = []
    for start in range(0, width * quantizer.parts, width):
        subvectors = [
            (vector[start : start + width] + [0] * width)[:width]
            for _, vector, _ in valid_rows
        ]
        centroids = subvectors[: quantizer.entries]
        for _ in range(quantizer.rounds):
            cluster_ids = [
                find_nearest_centroid(point, centroids)[1] for point in subvectors
            ]
            clusters = [
                [
                    point
                    for point, cluster_id in zip(subvectors, cluster_ids)
                    if cluster_id == i
                ]
                for i in range(len(centroids))
            ]
            centroids = [
                [sum(coords) // len(cluster) for coords in zip(*cluster)] or previous
                for cluster, previous in zip(clusters, centroids)
            ]
        codebooks.append(centroids)
        assignments.append(
            [find_nearest_centroid(point, centroids) for point in subvectors]
        )
    encoded = [tuple(zip(*row_assignments)) for row_assignments in zip(*assignments)]
    return codebooks, [
        (row[0], row[2], bytes(code), sum(errors))
        for row, (errors, code) in zip(valid_rows, encoded)
    ]


@settings(deadline=None)
@given(POINTS_STRATEGY, POINTS_STRATEGY, st.randoms())
def test_ball_kmeans_finds_nearest_centroid_from_any_initial_assignment(
    points, centroids, rng
):
    cluster_ids = np.array([rng.randrange(len(centroids)) for _ in points])
    for result in (
        assign(np.array(points), np.array(centroids)),
        reassign(np.array(points), np.array(centroids), cluster_ids),
    ):
        assert list(zip(result.distances, result.nearest)) == [
            find_nearest_centroid(point, centroids) for point in points
        ]


def test_reassign_prunes_comparisons_in_stable_and_annular_regions():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (64, 4))
    points = rng.integers(-100, 100, (5_000, 4))
    assert reassign(centroids, centroids, np.arange(64)).n_compared == 64
    initial = assign(points, centroids)
    assert (
        reassign(
            points, centroids + rng.integers(-5, 5, (64, 4)), initial.nearest
        ).n_compared
        < initial.n_compared / 4
    )


@pytest.mark.parametrize(
    "quantizer",
    [
        QuantizerConfig(parts=3, entries=5, rounds=3),
        QuantizerConfig(parts=2, entries=256),
    ],
)
def test_codes_match_reference_kmeans_on_edge_cases(spark, quantizer):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-9, 9) / 512 for _ in range(6)], vec_id % 3 or None)
        for vec_id in range(120)
    ]
    invalid_rows = [
        (-1, None, 1),
        (-2, [None] * 6, 1),
        (-3, [math.nan] * 6, 2),
        (-4, [0.0, -math.inf], 2),
    ]
    edge_cases = [
        (None, [0.5] * 6, None),
        (-5, [], 1),
        (200, [-0.001] * 7, 7),
        rows[0],
        (1, rows[0][1], 1),
        (300, [1e5], 2),
    ]
    codebooks, expected = reference_quantize(
        rows + invalid_rows + edge_cases, quantizer
    )
    result = compress_vectors(
        make_embeddings_df(spark, rows + invalid_rows + edge_cases), quantizer
    )
    assert result.codebooks.tolist() == codebooks

    label_errors = Counter()
    for _, label, _, error in expected:
        label_errors[label] += error
    assert collect_sorted_tuples(with_label_errors(result.rows)) == sort_rows(
        (*row, label_errors[row[1]]) for row in expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)]], ids=["no rows", "no usable rows"]
)
def test_returns_no_codes_without_valid_vectors(spark, rows):
    result = compress_vectors(make_embeddings_df(spark, rows))
    assert result.codebooks.size == 0 and with_label_errors(result.rows).isEmpty()


def test_raises_if_quantization_error_could_overflow_int64(spark):
    with pytest.raises(OverflowError, match="too large"):
        compress_vectors(make_embeddings_df(spark, [(1, [-1e30], 1)]))


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(jobs_sql.VECTOR_CODES_SQL, sample_dir, "embeddings")
    assert_same_rows(jobs.vector_codes(spark, sample_dir).toArrow(), expected)
