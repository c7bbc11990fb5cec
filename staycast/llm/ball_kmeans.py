"""The assignment step of ball k-means, in exact integer arithmetic (Xia et al., "Ball k-means", 2020).

A centroid (a row of ``entries``) and its assigned points form a ball whose radius is the distance to the farthest
point. Points can only move to a neighbour: a centroid within twice that radius. The midpoints to the neighbours
divide the ball into a stable region, whose points need no comparisons, and annuli: a point in the n-th annulus is
compared with only the n nearest neighbours. All distances are squared, so the factor of two becomes four.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max


class Assignment(NamedTuple):
    """Each point's nearest centroid (lowest index on ties) and squared distance, plus the total comparison count."""

    nearest: np.ndarray
    distances: np.ndarray
    n_compared: int


def assign(points: np.ndarray, entries: np.ndarray) -> Assignment:
    """Compute the initial assignment by comparing every point with every centroid, as no balls exist yet."""
    nearest = (_squared_norms(entries) - 2 * points @ entries.T).argmin(axis=1)
    return Assignment(
        nearest, _squared_norms(points - entries[nearest]), len(points) * len(entries)
    )


def reassign(points: np.ndarray, entries: np.ndarray, balls: np.ndarray) -> Assignment:
    """Reassign points after a centroid update. ``balls`` holds each point's previous centroid index.

    Radii are computed from the given points only, which is exact for them and tighter than using global radii.
    """
    assigned_dists = _squared_norms(points - entries[balls])
    radii = np.zeros(len(entries), np.int64)
    np.maximum.at(radii, balls, assigned_dists)
    centroid_dists = _squared_norms(entries[:, None] - entries)
    centroid_dists[
        (centroid_dists > 4 * radii[:, None]) | np.eye(len(entries), dtype=bool)
    ] = _MAX_DISTANCE
    neighbour_order = np.argsort(centroid_dists, axis=1)

    nearest = balls.astype(np.int64)
    distances = assigned_dists.copy()
    n_compared = len(points)
    active = np.arange(len(points))
    for neighbours, bounds in zip(
        neighbour_order.T, np.take_along_axis(centroid_dists, neighbour_order, axis=1).T
    ):
        # A point on the boundary may tie with the neighbour, so it stays active.
        active = active[4 * assigned_dists[active] >= bounds[balls[active]]]
        if not len(active):
            break
        candidates = neighbours[balls[active]]
        best_dists = distances[active]
        candidate_dists = _squared_norms(
            points.take(active, axis=0) - entries.take(candidates, axis=0)
        )
        is_better = (candidate_dists < best_dists) | (candidate_dists == best_dists) & (
            candidates < nearest[active]
        )
        nearest[active[is_better]], distances[active[is_better]] = (
            candidates[is_better],
            candidate_dists[is_better],
        )
        n_compared += len(active)
    return Assignment(nearest, distances, n_compared)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
