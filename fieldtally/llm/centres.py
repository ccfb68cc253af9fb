"""Cluster centres for embeddings, so that filters operate on residuals instead of the shared component.

Real embeddings lie in a few narrow cones. Relative to the origin, all vectors in a cone match the same
filters. Relative to the cone's centre, they are spread in all directions (Andoni and Razenshteyn, 2015).
Centres only affect candidate generation; every match is still verified on the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Approximate minimum distance between a vector and its reference point, as a multiple of ``reach``.
_STANDOFF = 2.25
_PASSES = 3
_MIN_MEMBERS = 8
# The cosine of two unrelated directions rarely exceeds this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 4


@dataclass(frozen=True, eq=False)
class Centres:
    """``points`` holds the centres, origin first. ``reach`` is the maximum distance between matching unit vectors."""

    points: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, min_cosine: float) -> Centres:
        """Fit a centre to each group of unit vectors that share a direction from their current nearest centre.

        Multiple passes find nested clusters. No centre is added beyond the origin for uniformly
        distributed vectors, or for a cluster so tight that its members match anyway.
        """
        points = np.zeros((1, sample.shape[1]))
        max_distance = math.sqrt(max(2 - 2 * min_cosine, 1e-6))
        for _ in range(_PASSES):
            labels = _squared_distances(sample, points).argmin(axis=1)
            residuals = sample - points[labels]
            norms = np.linalg.norm(residuals, axis=1)
            directions = (residuals / np.maximum(norms, max_distance)[:, None]).astype(
                np.float32
            )
            is_similar = (
                directions @ directions.T
                >= _SIGNIFICANCE_THRESHOLD / math.sqrt(sample.shape[1])
            )
            is_similar &= labels[:, None] == labels
            n_neighbours = is_similar.sum(axis=1)
            is_unassigned = np.ones(len(sample), bool)
            n_previous = len(points)
            for leader in np.argsort(-n_neighbours, kind="stable")[
                : (n_neighbours >= _MIN_MEMBERS).sum()
            ]:
                if (
                    is_unassigned[leader]
                    and (members := is_similar[leader] & is_unassigned).sum()
                    >= _MIN_MEMBERS
                ):
                    centre = sample[members].mean(axis=0, keepdims=True)
                    is_unassigned &= ~members & (
                        _squared_distances(sample, centre)[:, 0] > norms**2
                    )
                    is_separated = (
                        _squared_distances(points, centre).min()
                        > (2 * max_distance) ** 2
                    )
                    if is_separated and _estimate_radii(centre)[0] > max_distance:
                        points = np.vstack([points, centre])
            if len(points) == n_previous:
                break
            labels = _squared_distances(sample, points).argmin(axis=1)
            points = np.vstack(
                [
                    points[0],
                    *(sample[labels == n].mean(axis=0) for n in np.unique(labels) if n),
                ]
            )
        return cls(points, max_distance)

    def widest_angles(self) -> np.ndarray:
        """Estimate the minimum cosine between residuals of matching vectors, for each centre except the origin."""
        return np.where(
            _estimate_radii(self.points[1:]) > 1.1 * _STANDOFF * self.reach, 0.9, 0.8
        )

    def views(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign unit vectors to centres and return the row indexes, centre ids and residuals.

        A vector is assigned to its nearest centre and to any whose cell boundary is within ``reach / 2``,
        so two matching vectors always share a centre. Very close to a centre, small distances would
        become wide angles, so the reference point is shifted towards the origin.
        """
        sq_distances = _squared_distances(vectors, self.points)
        gaps = np.sqrt(_squared_distances(self.points, self.points))[
            sq_distances.argmin(axis=1)
        ]
        rows, centre_ids = np.nonzero(
            sq_distances - sq_distances.min(axis=1, keepdims=True) <= self.reach * gaps
        )
        points = self.points[centre_ids]
        residuals = vectors[rows] - points
        shortfall = _STANDOFF * self.reach - np.linalg.norm(residuals, axis=1)
        shrinkage = np.clip(
            1.5 * shortfall / np.maximum(np.linalg.norm(points, axis=1), 1e-9), 0, 1
        )
        return rows, centre_ids, residuals + shrinkage[:, None] * points


def _estimate_radii(centres: np.ndarray) -> np.ndarray:
    """Estimate the typical distance of a cluster's unit vectors from their mean, for each centre."""
    return np.sqrt(np.maximum(1 - (centres**2).sum(axis=1), 0))


def _squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    sq_distances = (
        (vectors**2).sum(axis=1, keepdims=True)
        + (points**2).sum(axis=1)
        - 2 * vectors @ points.T
    )
    return np.maximum(sq_distances, 0)
