"""Spherical-cap filters built from a random product code.

Each codeword is a direction, and its filter matches the vectors in a spherical cap around it. Similar
vectors share caps, while others rarely do. A codeword concatenates one random subcodeword from each of
a few small codebooks, so a vector's filters can be listed without an exhaustive search (Becker, Ducas,
Gama and Laarhoven, "New directions in nearest neighbor searching with applications to lattice sieving", 2016).
"""

from __future__ import annotations

import math

import numpy as np

from fieldtally.llm.centres import Centres

_MAX_CODEBOOK_SIZE = 4096
# Shorter blocks have too few distinct directions, so short vectors are embedded in more dimensions.
_MIN_BLOCK_LENGTH = 16
_VECTOR_BATCH_SIZE = 512
_CENTRED_RECALL = 0.98


class ProductCode:
    """A product code sized so that each of ``n_vectors`` vectors has only a few random collisions.

    The cap threshold is calibrated so that a typical vector matches ``min_filters`` filters. For a
    vector with fewer matches, the threshold is lowered until it reaches that minimum.
    """

    def __init__(self, dimension: int, n_vectors: int, min_filters: int, seed: int):
        n_codewords = max(n_vectors, 1000) * min_filters**2 / 4
        n_blocks = max(2, math.ceil(math.log(n_codewords, _MAX_CODEBOOK_SIZE)))
        self._book_size = math.ceil(n_codewords ** (1 / n_blocks))
        self._min_filters = min_filters
        block_length = max(_MIN_BLOCK_LENGTH, math.ceil(dimension / n_blocks))

        rng = np.random.default_rng([seed, dimension])
        rotation = np.linalg.qr(rng.normal(size=(n_blocks * block_length, dimension)))[
            0
        ]
        codebooks = normalize_rows(
            rng.normal(size=(n_blocks, self._book_size, block_length))
        )
        self._books = (
            codebooks @ rotation.reshape(n_blocks, block_length, dimension)
        ).astype(np.float32)
        probes = normalize_rows(rng.normal(size=(256, dimension))).astype(np.float32)
        self.height = float(
            np.quantile(self._best(probes, min_filters)[1][:, -1], 0.75)
        )

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each unit vector, the ids of all codewords whose cap contains it."""
        vectors = vectors.astype(np.float32)
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        k = self._min_filters + 1
        return [
            ids
            for start in starts
            for ids in self._decode(vectors[start : start + _VECTOR_BATCH_SIZE], k)
        ]

    def recall_at(self, cosine: float) -> float:
        """Estimate the fraction of random pairs with this cosine similarity that share a filter."""
        vectors, others = normalize_rows(
            np.random.default_rng(0).normal(size=(2, 400, self._books.shape[2]))
        )
        orthogonal = normalize_rows(
            others - (others * vectors).sum(axis=1, keepdims=True) * vectors
        )
        pairs = zip(
            self.decode(vectors),
            self.decode(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal),
        )
        return float(
            np.mean([len(np.intersect1d(left, right)) > 0 for left, right in pairs])
        )

    def _decode(self, vectors: np.ndarray, k: int) -> list[np.ndarray]:
        codewords, scores = self._best(vectors, k)
        counts = np.maximum((scores >= self.height).sum(axis=1), self._min_filters)
        matches = [row[:count] for row, count in zip(codewords, counts)]
        truncated_rows = np.flatnonzero(counts == k)
        if len(truncated_rows):
            for row, full_matches in zip(
                truncated_rows, self._decode(vectors[truncated_rows], 3 * k)
            ):
                matches[row] = full_matches
        return matches

    def _best(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact ``k`` nearest codewords of each vector and their scores, best first."""
        codewords = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1), np.float32)
        for codebook in self._books:
            block_codewords, block_scores = _top_k(vectors @ codebook.T, k)
            # The pair of the i-th best prefix and j-th best subcodeword is dominated by i * j - 1 others.
            ranks = np.outer(
                np.arange(codewords.shape[1]) + 1,
                np.arange(block_codewords.shape[1]) + 1,
            )
            prefix_idx, suffix_idx = np.nonzero(ranks <= k)
            top_pairs, scores = _top_k(
                scores[:, prefix_idx] + block_scores[:, suffix_idx], k
            )
            codewords = (
                np.take_along_axis(codewords, prefix_idx[top_pairs], 1)
                * self._book_size
            )
            codewords += np.take_along_axis(block_codewords, suffix_idx[top_pairs], 1)
        return codewords, scores


class CentredFilters:
    """Spherical-cap filters around each of the `Centres`. The origin uses only the base code.

    Angles are wider relative to the other centres, so those use enough independent codes to maintain recall.
    """

    def __init__(self, centres: Centres, n_vectors: int, min_filters: int, seed: int):
        def build_code(code_id: int) -> ProductCode:
            return ProductCode(
                centres.points.shape[1], n_vectors, min_filters, seed + code_id
            )

        base_code, (cosines, cosine_idx) = build_code(0), np.unique(
            centres.widest_angles(), return_inverse=True
        )
        miss_rates = np.clip(
            [1 - base_code.recall_at(cosine) for cosine in cosines], 0.001, 0.99
        )
        self._centres = centres
        self._n_codes = np.append(
            1, np.ceil(math.log(1 - _CENTRED_RECALL) / np.log(miss_rates))[cosine_idx]
        )
        self._codes = [base_code, *map(build_code, range(1, int(self._n_codes.max())))]

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each unit vector, the ids of all caps that contain it."""
        rows, centre_ids, residuals = self._centres.views(vectors)
        caps = [[] for _ in vectors]
        for code_id, code in enumerate(self._codes):
            mask = self._n_codes[centre_ids] > code_id
            for row, centre_id, ids in zip(
                rows[mask],
                centre_ids[mask],
                code.decode(normalize_rows(residuals[mask])),
            ):
                caps[row].append(
                    (ids * len(self._codes) + code_id) * len(self._n_codes) + centre_id
                )
        return list(map(np.concatenate, caps))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of any magnitude in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    columns = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    columns = np.take_along_axis(
        columns, np.argsort(-np.take_along_axis(scores, columns, 1), axis=1), 1
    )
    return columns, np.take_along_axis(scores, columns, 1)
