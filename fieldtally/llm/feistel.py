"""A keyed pseudorandom permutation of ``range(size)`` that needs no lookup table or coordination."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from fieldtally.llm.batches import splitmix64_finalize


class FeistelPermutation:
    """A Feistel network over the smallest even bit width that covers ``size`` values.

    An out-of-range result is passed through the network again until it is back in range. This
    cycle-walking takes under four iterations on average (Black and Rogaway, "Ciphers with Arbitrary
    Finite Domains", 2002).
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._step_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indexes: np.ndarray) -> np.ndarray:
        return self._walk(indexes, self._step_keys)

    def backward(self, permuted_indexes: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indexes, self._step_keys[::-1])

    def _walk(self, indexes: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = indexes.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"only the numbers from 0 to {self._size - 1} are permuted"
            )
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ splitmix64_finalize(right ^ key) & mask
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
