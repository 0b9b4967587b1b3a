"""A keyed permutation of 0 to n - 1 that any task can evaluate at any index, without a lookup table or a sort.

A Feistel network permutes the integers below the next power of four. Cycle-walking (Black and Rogaway, 2002) reapplies
it until the result is below n, which takes fewer than four steps on average.
"""

import hashlib
from collections.abc import Sequence

import numpy as np

_ROUNDS = 8


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class FeistelPermutation:
    """A pseudorandom permutation of `range(size)`, determined by `key`."""

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (_mix64(right ^ round_key) & mask)
        return (right << self._half_bits) | left

    def _walk(
        self, numbers: Sequence[int] | np.ndarray, round_keys: np.ndarray
    ) -> np.ndarray:
        values = np.array(numbers, np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only numbers below {self._size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def slots(self, numbers: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the permuted position of each value in `numbers`."""
        return self._walk(numbers, self._round_keys)

    def numbers(self, slots: Sequence[int] | np.ndarray) -> np.ndarray:
        """Invert the permutation, returning the original value for each position in `slots`."""
        return self._walk(slots, self._round_keys[::-1])
