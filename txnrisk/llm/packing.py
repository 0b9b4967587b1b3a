"""Pack numeric arrays into compressed binary columns to reduce shuffle size.

Each shuffled row adds about twenty bytes of overhead, more than the size of a token or a hash. Tasks therefore emit
one row per destination, with a whole array in each column.
"""

from collections.abc import Iterator

import numpy as np
import zstandard
from numpy.typing import DTypeLike


def pack(values: np.ndarray, level: int = 1) -> bytes:
    """Serialise an array to bytes and compress it at the given Zstandard level."""
    return zstandard.compress(values.tobytes(), level)


def unpack(packed: bytes, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of `pack` into an array of `dtype`."""
    return np.frombuffer(zstandard.decompress(packed), dtype)


def pack_deltas(values: np.ndarray) -> bytes:
    """Pack 64-bit integers with delta, zigzag and byte-plane encoding; smaller than `pack` when deltas are small."""
    deltas = np.diff(values, prepend=0)
    return pack(((deltas << 1) ^ (deltas >> 63)).view(np.uint8).reshape(-1, 8).T)


def unpack_steps(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_deltas` into the original array."""
    zigzag = (
        np.ascontiguousarray(unpack(packed, np.uint8).reshape(8, -1).T)
        .view(np.uint64)
        .ravel()
    )
    return np.cumsum((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with the indices at which it occurs, in ascending order."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    for indices in np.split(order, np.flatnonzero(np.diff(destinations[order])) + 1):
        if len(indices):
            yield int(destinations[indices[0]]), indices
