"""Executor-side helpers for splitting individual texts into words and character n-grams."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = re.compile(rb"\s")
_BLOCK_SIZE = 1 << 20
# Fibonacci hashing: an odd multiplier near 2^32 / golden ratio spreads similar inputs across the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8(texts))


def iter_word_blocks(text: bytes, width: int) -> Iterator[tuple[int, list[bytes]]]:
    """Split `text` on ASCII whitespace in blocks of about 1 MiB, yielding (first word position, words) for each.

    Blocks overlap so that every window of `width` words is contained in exactly one block.
    """
    start, position, words = 0, 0, []
    while start < len(text):
        separator = _SPACE.search(text, start + _BLOCK_SIZE)
        end = separator.end() if separator else len(text)
        n_consumed = max(0, len(words) - width + 1)
        position = position + n_consumed
        words = words[n_consumed:] + text[start:end].split()
        yield position, words
        start = end


def to_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased text, padded with one space on each side."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)


def hash_ngrams(
    code_points: np.ndarray, orders: range, bits: int
) -> Iterator[np.ndarray]:
    """Hash every n-gram of the given `orders` to a value below 2^`bits`, yielding arrays of bounded size."""
    for start in range(0, len(code_points), _BLOCK_SIZE):
        block = code_points[start : start + _BLOCK_SIZE + orders[-1] - 1]
        hashes = np.ones(len(block) + 1, np.uint32)
        for order in range(1, orders[-1] + 1):
            hashes = (hashes[:-1] + block[order - 1 :]) * _HASH_MULTIPLIER
            if order in orders:
                yield (hashes[:_BLOCK_SIZE] >> (32 - bits)).astype(np.intp)
