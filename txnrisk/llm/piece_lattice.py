"""Segment each chunk of a long text independently of its neighbours.

The state at a chunk boundary is the piece that covers the first character after it. A chunk's transfer matrix holds,
for each pair of entry and exit states, the weight of segmenting the text between them. Matrices compose in the
max-plus algebra, and the maximum-weight path through their product is the segmentation of the whole text.

For a unigram model, a weight is the maximum sum of piece scores. BPE has no such objective, but a piece sequence is a
valid BPE output if and only if every adjacent pair is the BPE output for its own text (Berglund and van der Merwe,
2023). A weight is therefore finite only if the BPE output starts and ends with the two states, which leaves the true
segmentation as the only feasible path.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# Protobuf fields that, when appended to a model, disable its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"
_UNKNOWN_PENALTY = 10.0
_SEARCHED_CHARS = 512

Span = tuple[int, int]


class Chunk(NamedTuple):
    """A chunk of normalised text spanning `start` to `end`; the rest of `text` overlaps the adjacent chunks."""

    text: str
    start: int
    end: int


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compose the transfer matrices of two adjacent text spans."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each chunk boundary on the maximum-weight path.

    Uses a tree scan: the up-sweep multiplies matrices and the down-sweep selects states.
    """
    if len(matrices) == 1:
        if not np.isfinite(matrices[0][0, 0]):
            raise ValueError("no segmentation runs through all chunks")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_states(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + outer_states[len(pairs) :]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True


class PieceLattice:
    """Computes transfer matrices and backtraces for a unigram or BPE model."""

    def __init__(self, model: bytes) -> None:
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        raw_processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        special_checks = (
            raw_processor.is_control,
            raw_processor.is_unknown,
            raw_processor.is_byte,
            raw_processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(raw_processor.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        self._ids = {
            raw_processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids
        }
        self._reach = max(map(len, self._ids))
        self._scores, self._lengths = np.zeros((2, raw_processor.vocab_size()))
        self._scores[normal_ids] = list(map(raw_processor.get_score, normal_ids))
        self._lengths[normal_ids] = list(map(len, self._ids))
        self._unknown_id, self._unknown_score = (
            raw_processor.unk_id(),
            self._scores.min() - _UNKNOWN_PENALTY,
        )
        self._is_unigram = _is_unigram(raw_processor)
        self._encode = lru_cache(self._reach**2 + 16)(raw_processor.encode_as_numpy)

    def chunks(self, text: str, chunk_chars: int) -> Iterator[Chunk]:
        """Normalise a text and split it into chunks long enough that no piece touches both boundaries."""
        text = self._normalize(text)
        chunk_size = max(chunk_chars, 2 * self._reach)
        for start in range(0, max(1, len(text)), chunk_size):
            offset = max(0, start - self._reach)
            end = min(len(text), start + chunk_size)
            yield Chunk(text[offset : end + self._reach], start - offset, end - offset)

    def _states(self, text: str, boundary: int) -> list[Span]:
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(0, boundary + 1 - self._reach), boundary + 1)
            for end in range(boundary + 1, min(len(text), start + self._reach) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def _piece_ids(self, piece: str) -> np.ndarray:
        return (
            np.array([self._ids[piece]], np.int32)
            if piece in self._ids
            else self._encode(piece)
        )

    def _path(self, text: str, entry_span: Span, exit_span: Span) -> np.ndarray | None:
        """Return the token ids from `entry_span` up to but excluding `exit_span`, or None if the path is infeasible."""
        head, tail = (
            self._piece_ids(text[start:end]) for start, end in (entry_span, exit_span)
        )
        if self._is_unigram:
            ids = np.concatenate(
                [head, self._encode(text[entry_span[1] : exit_span[0]]), tail]
            )
            ids = ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]
        else:
            ids = self._encode(text[entry_span[0] : exit_span[1]])
            if not np.array_equal(ids[: len(head)], head) or not np.array_equal(
                ids[len(ids) - len(tail) :], tail
            ):
                return None
        return ids[: len(ids) - len(tail)]

    def _weight(self, text: str, entry_span: Span, exit_span: Span) -> float:
        if (ids := self._path(text, entry_span, exit_span)) is None:
            return -np.inf
        if not self._is_unigram:
            return -len(ids)
        unknown_chars = exit_span[0] - entry_span[0] - self._lengths[ids].sum()
        return self._scores[ids].sum() + unknown_chars * self._unknown_score

    def _weights(
        self, text: str, entry_spans: list[Span], exit_spans: list[Span]
    ) -> np.ndarray:
        return np.array(
            [
                [self._weight(text, entry_span, exit_span) for exit_span in exit_spans]
                for entry_span in entry_spans
            ],
            float,
        )

    def _sure_boundary(self, text: str, positions: range) -> int | None:
        """Return the first of `positions` that no piece spans (a guaranteed token boundary), or None."""
        return next(
            (
                pos
                for pos in positions
                if all(start == pos for start, _ in self._states(text, pos))
            ),
            None,
        )

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the chunk's transfer matrix up to an additive constant.

        Text between two guaranteed token boundaries has the same weight on every path, so it is skipped.
        """
        text = chunk.text
        interior = range(chunk.start + self._reach, chunk.end - self._reach)
        entry_spans = self._states(text, chunk.start)
        exit_spans = self._states(text, chunk.end)
        first, last = (
            self._sure_boundary(text, positions[:_SEARCHED_CHARS])
            for positions in (interior, interior[::-1])
        )
        if first is None or last is None:
            return self._weights(text, entry_spans, exit_spans)
        head = self._weights(text, entry_spans, [(first, first)])
        tail = self._weights(text, [(last, last)], exit_spans)
        return max_plus_product(head, tail)

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> np.ndarray:
        """Return a chunk's token ids, given the indices of its entry and exit states."""
        text = chunk.text
        return self._path(
            text,
            self._states(text, chunk.start)[entry_state],
            self._states(text, chunk.end)[exit_state],
        )
