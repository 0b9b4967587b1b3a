"""Cross-document substring deduplication using Rabin-Karp hashes of fixed-length word windows.

Every window is hashed and shuffled by hash. Occurrences outside the earliest document for a hash are then shuffled
by document and merged into maximal spans. The bucket count scales with the input size to keep partitions small.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from txnrisk.llm import spans
from txnrisk.llm.corpus import Corpus
from txnrisk.llm.packing import (
    group_by_destination,
    pack,
    pack_deltas,
    unpack,
    unpack_steps,
)
from txnrisk.llm.texts import iter_utf8, iter_word_blocks
from txnrisk.operators.joins import join_lookup
from txnrisk.scratch import materialize
from txnrisk.session import core_count

WINDOW_WORDS = 13

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Sentinel hash for a window already identified as a duplicate.
_KNOWN_REPEAT = 0
_WINDOWS_PER_BLOCK = 1 << 20
_TEXT_BYTES_PER_BUCKET = 12 << 20
# Maximum buckets a block is split into per shuffle stage. More would leave too few windows in each packed row.
_FAN_OUT = 4096
_PACKED = "bucket int, hash binary, doc binary, version binary, start binary"


class _Windows(NamedTuple):
    """Parallel arrays with one entry per window. `version` distinguishes texts that share an id."""

    hash: np.ndarray
    doc: np.ndarray
    version: np.ndarray
    start: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*chunks)))

    def repeats(self) -> np.ndarray:
        """Return a boolean mask of windows that are known duplicates or whose hash occurs in an earlier document."""
        order = np.argsort(self.hash)
        is_group_start = np.concatenate([[True], np.diff(self.hash[order]) != 0])
        docs = self.doc[order]
        earliest_docs = np.minimum.reduceat(docs, np.flatnonzero(is_group_start))
        is_duplicate = self.hash == _KNOWN_REPEAT
        is_duplicate[order[docs > earliest_docs[np.cumsum(is_group_start) - 1]]] = True
        return is_duplicate

    def buckets(self, count: int) -> np.ndarray:
        """Assign each window to one of `count` buckets.

        Known duplicates are partitioned by document and the rest by hash, to avoid skew from common passages.
        """
        doc_hash = (self.doc + self.version).view(np.uint64) * np.uint64(_BASE)
        return (np.where(self.hash == _KNOWN_REPEAT, doc_hash, self.hash) >> 24) % count


Batches = Iterator[pa.RecordBatch]
Producer = Callable[[Batches], Iterator[_Windows]]


def compute_rolling_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2^64 of each window of `width` words, using prefix sums of word hashes."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    powers, inverse_powers = (
        np.cumprod(np.full(len(words), base, np.uint64))
        for base in (_BASE, _BASE_INVERSE)
    )
    prefix_sums = np.cumsum(word_hashes * inverse_powers)
    window_sums = prefix_sums[width - 1 :].copy()
    window_sums[1:] -= prefix_sums[:-width]
    return np.maximum(window_sums * powers[width - 1 :], _KNOWN_REPEAT + 1)


def _batch_windows(chunks: Iterable[_Windows], windows: float) -> Iterator[_Windows]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk.hash)) >= windows:
            block = _Windows.joined(buffer)
            buffer = []
            size = 0
            yield block
    if size:
        block, buffer = _Windows.joined(buffer), []
        yield block


def _hash_windows(batches: Batches, width: int) -> Iterator[_Windows]:
    seen = set()
    for batch in batches:
        for doc, version, text in zip(
            batch["doc"].tolist(), batch["version"].tolist(), iter_utf8(batch["text"])
        ):
            for position, words in (
                () if (doc, version) in seen else iter_word_blocks(text, width)
            ):
                count = len(hashes := compute_rolling_hashes(words, width))
                yield _Windows(
                    hashes,
                    np.full(count, doc),
                    np.full(count, version),
                    position + np.arange(count),
                )
            seen.add((doc, version))


def _generate_windows(batches: Batches, width: int) -> Iterator[_Windows]:
    """Yield a partition's windows in blocks, marking the duplicates within each block."""
    for block in _batch_windows(_hash_windows(batches, width), _WINDOWS_PER_BLOCK):
        block.hash[block.repeats()] = _KNOWN_REPEAT
        yield block


def _unpack_windows(
    batches: Batches, windows: float = _WINDOWS_PER_BLOCK
) -> Iterator[_Windows]:
    rows = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.select(_Windows._fields))
    )
    chunks = (
        _Windows(unpack(hashes, np.uint64), *map(unpack_steps, delta_columns))
        for hashes, *delta_columns in rows
    )
    return _batch_windows(chunks, windows)


def _find_duplicates_in_bucket(batches: Batches) -> Iterator[_Windows]:
    for bucket in _unpack_windows(batches, math.inf):
        is_duplicate = bucket.repeats()
        bucket.hash[is_duplicate] = _KNOWN_REPEAT
        if is_duplicate.any():
            yield _Windows(*(column[is_duplicate] for column in bucket))


def _merge_spans_in_bucket(batches: Batches, width: int) -> Batches:
    for bucket in _unpack_windows(batches, math.inf):
        order = np.lexsort((bucket.start, bucket.version, bucket.doc))
        docs = bucket.doc[order]
        versions = bucket.version[order]
        starts = bucket.start[order].astype(np.int32)
        is_doc_start = np.append(
            True, (docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1])
        )
        is_span_start = is_doc_start | np.append(True, np.diff(starts) > width)
        bounds = [starts[is_span_start], starts[np.roll(is_span_start, -1)] + width]
        offsets = np.flatnonzero(np.append(is_doc_start[is_span_start], True)).astype(
            np.int32
        )
        doc_spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )
        yield pa.record_batch(
            {
                "doc": docs[is_doc_start],
                "version": versions[is_doc_start],
                "spans": doc_spans,
            }
        )


def _pack_for_shuffle(
    batches: Batches, produce: Producer, buckets: int, stride: int
) -> Batches:
    """Pack each block into one row per group of `stride` buckets. The partition id picks the bucket within a group."""
    bucket_offset = TaskContext.get().partitionId() % stride
    for block in produce(batches):
        rows = [
            (
                group * stride + bucket_offset,
                pack(block.hash[indices]),
                *(pack_deltas(column[indices]) for column in block[1:]),
            )
            for group, indices in group_by_destination(block.buckets(buckets) // stride)
        ]
        bucket_ids, *columns = zip(*rows)
        yield pa.record_batch(
            [pa.array(bucket_ids, pa.int32()), *map(pa.array, columns)],
            ["bucket", *_Windows._fields],
        )


def _shuffle_windows(rows: DataFrame, produce: Producer, buckets: int) -> DataFrame:
    """Shuffle the windows from `produce` into one partition per bucket, in stages if `buckets` exceeds `_FAN_OUT`."""
    strides = [1]
    while strides[0] * _FAN_OUT < buckets:
        strides.insert(0, strides[0] * _FAN_OUT)
    buckets += -buckets % strides[0]
    for stride in strides:
        pack_partition = partial(
            _pack_for_shuffle, produce=produce, buckets=buckets, stride=stride
        )
        rows = rows.mapInArrow(pack_partition, _PACKED).repartitionById(
            buckets, "bucket"
        )
        produce = _unpack_windows
    return rows


def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    text_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        core_count(texts.sparkSession), math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)
    )
    windows_by_hash = _shuffle_windows(
        texts, partial(_generate_windows, width=width), buckets
    )
    return _shuffle_windows(
        windows_by_hash, _find_duplicates_in_bucket, buckets
    ).mapInArrow(
        partial(_merge_spans_in_bucket, width=width),
        "doc long, version long, spans array<struct<start: int, end: int>>",
    )


def _text_version(corpus: Corpus) -> Column:
    """Return the secondary join key that distinguishes texts with the same id, or a constant if ids are unique."""
    ids_are_unique = (
        corpus.rows.groupBy("doc").count().filter(col("count") > 1).isEmpty()
    )
    return lit(0).cast("long") if ids_are_unique else col("text_key")


def dedupe_substrings(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every window of `width` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and matched exactly. Duplicates are detected on the original input;
    repetition within a document or between rows with the same id does not count. Adds `n_words`, `n_removed` and
    `removed_spans`, all relative to the input text. Null text stays null and has zero words, and texts shorter than
    one window are unchanged. Windows are compared by 64-bit hash, so with N windows each has a false positive
    probability of about N / 2^64.

    Texts are never truncated. Null ids sort last, and duplicate rows get the same result. Empty input returns no
    rows, and other columns pass through unless overwritten by an output column of the same name.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    corpus = Corpus(docs)
    text, spans_col = corpus["text"], col("spans")
    rows = corpus.rows.withColumn("version", _text_version(corpus))
    duplicate_spans = materialize(
        _find_duplicate_spans(rows.select("doc", "version", text.alias("text")), width)
    )
    return corpus.finish(
        join_lookup(rows, duplicate_spans, ["doc", "version"], "left"),
        text=spans.remove_spans(text, spans_col, spans.WHITE_SPACE),
        n_words=F.size(spans.words(text, spans.WHITE_SPACE)).cast("long"),
        n_removed=spans.count_covered_words(spans_col),
        removed_spans=spans.empty_spans_if_null(spans_col),
    )
