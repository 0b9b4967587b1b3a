"""SentencePiece encoding and decoding, with long documents encoded in parallel across tasks.

A long text is split into chunks that are distributed across the cluster. Each yields a small transfer matrix, a
max-plus scan over those matrices determines the state at every chunk boundary, and each chunk is then backtraced
independently. A text that fits in one chunk is encoded in its input partition, without a shuffle.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from txnrisk.llm.corpus import DOC_KEY, Corpus
from txnrisk.llm.piece_lattice import Chunk, PieceLattice, find_best_states
from txnrisk.llm.texts import iter_texts
from txnrisk.operators.joins import join_lookup, salted_join
from txnrisk.scratch import materialize
from txnrisk.session import shuffle_partitions

CHUNK_CHARS = 32_768

_CHUNK_KEY = [*DOC_KEY, "chunk_no"]
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_SLICE_ROWS = 256


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into small slices, because token ids take more memory than their text."""
    return (
        batch[offset : offset + _SLICE_ROWS]
        for batch in batches
        for offset in range(0, len(batch), _SLICE_ROWS)
    )


def _with_lattice(
    batches: Iterator, model: bytes
) -> Iterator[tuple[PieceLattice, pa.Array | pa.RecordBatch]]:
    """Pair each batch with a lattice that is built once per task, and not at all for an empty partition."""
    if (first_batch := next(batches, None)) is not None:
        lattice = PieceLattice(model)
        yield from ((lattice, batch) for batch in chain([first_batch], batches))


def _split_into_chunks(
    long_docs: DataFrame, model: bytes, chunk_chars: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lattice, batch in _with_lattice(batches, model):
            for key, text in zip(
                batch.select(DOC_KEY).to_pylist(), iter_texts(batch["text"])
            ):
                chunks = enumerate(lattice.chunks(text, chunk_chars))
                yield pa.RecordBatch.from_pylist(
                    [
                        key | {"chunk_no": chunk_no, **chunk._asdict()}
                        for chunk_no, chunk in chunks
                    ]
                )

    @arrow_udf("array<array<double>>")
    def compute_transfer_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache the matrices: the most expensive case, a long run of one character, produces identical chunks.
        cached_transfer_matrix = lru_cache(4)(PieceLattice.transfer_matrix)
        for lattice, chunks in _with_lattice(batches, model):
            matrices = [
                cached_transfer_matrix(lattice, Chunk(**chunk.as_py())).tolist()
                for chunk in chunks
            ]
            yield pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    return (
        long_docs.mapInArrow(
            split_texts,
            "doc long, text_key long, chunk_no long, text string, start long, end long",
        )
        .repartition(shuffle_partitions(long_docs.sparkSession), *_CHUNK_KEY)
        .dropDuplicates(_CHUNK_KEY)
        .withColumn("matrix", compute_transfer_matrices(struct(*Chunk._fields)))
    )


def _states(chunks: DataFrame) -> DataFrame:
    """Compute the `entering` and `leaving` states of each chunk.

    Only a document's matrices, not its text, are shuffled to a single task.
    """

    @arrow_udf("array<int>")
    def scan_matrices(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_best_states([np.array(row["matrix"]) for row in rows.as_py()])
                for rows in documents
            ],
            _TOKEN_IDS_TYPE,
        )

    sorted_matrices = sort_array(collect_list(struct("chunk_no", "matrix")))
    states = col("states")
    chunk_no = col("chunk_no")
    return (
        chunks.groupBy(*DOC_KEY)
        .agg(sorted_matrices.alias("matrices"))
        .select(*DOC_KEY, scan_matrices("matrices").alias("states"))
        .withColumn("chunk_no", explode(sequence(lit(0), size(states) - 2)))
        .select(
            *DOC_KEY,
            chunk_no.cast("long"),
            states[chunk_no].alias("entering"),
            states[chunk_no + 1].alias("leaving"),
        )
    )


def _encode_long_texts(
    long_docs: DataFrame, model: bytes, chunk_chars: int
) -> DataFrame:
    @arrow_udf("array<int>")
    def backtrace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lattice, rows in _with_lattice(_slice_batches(batches), model):
            row_values = (row.as_py().values() for row in rows)
            paths = [
                lattice.backtrace(Chunk(*chunk), entry_state, exit_state)
                for *chunk, entry_state, exit_state in row_values
            ]
            yield pa.array(paths, _TOKEN_IDS_TYPE)

    chunks = materialize(_split_into_chunks(long_docs, model, chunk_chars))
    ids = backtrace(struct(*Chunk._fields, "entering", "leaving"))
    return (
        join_lookup(chunks.drop("matrix"), materialize(_states(chunks)), _CHUNK_KEY)
        .select(*DOC_KEY, struct("chunk_no", ids.alias("ids")).alias("part"))
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(flatten(sort_array(collect_list("part")).ids).alias("token_ids"))
    )


def _decode(processor: SentencePieceProcessor, ids: np.ndarray) -> str | None:
    if not len(ids):
        return ""
    return (
        processor.decode(ids)
        if ids.min() >= 0 and ids.max() < processor.vocab_size()
        else None
    )


def _encode_unchunked(text: Column, model: bytes, verify: bool) -> Column:
    @arrow_udf("token_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for texts in _slice_batches(batches):
            ids = list(map(processor.encode_as_numpy, iter_texts(texts)))
            round_trip_ok = [
                verify and _decode(processor, encoded) == original
                for encoded, original in zip(ids, iter_texts(texts))
            ]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, _TOKEN_IDS_TYPE), pa.array(round_trip_ok)],
                ["token_ids", "round_trip"],
            )

    return encode(text)


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    verify: bool = False,
) -> DataFrame:
    """Encode each full text into `token_ids` with a BPE or unigram model; a null or empty text has no tokens.

    Regardless of `chunk_chars`, a BPE model produces exactly the ids that SentencePiece returns for the unchunked text.
    A unigram model produces a highest-scoring segmentation, which matches SentencePiece's unless scores tie.
    With `verify`, each full id sequence is decoded, and `round_trip` indicates whether the result equals the input.

    Each row is encoded from its own text, regardless of length and even if its id is null or duplicated. Empty input
    returns no rows. Other columns pass through unless an output column has the same name.
    """
    model = Path(model_file).read_bytes()
    corpus = Corpus(docs)
    text = corpus["text"]
    output_columns = ["token_ids", "round_trip"] if verify else ["token_ids"]
    is_long = coalesce(octet_length(text) > chunk_chars, lit(False))
    long_docs = corpus.rows.filter(is_long)
    long_encoded = salted_join(
        long_docs,
        _encode_long_texts(
            long_docs.select(*DOC_KEY, text.alias("text")), model, chunk_chars
        ),
        DOC_KEY,
    )
    long_verified = (
        decode_pieces(long_encoded, model_file)
        .withColumn("round_trip", col("decoded") == text)
        .drop("decoded")
    )
    short_encoded = corpus.rows.filter(~is_long).withColumn(
        "encoded", _encode_unchunked(text, model, verify)
    )
    combined = short_encoded.select(*corpus.rows.columns, "encoded.*").unionByName(
        long_verified
    )
    return corpus.finish(combined, **{name: col(name) for name in output_columns})


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode `token_ids` into `decoded`, which is null if the array is null or contains a null or out-of-range id.

    Decoding returns the text as normalised by the model; in particular, U+2581 becomes a space. An empty array decodes
    to an empty string. Rows are decoded independently, and other columns pass through unless named `decoded`.
    """
    model = Path(model_file).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)

        def decode_row(token_ids: pa.ListScalar) -> str | None:
            has_no_nulls = token_ids.is_valid and not token_ids.values.null_count
            return (
                _decode(processor, token_ids.values.to_numpy())
                if has_no_nulls
                else None
            )

        for batch in _slice_batches(batches):
            yield pa.array(list(map(decode_row, batch)), pa.string())

    return df.withColumn("decoded", decode("token_ids"))
