"""Export a corpus as binary token shards, pre-shuffled into training order.

Documents are concatenated in id order, each followed by an EOS token, and the resulting token stream is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, its position in training order. Each range
of slots is stored as one file of little-endian token ids with a fixed stride, so a trainer can read the files
sequentially and resume from any slot with a single seek.
"""

import base64
import hashlib
import re
import secrets
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import folders
from txnrisk.functions.numbers import zero_if_null
from txnrisk.llm import files
from txnrisk.llm.corpus import DOC_KEY, Corpus, sort_key_to_id
from txnrisk.llm.packing import group_by_destination, pack, unpack
from txnrisk.llm.permutation import FeistelPermutation
from txnrisk.llm.texts import iter_texts
from txnrisk.operators.ordered import before, with_running_aggregates
from txnrisk.scratch import ScratchSpace

# Pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunks of up to 50,000 characters, ending on a word boundary where possible.
# The tokenizer's own splitter overflows on very long unbroken runs.
_TEXT_CHUNK_PATTERN = re.compile(
    r".{1,50000}\Z|.{0,49999}\S(?=[ \n])|.{50000}", re.DOTALL
)
_TOKENS_PER_READ = 1 << 20
_TOKENS_PER_TASK = 1 << 23
# Lower levels miss the short matches from repeated words, making the compressed token ids about 25% larger.
_COMPRESSION_LEVEL = 5


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot, stored alongside the shards as `layout.json`."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the layout of the completed shards in `folder`."""
        return cls(**folders.read_json(spark, f"{folder}/layout.json"))

    @property
    def n_sequences(self) -> int:
        """Number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """Number of shard files."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def order(self) -> FeistelPermutation:
        """Return the permutation that maps sequence numbers to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in `shard`."""
        return range(self.n_sequences)[
            shard * self.sequences_per_shard : (shard + 1) * self.sequences_per_shard
        ]


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Parse a tiktoken rank file into a mapping from token to id."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }


def _pack_tokens(chunks: list[np.ndarray]) -> bytes:
    return pack(np.concatenate(chunks), _COMPRESSION_LEVEL)


def _tokenize_to_runs(
    corpus: Corpus, vocabulary: bytes, pattern: str, layout: ShardLayout, runs_uri: str
) -> DataFrame:
    """Tokenize into compressed run files of bounded size, returning each document's `run`, `offset` and `n_tokens`.

    Only this small index is sorted downstream. A retried task writes new runs, and the index references only those.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(vocabulary)
        encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(text: str) -> np.ndarray:
            token_chunks = [
                encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in _TEXT_CHUNK_PATTERN.findall(text)
            ]
            return np.concatenate(
                [*token_chunks, [layout.end_id]], dtype=layout.dtype, casting="unsafe"
            )

        for batch in batches:
            run_id = secrets.randbits(63)
            encoded = list(map(encode, iter_texts(batch["text"])))
            files.write_atomic(f"{runs_uri}/{run_id}", _pack_tokens(encoded))
            sizes = np.array(list(map(len, encoded)))
            index_columns = {
                "run": np.full(len(batch), run_id),
                "offset": np.cumsum(sizes) - sizes,
                "n_tokens": sizes,
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | index_columns
            )

    return corpus.texts().mapInArrow(
        tokenize, "doc long, text_key long, run long, offset long, n_tokens long"
    )


def _split_run_by_shard(
    documents: pa.Table, layout: ShardLayout, runs_uri: str
) -> pa.Table:
    """Split documents at sequence boundaries and pack the chunks by shard, with their token `positions` in it."""
    with files.open_random_access(f"{runs_uri}/{documents['run'][0]}") as stream:
        run_tokens = unpack(stream.read(), layout.dtype)
    seq_len = layout.sequence_length
    seq_numbers = []
    offsets = []
    chunks = []
    for start, offset, size in zip(
        *(documents[name].to_pylist() for name in ("start", "offset", "n_tokens"))
    ):
        tokens = run_tokens[offset : offset + size]
        for seq_number in range(start // seq_len, (start + size - 1) // seq_len + 1):
            chunk_start = max(start, seq_number * seq_len)
            seq_numbers.append(seq_number)
            offsets.append(chunk_start % seq_len)
            chunks.append(
                tokens[chunk_start - start : (seq_number + 1) * seq_len - start]
            )
    shards, local_slots = np.divmod(
        layout.order().slots(seq_numbers), layout.sequences_per_shard
    )
    positions = local_slots * seq_len + offsets
    sizes = np.array(list(map(len, chunks)))
    rows = [
        (
            shard,
            positions[indices],
            sizes[indices],
            _pack_tokens([chunks[i] for i in indices]),
        )
        for shard, indices in group_by_destination(shards)
    ]
    shard_ids, *columns = zip(*rows)
    arrays = [pa.array(shard_ids, pa.int32()), *map(pa.array, columns)]
    return pa.table(arrays, ["shard", "positions", "sizes", "tokens"])


def _write_shards(
    doc_positions: DataFrame, layout: ShardLayout, runs_uri: str, folder_uri: str
) -> DataFrame:
    """Shuffle tokens into one partition per shard, write the shard files and return the manifest rows.

    This is the only shuffle of token data. Slots are dense, so partition ranges are known without sampling.
    """

    def split_run(documents: pa.Table) -> pa.Table:
        return _split_run_by_shard(documents, layout, runs_uri)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_tokens = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if shard_tokens is None:
                slots = layout.slots_of(row["shard"])
                name = shard_name(row["shard"])
                shard_tokens = np.full(
                    len(slots) * layout.sequence_length, layout.end_id, layout.dtype
                )
            chunks = np.split(
                unpack(row["tokens"], layout.dtype), np.cumsum(row["sizes"])
            )
            for position, chunk in zip(row["positions"], chunks):
                shard_tokens[position : position + len(chunk)] = chunk
        if shard_tokens is not None:
            files.write_atomic(f"{folder_uri}/{name}", shard_tokens.data)
            entry = {"file": name, "first_slot": slots[0], "sequences": len(slots)}
            yield pa.RecordBatch.from_pylist(
                [entry | {"sha256": hashlib.sha256(shard_tokens).hexdigest()}]
            )

    return (
        doc_positions.repartition(layout.n_tokens // _TOKENS_PER_TASK + 1, "run")
        .groupBy("run")
        .applyInArrow(
            split_run,
            "shard int, positions array<long>, sizes array<long>, tokens binary",
        )
        .repartitionById(max(1, layout.n_shards), "shard")
        .mapInArrow(
            write_shard, "file string, first_slot long, sequences long, sha256 string"
        )
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary_file: str | Path,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    pattern: str = SPLIT_PATTERN,
) -> ShardLayout:
    """Tokenize full texts with a tiktoken rank file and write shards to `folder`, in an order seeded by `key`.

    The output bytes depend only on the rows and these arguments, not on partitioning or retries. Every row is
    written, including duplicates; null or empty text produces a single EOS token. The EOS token is the first id after
    the vocabulary and also pads the last sequence. Runs of over 50,000 characters without a word boundary are
    tokenized in chunks. Two tables are written alongside the shards: `documents` (each row's `start` in the token
    stream) and `manifest` (each file's checksum). `layout.json` is written last as the completion marker. Raises
    `FileExistsError` if `folder` is not empty.

    Null ids sort last, and ties between texts with the same id are broken by text hash. Empty input returns a layout
    with no shards, and other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = Path(vocabulary_file).read_bytes()
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("sequence_length and sequences_per_shard must be at least 1")
    if folders.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    end_id = max(read_ranks(vocabulary).values()) + 1
    layout = ShardLayout(
        0,
        sequence_length,
        sequences_per_shard,
        "<u2" if end_id < 1 << 16 else "<u4",
        end_id,
        key,
    )
    with ScratchSpace(spark) as scratch:
        runs_uri, folder_uri = (
            files.make_output_dir(spark, path) for path in (scratch.new_path(), folder)
        )
        index = scratch.save(
            _tokenize_to_runs(Corpus(docs), vocabulary, pattern, layout, runs_uri)
        )
        layout = replace(
            layout, n_tokens=index.select(F.sum("n_tokens")).first()[0] or 0
        )
        index_with_starts = with_running_aggregates(
            index, [], [*DOC_KEY, "run", "offset"], start=before(F.sum, "n_tokens")
        )
        doc_positions = scratch.save(
            index_with_starts.withColumn("start", zero_if_null("start")).drop(
                "text_key"
            )
        )
        folders.commit_table(
            _write_shards(doc_positions, layout, runs_uri, folder_uri),
            f"{folder}/manifest",
        )
        folders.commit_table(
            doc_positions.select(
                sort_key_to_id("doc").alias("doc_id"), "start", "n_tokens"
            ),
            f"{folder}/documents",
        )
    folders.write_json(spark, f"{folder}/layout.json", asdict(layout))
    return layout


def read_slots(
    folder_uri: str, layout: ShardLayout, start: int, stop: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Read slots [`start`, `stop`) in order without Spark, yielding (first slot, block of sequences) pairs."""
    stop = min(stop, layout.n_sequences)
    while start < stop:
        shard, local_slot = divmod(start, layout.sequences_per_shard)
        count = min(
            stop - start,
            layout.sequences_per_shard - local_slot,
            _TOKENS_PER_READ // layout.sequence_length + 1,
        )
        with files.open_random_access(f"{folder_uri}/{shard_name(shard)}") as stream:
            content = stream.read_at(count * layout.stride, local_slot * layout.stride)
        yield start, np.frombuffer(content, layout.dtype).reshape(
            count, layout.sequence_length
        )
        start += count


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Return one row per `slot` from `first_slot` onward, with its stream `sequence_no` and padded `token_ids`."""
    layout = ShardLayout.load(spark, folder)
    uri = files.qualify_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_slots in (
            layout.slots_of(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        ):
            for start, block in read_slots(
                uri, layout, max(first_slot, shard_slots.start), shard_slots.stop
            ):
                slots = np.arange(start, start + len(block))
                offsets = np.arange(
                    0, block.size + 1, layout.sequence_length, dtype=np.int32
                )
                token_ids = pa.ListArray.from_arrays(
                    offsets, block.ravel().astype(np.int32)
                )
                seq_numbers = layout.order().numbers(slots)
                yield pa.record_batch(
                    {"slot": slots, "sequence_no": seq_numbers, "token_ids": token_ids}
                )

    shards = range(layout.n_shards)[first_slot // layout.sequences_per_shard :]
    shard_ids = spark.range(
        shards.start, shards.stop, numPartitions=max(1, len(shards))
    )
    return shard_ids.mapInArrow(
        read_shards, "slot long, sequence_no long, token_ids array<int>"
    )
