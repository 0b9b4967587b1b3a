"""Read and write WARC archives using a Parquet index.

Writing produces an index with the file, offset, length, URL and digest of every record. Readers filter that
index like any table and fetch only the selected records, coalescing nearby byte ranges into a single read.
Tasks access the files through PyArrow, so the folder must be on a shared file system that PyArrow supports.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    least,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txnrisk import folders
from txnrisk.llm import files, warc_records
from txnrisk.llm.corpus import id_to_sort_key
from txnrisk.llm.warc_records import RESPONSE, REVISIT
from txnrisk.operators.joins import join_lookup
from txnrisk.scratch import ScratchSpace, materialize
from txnrisk.session import core_count, shuffle_partitions

MIN_REVISIT_BYTES = 100
MAX_GAP_BYTES = 64 << 10

_FILE_BYTES = 64 << 20
_READ_BYTES = 2 << 20
_TASK_BYTES = 32 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 500
_SLICE_ROWS = 256

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("record_id", pa.string()),
    ("refers_to", pa.int64()),
    ("refers_to_record", pa.string()),
    ("payload_digest", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        *_METADATA_FIELDS,
    ]
)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

ByteRange = tuple[int, int]


def _batch_by_size(
    rows: Iterable[dict], size_fn: Callable[[dict], int], target_bytes: int
) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        if (batch_bytes := batch_bytes + size_fn(row)) >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[dict]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through `partition_fn`, buffering only a few megabytes of rows at a time."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + _SLICE_ROWS]
            for batch in batches
            for start in range(0, len(batch), _SLICE_ROWS)
        )
        input_rows = (row for chunk in chunks for row in chunk.to_pylist())
        for output_rows in _batch_by_size(
            partition_fn(input_rows),
            lambda row: _ROW_BYTES + len(row.get("payload") or b""),
            _BATCH_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def _record_id(row_key: Column, copy_number: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference its response before either is written."""
    hex_digest = md5(concat_ws("/", row_key, copy_number))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `count` times with a 1-based `copy` number, repartitioning so large counts don't cause skew."""
    first_copy = col("first_copy")
    return (
        df.withColumn(
            "first_copy", explode(sequence(lit(1), "count", lit(_SLICE_ROWS)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "row_key", first_copy)
        .withColumn(
            "copy",
            explode(sequence(first_copy, least("count", first_copy + _SLICE_ROWS - 1))),
        )
        .drop(first_copy)
    )


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each page's record type and IDs, using digests to avoid grouping by full payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = (
        pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumn("payload_digest", sha2("payload", 256))
        .withColumn("row_key", md5(to_json(struct("page_id", "url", "payload_digest"))))
    )
    dedup_key = when(
        octet_length("payload") >= min_revisit_bytes, col("payload_digest")
    )
    row_counts_df = scratch.save(
        hashed_df.groupBy("row_key", "page_id", dedup_key.alias("shared")).count()
    )
    min_id_row = F.min(struct(id_to_sort_key(col("page_id")), "page_id", "row_key"))
    originals_df = scratch.save(
        row_counts_df.where(col("shared").isNotNull())
        .groupBy("shared")
        .agg(min_id_row.alias("first"), F.sum("count").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    is_repeated = col("count") > 1
    original = col("first")
    copy_number = col("copy")
    duplicates_df = scratch.save(
        join_lookup(row_counts_df, originals_df, ["shared"], "left")
        .where(is_repeated | original.isNotNull())
        .select("row_key", "count", "first")
    )
    unique_df = join_lookup(hashed_df, duplicates_df, ["row_key"], "left").where(
        col("count").isNull() | ~is_repeated
    )
    repeated_df = join_lookup(
        hashed_df, duplicates_df.where(is_repeated), ["row_key"]
    ).dropDuplicates(["row_key"])
    numbered_df = unique_df.withColumn("copy", lit(1)).unionByName(
        _explode_copies(repeated_df)
    )
    is_revisit = original.isNotNull() & (
        (original.row_key != col("row_key")) | (copy_number > 1)
    )
    return numbered_df.withColumns(
        {
            "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "record_id": _record_id(col("row_key"), copy_number),
            "refers_to": when(is_revisit, original.page_id),
            "refers_to_record": when(is_revisit, _record_id(original.row_key, lit(1))),
        }
    ).select(_RECORD_SCHEMA.names)


def _write_files(
    records: Iterator[dict], folder_uri: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write a task's records and yield their index rows. File names are content-derived, so retries are safe."""
    normalized = (
        record | {"url": warc_records.encode_header_url(record["url"])}
        for record in records
    )
    encoded = (
        record | {"member": warc_records.encode_record(record, date), "payload": None}
        for record in normalized
    )
    for batch in _batch_by_size(
        encoded, lambda record: len(record["member"]), file_bytes
    ):
        file_id = uuid.UUID(
            hashlib.md5(
                "".join(record["record_id"] for record in batch).encode()
            ).hexdigest(),
            version=3,
        )
        members = [
            warc_records.encode_warcinfo(f"<{file_id.urn}>", date),
            *(record.pop("member") for record in batch),
        ]
        files.write_atomic(f"{folder_uri}/{file_id}.warc.gz", b"".join(members))
        for record, offset, member in zip(
            batch, accumulate(map(len, members)), members[1:]
        ):
            yield record | {
                "file": f"{file_id}.warc.gz",
                "offset": offset,
                "length": len(member),
            }


def write_archive(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new archive, and return its index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: one row with the smallest ID (nulls last)
    becomes the response record, and the rest, including duplicates of that row, become revisit records.

    A null `html` is written as an empty payload. URLs are percent-encoded as needed for headers, and a null or empty
    `url` becomes about:invalid. Other columns are ignored, and empty input produces an empty index.

    The index is committed atomically as the last step, and only the files it lists belong to the archive.
    Raises `FileExistsError` if the folder already has an index.
    """
    spark = pages.sparkSession
    if folders.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    uri = files.make_output_dir(spark, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchSpace(spark) as scratch:
        records_df = _build_records(pages, min_revisit_bytes, scratch)
        index_df = _map_partitions(
            records_df,
            lambda rows: _write_files(rows, uri, warc_date, file_bytes),
            _INDEX_SCHEMA,
        )
        folders.commit_table(index_df, f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, expanding each `file` to a fully qualified URI."""
    index_df = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    return index_df.withColumn(
        "file", concat(lit(f"{files.qualify_uri(spark, folder)}/"), "file")
    )


def index_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Index external `.warc.gz` files in one streaming pass per file. A truncated file fails the job."""

    def scan_files(path_rows: Iterator[dict]) -> Iterator[dict]:
        for uri in map(itemgetter("file_path"), path_rows):
            with files.open_random_access(uri) as stream:
                offset = 0
                for member in warc_records.split_gzip_members(stream):
                    yield warc_records.decode_record(member) | {
                        "file": uri,
                        "offset": offset,
                        "length": len(member),
                    }
                    offset += len(member)

    return _map_partitions(
        spark.read.format("binaryFile").load(pattern).select("_metadata.file_path"),
        scan_files,
        _INDEX_SCHEMA,
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_bytes: int = _READ_BYTES
) -> Iterator[list[ByteRange]]:
    """Group sorted (start, end) byte ranges into reads with at most `max_gap` bytes between consecutive ranges."""
    range_group: list[ByteRange] = []
    for start, end in ranges:
        if range_group and (
            start - range_group[-1][1] > max_gap or end - range_group[0][0] > max_bytes
        ):
            yield range_group
            range_group = []
        range_group.append((start, end))
    if range_group:
        yield range_group


def _fetch_records(requests: Iterator[dict], max_gap: int) -> Iterator[dict]:
    for uri, file_requests in groupby(requests, itemgetter("file")):
        with files.open_random_access(uri) as stream:
            for batch in _batch_by_size(
                file_requests, itemgetter("length"), _TASK_BYTES
            ):
                expected_digests = {
                    row["offset"]: row["payload_digest"] for row in batch
                }
                for range_group in coalesce_ranges(
                    ((row["offset"], row["offset"] + row["length"]) for row in batch),
                    max_gap,
                ):
                    base_offset = range_group[0][0]
                    content = stream.read_at(
                        range_group[-1][1] - base_offset, base_offset
                    )
                    for start, end in range_group:
                        record = warc_records.decode_record(
                            content[start - base_offset : end - base_offset]
                        )
                        if record["payload_digest"] != expected_digests[start]:
                            raise ValueError(
                                f"the record at byte {start} of {uri} does not match the index"
                            )
                        yield record


def read_records(selected_df: DataFrame, max_gap: int = MAX_GAP_BYTES) -> DataFrame:
    """Read the records for the selected index rows. Revisits are not resolved, so their `payload` is null.

    Every column comes from the archive. A corrupt record or a digest mismatch with the index fails the job.
    """
    total_bytes = selected_df.select(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES),
        min(core_count(selected_df.sparkSession), total_bytes // _READ_BYTES + 1),
    )
    requests_df = (
        selected_df.select("file", "offset", "length", "payload_digest")
        .repartition(num_partitions, "file", floor(col("offset") / _READ_BYTES))
        .sortWithinPartitions("file", "offset")
    )
    return _map_partitions(
        requests_df, lambda rows: _fetch_records(rows, max_gap), _RECORD_SCHEMA
    )


def read_pages(
    selected_df: DataFrame, index_df: DataFrame, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Like `read_records`, but resolve each revisit to its response's payload, or null if that is not in `index_df`.

    Each referenced response is fetched once, regardless of how many revisits point to it.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    response_ids_df = (
        selected_df.where(is_revisit)
        .select(col("refers_to_record").alias("record_id"))
        .distinct()
    )
    response_index_df = materialize(
        index_df.join(response_ids_df, "record_id", "left_semi").dropDuplicates(
            ["record_id"]
        )
    )
    payloads_df = materialize(
        read_records(response_index_df, max_gap).select("record_id", "payload")
    )
    revisits_df = materialize(
        read_records(selected_df.where(is_revisit), max_gap).drop("payload")
    )
    resolved_df = join_lookup(
        revisits_df,
        payloads_df.toDF("refers_to_record", "payload"),
        ["refers_to_record"],
        "left",
    )
    return read_records(selected_df.where(~is_revisit), max_gap).unionByName(
        resolved_df
    )
