"""Jobs that run each operator on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    octet_length,
    sha2,
    size,
    sort_array,
)

from txnrisk.llm import (
    decontamination,
    language,
    pieces,
    quality,
    simhash,
    spans,
    token_shards,
    toxicity,
    warc,
)
from txnrisk.llm.files import resolve_tokenizer_file
from txnrisk.llm.line_dedup import dedupe_lines
from txnrisk.llm.substring_dedup import dedupe_substrings
from txnrisk.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def _fold() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


def _is_held_out() -> Column:
    return _fold().eqNullSafe(0).alias("held_out")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisit records, then read back and summarize each record."""
    index = warc.write_archive(
        read_table(spark, data_dir, "pages"),
        out_dir or new_scratch_path(spark, "archive"),
    )
    return warc.read_pages(index, index).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from every document."""
    deduped = dedupe_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality signals and apply per-language thresholds calibrated on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    thresholds = quality.calibrate_quality(docs, read_table(spark, data_dir, "labels"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.evaluate_quality(docs, thresholds).select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on four of the five label folds and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(_fold() != 0)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and return the SHA-256 of the remaining words."""
    remaining_text = concat_ws(" ", spans.words(col("text"), spans.WHITE_SPACE))
    deduped = dedupe_substrings(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on four of five folds and return each document's prediction and rejection flag."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_languages(docs.filter(_fold() != 0))
    return language.identify_languages(docs, model).select(
        "doc_id",
        _is_held_out(),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def training_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all documents as shuffled token shards, then read back and return every sequence."""
    shard_dir = out_dir or new_scratch_path(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    layout = token_shards.write_token_shards(
        docs, shard_dir, resolve_tokenizer_file(BYTE_VOCABULARY), key
    )
    slot = col("slot")
    return token_shards.read_sequences(spark, shard_dir).select(
        slot,
        floor(slot / layout.sequences_per_shard).alias("shard"),
        (slot % layout.sequences_per_shard * layout.stride).alias("byte_offset"),
        "sequence_no",
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched item ids."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to its text. Null text is treated as empty."""
    encoded = pieces.encode_pieces(
        docs.select("doc_id", "text"), resolve_tokenizer_file(PIECE_MODEL), verify=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and verify that decoding restores the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))
