"""Turn raw documents into training tokens: filter, deduplicate lines and documents, decontaminate, and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns. `sf_dir` contains the `documents`, `labels` and `benchmark` tables.

Every stage processes texts of any length without truncation and returns empty output for empty input. Extra columns of
any name pass through, including their nulls. Null ids sort last, and different texts sharing an id are ordered by hash.
Duplicate rows get the same result in each stage, except that the near-duplicate stage keeps only one of them.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from txnrisk.llm.decontamination import decontaminate
from txnrisk.llm.jobs import encode_and_verify, read_table
from txnrisk.llm.line_dedup import drop_duplicate_lines
from txnrisk.llm.quality import calibrate_quality, filter_quality
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.scratch import ScratchSpace, materialize, short_lived_tables


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return filter_quality(
        docs, calibrate_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within one edit of an earlier line, and documents left with no words. Keep null and empty texts."""
    return _refresh_char_count(drop_duplicate_lines(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group; duplicate rows and texts with no words also form groups."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Keep null and empty texts."""
    return _refresh_char_count(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and verify the round trip. Null and empty texts produce no tokens."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted, so the
    shared directory never holds more than two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as output_stack:
        for _, stage in cleaning_stages:
            with output_stack.pop_all(), short_lived_tables(spark):
                docs = output_stack.enter_context(ScratchSpace(spark)).save(
                    stage(spark, docs, sf_dir)
                )
        return materialize(final_stage(spark, docs, sf_dir))
