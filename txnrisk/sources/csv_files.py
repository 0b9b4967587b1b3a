"""Read labelled transaction history from CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from txnrisk.functions.numbers import zero_if_null
from txnrisk.operators.history import parse_history
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordered import before, with_running_aggregates
from txnrisk.scratch import materialize

_SPLIT_KEYS = ["file_name", "split_start"]


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at a path or glob as numbered lines, in the format `operators.history` expects.

    Large files are read in parallel splits. Lines are counted per split, so only the per-split counts are sorted.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line_text"),
        )
    )
    splits = materialize(
        lines.groupBy(*_SPLIT_KEYS)
        .agg(F.min("read_no").alias("first_read_no"), count("*").alias("lines"))
        .orderBy(*_SPLIT_KEYS)
        .withColumn("sort_id", monotonically_increasing_id())
    )
    offsets = (
        with_running_aggregates(
            splits, [], ["sort_id"], lines_before=before(F.sum, "lines")
        )
        .withColumn("lines_before", zero_if_null("lines_before"))
        .withColumn(
            "lines_before_file",
            F.min("lines_before").over(Window.partitionBy("file_name")),
        )
    )
    line_id = col("lines_before") + col("read_no") - col("first_read_no") + 1
    return join_lookup(lines, materialize(offsets), _SPLIT_KEYS).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("lines_before_file")).alias("line_no"),
        "line_text",
    )


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV record with its source location, raw text, `status` and, if the status is 'ok', typed fields.

    Column order may vary between files. Use `operators.history.select_valid_records` to keep only valid records.
    """
    return parse_history(read_csv_lines(spark, path))
