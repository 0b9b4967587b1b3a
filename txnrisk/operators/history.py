"""Typing, checking and profiling labelled history that arrives as the lines of CSV files.

Lines are rows of `line_id`, `file_name`, `line_no` and `line_text`. Line 1 of each file is its header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField

from txnrisk.functions.csv_cells import (
    are_numbers_or_empty,
    is_integer,
    split_cells,
    unquote,
)
from txnrisk.functions.numbers import zero_if_null
from txnrisk.operators.joins import join_lookup
from txnrisk.schemas import LABELLED_TRANSFER, MONEY_COLUMNS, wire_name
from txnrisk.scratch import materialize

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")


def _parse_headers(lines: DataFrame) -> DataFrame:
    header = col("line_text")
    return lines.filter(col("line_no") == 1).select(
        "file_name",
        header.alias("header"),
        transform(split_cells(header), unquote).alias("column_names"),
    )


def _split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines that are neither empty nor a header, with their quoted `cells` and whether they are `complete`."""
    text = col("line_text")
    return (
        join_lookup(lines, headers, ["file_name"])
        .filter((text != "") & (text != col("header")))
        # Coming from a generator, the cells are split once instead of again in every later filter.
        .withColumn("cells", explode(array(split_cells(text))))
        .withColumn(
            "complete",
            coalesce(array_size("cells") == array_size("column_names"), lit(False)),
        )
    )


def _parse_status() -> Column:
    step = col("step")
    return (
        when(array_contains("places", 0), "missing_column")
        .when(~col("complete"), "cell_count")
        .when(when(is_integer(step), step.try_cast("int")).isNull(), "bad_step")
        .when(~col("isfraud").isin("0", "1"), "bad_label")
        .when(~are_numbers_or_empty(*map(col, MONEY_COLUMNS)), "bad_number")
        .otherwise("ok")
    )


def parse_history(lines: DataFrame) -> DataFrame:
    """One row per record: its line, a `status`, and the ten typed fields, which are null unless it is 'ok'.

    Columns are found by each file's own header and extra ones are ignored. Empty cells are null, and nothing
    is trimmed. The other statuses name the first thing that is wrong with the record.
    """
    names = LABELLED_TRANSFER.names
    places = array(
        *(array_position("column_names", wire_name(name)).cast("int") for name in names)
    )
    cells = {
        name: unquote(get("cells", col("places")[index] - 1))
        for index, name in enumerate(names)
    }
    is_ok = col("status") == "ok"

    def typed(field: StructField) -> Column:
        cell = col(field.name)
        return when(is_ok & (cell != ""), cell.try_cast(field.dataType)).alias(
            field.name
        )

    return (
        _split_records(
            lines, materialize(_parse_headers(lines).withColumn("places", places))
        )
        .withColumns(cells)
        .withColumn("status", explode(array(_parse_status())))
        .select(*LINE_COLUMNS, "status", *map(typed, LABELLED_TRANSFER))
    )


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """The typed transfers among parsed records, each with its `line_id`."""
    return parsed.filter(col("status") == "ok").select(
        "line_id", *LABELLED_TRANSFER.names
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Per file and header column: position, name, row count, filled count and inferred type.

    Only records with as many cells as their header count. A column is 'integer' if every cell is one,
    'double' if every filled cell is a number, and otherwise 'string'.
    """
    headers = _parse_headers(lines)
    cell = col("cell")
    types = lit(["integer", "double", "string"])
    narrowest_type = (
        when(is_integer(cell), 0).when(are_numbers_or_empty(cell), 1).otherwise(2)
    )
    counts = (
        _split_records(lines, headers)
        .filter("complete")
        .select("file_name", posexplode("cells").alias("column_no", "cell"))
        .withColumn("cell", unquote(cell))
        .groupBy("file_name", "column_no")
        .agg(
            count("*").alias("row_count"),
            count_if(cell != "").alias("non_null"),
            get(types, F.max(narrowest_type)).alias("data_type"),
        )
    )
    return (
        headers.select(
            "file_name", posexplode("column_names").alias("column_no", "column_name")
        )
        .join(counts, ["file_name", "column_no"], "left")
        .withColumns(
            {
                "row_count": zero_if_null("row_count"),
                "non_null": zero_if_null("non_null"),
                "data_type": coalesce("data_type", lit("string")),
            }
        )
    )


def profile_table(table: DataFrame) -> DataFrame:
    """Per column of a typed table, from one scan: position, name, type, row count and filled count.

    NaN counts as missing, like null.
    """

    def describe(position: int, name: str, data_type: str) -> Column:
        value = table[position]
        filled = (
            when(~isnan(value), value) if data_type in ("float", "double") else value
        )
        return struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(filled).alias("non_null"),
        )

    columns = array(
        *(describe(position, *column) for position, column in enumerate(table.dtypes))
    )
    return table.agg(columns.alias("columns")).select(inline("columns"))
