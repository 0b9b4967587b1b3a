"""Strict parsing of CSV lines.

Spark's CSV reader repairs malformed quoting and requires the same column order in all files. These expressions
flag malformed quoting and let each file's header determine the column order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows, regardless of cell length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. Return null if the quoting is malformed."""
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes, without trimming whitespace."""
    return when(
        cell.startswith('"'), regexp_replace(cell, r'\A"|"\z|"(")', "$1")
    ).otherwise(cell)


def is_integer(cell: Column) -> Column:
    """Return whether a cell is an optional sign followed by ASCII digits."""
    return cell.rlike(_INTEGER_PATTERN)


def are_numbers_or_empty(*cells: Column) -> Column:
    """Return whether every cell is empty or numeric (optional fraction and exponent), using a single regex match."""
    pattern = ",".join([f"(?:{_NUMBER_PATTERN})?+"] * len(cells))
    return concat_ws(",", *cells).rlike(rf"\A{pattern}\z")
