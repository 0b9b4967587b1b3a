"""Column expressions for splitting text into words and working with word spans.

A span is a struct of zero-based word positions, `start` (inclusive) and `end` (exclusive). `separators` is the body
of a regex character class; words are maximal runs of non-separator characters.
"""

from collections.abc import Callable, Iterable
from string import whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def character_class(characters: Iterable[str]) -> str:
    """Escape ASCII characters for use in a regex character class.

    Characters are listed individually because Java uses a lookup table for those, but tests ranges sequentially.
    """
    return "".join(f"\\x{ord(character):02X}" for character in characters)


WHITE_SPACE = character_class(whitespace)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once per row.

    Spark re-evaluates an expression for every array element if it is referenced directly inside a lambda.
    """
    return transform(array(value), func)[0]


def words(text: Column, separators: str) -> Column:
    """Split `text` into an array of words. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{separators}]+"), 0)


def merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows of `width` words, beginning at `starts`, into sorted maximal spans."""

    def merge(sorted_starts: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_starts,
                lambda start, i: ~(
                    F.abs(get(sorted_starts, i + offset) - start) <= width
                ).eqNullSafe(True),
            )

        return zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: struct(
                first.alias("start"), (last + width).alias("end")
            ),
        )

    return once(sort_array(starts), merge)


def empty_spans_if_null(spans: Column) -> Column:
    """Coalesce null `spans` to an empty array."""
    return coalesce(spans, array())


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by disjoint `spans`, returning 0 for null."""
    return aggregate(
        empty_spans_if_null(spans),
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def remove_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in `spans`, and their trailing separators, from `text`.

    Spans must be sorted and disjoint. If `spans` is null, the text is returned unchanged.
    """

    def keep_outside_spans(tokens: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    remaining_tokens = once(
        regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0),
        keep_outside_spans,
    )
    cleaned_text = concat(
        regexp_extract(text, f"^[{separators}]*", 0), concat_ws("", remaining_tokens)
    )
    return when(spans.isNull(), text).otherwise(cleaned_text)
