"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from tests.support import frame, records

Document = tuple[int | None, str | None]

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "text_key",
    "_input_0",
    "_salt",
    "spans",
    "removed",
    "count",
    "version",
    "rung",
    "a.b",
    "odd `name`",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "tu", "ré", "so", "vi"),
) -> str:
    """Generate `n_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_edge_case_rows(rows: Sequence[Document]) -> list[Document]:
    """Return `rows` plus null, empty and blank texts, null ids, a duplicate row, a duplicate id and extreme ids."""
    first, second = rows[:2]
    blank_rows = [(9001, None), (9002, ""), (9003, " \t\n\r\v\f"), (None, None)]
    return [
        *rows,
        *blank_rows,
        (None, first[1]),
        first,
        (first[0], second[1]),
        (-(2**63), "𝔘 ü"),
        (2**62, second[1]),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with `CONFLICTING_COLUMNS` appended."""
    df = frame(spark, f"doc_id long, text string{extra_schema}", rows).repartition(
        3, "doc_id"
    )
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that `CONFLICTING_COLUMNS` passed through unchanged, then return `columns` as sorted tuples."""
    rows = records(df)
    assert len(set(df.columns)) == len(df.columns) and set(CONFLICTING_COLUMNS) <= set(
        df.columns
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)


def sort_in_corpus_order(
    spark: SparkSession, rows: Sequence[Document]
) -> list[Document]:
    """Sort rows by id (nulls last), then by text hash."""
    df = frame(spark, "doc_id long, text string", rows)
    return [
        tuple(row)
        for row in df.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).collect()
    ]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: set[int]) -> list[dict[str, int]]:
    """Merge consecutive positions into half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
