"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.schemas import TABLES

NAN, INF = math.nan, math.inf
# 2025-01-01T00:00:00Z
T0 = 1_735_689_600_000


def utc_from_millis(ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=ms)


def _to_arrow_table(rows: Iterable[Mapping | Sequence], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, treating missing keys as null. `schema` may be a table name."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write the tables to `data_dir` as Parquet and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Add a pass-through filter that increments `counter` each time a row is read."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.where(udf(increment_counter, "boolean").asNondeterministic()())


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    dtypes = (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def records(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return _to_utc_table(result).to_pylist()


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    doubles = (value for value in row if isinstance(value, float))
    return exact_keys, [
        (True, 0) if math.isnan(value) else (False, float(f"{value:.7g}"))
        for value in doubles
    ]


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a relative tolerance."""
    actual_rows = sorted(
        (tuple(row.values()) for row in records(actual)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual, expected = _to_utc_table(actual), _to_utc_table(expected)
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert_rows_equal(actual, (tuple(row.values()) for row in expected.to_pylist()))


def pairwise_auc(rows: Sequence[Mapping]) -> float:
    """Compute ROC AUC by comparing the scores of every pair of fraudulent and legitimate rows."""
    legit_scores, fraud_scores = (
        [row["fraud_score"] for row in rows if row["isfraud"] == label]
        for label in (0, 1)
    )
    return (np.sign(np.subtract.outer(fraud_scores, legit_scores)).mean() + 1) / 2
