"""Helpers for passing document columns through an operator and joining its results back to the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, shiftrightunsigned, xxhash64

from txnrisk.operators.joins import join_lookup
from txnrisk.scratch import ScratchSpace

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ["doc", "text_key"]
MISSING_ID = 2**63 - 1


def id_to_sort_key(identifier: Column) -> Column:
    """Convert an id to a non-null numeric sort key that orders null ids last."""
    return coalesce(identifier.cast("long"), lit(MISSING_ID))


def sort_key_to_id(sort_key_col: str) -> Column:
    """Recover the original id from a column produced by `id_to_sort_key`."""
    return nullif(F.col(sort_key_col), lit(MISSING_ID))


class Corpus:
    """Document wrapper that aliases input columns to avoid collisions with an operator's intermediate columns."""

    def __init__(self, docs: DataFrame) -> None:
        self._names = {
            f"_input_{index}": name for index, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names).withColumns(
            {"doc": id_to_sort_key(self["doc_id"]), "text_key": xxhash64(self["text"])}
        )

    def __getitem__(self, name: str) -> Column:
        for alias, original_name in self._names.items():
            if original_name == name:
                return F.col(alias)
        raise ValueError(f"the documents have no column {name}")

    def texts(self) -> DataFrame:
        """Select the `DOC_KEY` columns and `text`."""
        return self.rows.select(*DOC_KEY, self["text"].alias("text"))

    def with_findings(self, results: DataFrame) -> DataFrame:
        """Left join `results` on `DOC_KEY`. It must be materialized and have at most one row per key."""
        return join_lookup(self.rows, results, DOC_KEY, "left")

    def finish(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Select the input columns under their original names, overwriting or appending the `results` columns."""
        input_names = {name.lower() for name in self._names.values()}
        input_cols = (
            results.get(name.lower(), F.col(alias)).alias(name)
            for alias, name in self._names.items()
        )
        return rows.select(
            *input_cols,
            *(
                col.alias(name)
                for name, col in results.items()
                if name not in input_names
            ),
        )


def with_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the documents labelled 0 or 1 in `label_col`, adding it as `label`. Conflicting labels resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    doc_labels = scratch.save(
        valid_labels.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    )
    return join_lookup(docs, doc_labels, ["doc_id"])


def distinct_rows(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate like `distinct`, but shuffle only a hash for rows that are already unique."""
    hashed = rows.withColumn("_row_key", xxhash64(*rows.columns))
    duplicate_keys = scratch.save(
        hashed.groupBy("_row_key").count().filter(F.col("count") > 1).select("_row_key")
    )
    deduped = scratch.save(
        join_lookup(hashed, duplicate_keys, ["_row_key"], "left_semi").distinct()
    )
    return (
        join_lookup(hashed, duplicate_keys, ["_row_key"], "left_anti")
        .unionByName(deduped)
        .select(rows.columns)
    )


def draw(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
