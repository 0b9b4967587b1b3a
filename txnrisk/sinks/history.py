"""Incremental loading of CSV history into a typed table, with a quarantine for invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64
from pyspark.sql.types import StructType

from txnrisk import folders
from txnrisk.operators.history import parse_history
from txnrisk.operators.joins import join_lookup
from txnrisk.schemas import LABELLED_TRANSFER, TABLES
from txnrisk.scratch import materialize
from txnrisk.sources.csv_files import read_csv_lines

_LOAD_PREFIX = "load-"
_LINE_SCHEMA = TABLES["history_lines"]
_SCHEMAS = {
    "valid": StructType(
        [
            _LINE_SCHEMA["line_id"],
            _LINE_SCHEMA["file_name"],
            _LINE_SCHEMA["line_no"],
            *LABELLED_TRANSFER,
        ]
    ),
    "quarantined": StructType(list(_LINE_SCHEMA)).add("status", "string"),
}
_FILE_MANIFEST_SCHEMA = "file_name string, loaded_lines long, checksum long"


def _build_file_manifest(lines: DataFrame) -> DataFrame:
    checksum = bit_xor(xxhash64("line_no", "line_text"))
    return lines.groupBy("file_name").agg(
        F.max("line_no").alias("loaded_lines"), checksum.alias("checksum")
    )


class HistoryStore:
    """CSV history store. Each load parses its lines once and commits valid and quarantined records atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return folders.list_entry_numbers(self._spark, self._path, _LOAD_PREFIX)

    def _read(self, outcome: str, load_no: int | None = None) -> DataFrame:
        paths = (
            f"{self._path}/{_LOAD_PREFIX}{n}/outcome={outcome}"
            for n in ([load_no] if load_no else self.loads())
        )
        existing_paths = [path for path in paths if folders.exists(self._spark, path)]
        return folders.read_tables(self._spark, _SCHEMAS[outcome], existing_paths)

    def valid(self, load_no: int | None = None) -> DataFrame:
        """Read the typed transfers from one load (default: all), with their `line_id`, `file_name` and `line_no`."""
        return self._read("valid", load_no)

    def quarantined(self) -> DataFrame:
        """Read the quarantined records, with their file name, line number, raw text and `status`."""
        return self._read("quarantined")

    def _all(self, column: str) -> DataFrame:
        return self.valid().select(column).union(self.quarantined().select(column))

    def load_files(self, path: str) -> None:
        """Load the CSV files matching a path or glob, assigning `line_id`s above those of all previous loads."""
        max_line_id = self._all("line_id").select(F.max("line_id")).first()[0] or 0
        self.load(
            read_csv_lines(self._spark, path).withColumn(
                "line_id", col("line_id") + max_line_id
            )
        )

    def _with_loaded_lines(self, lines: DataFrame) -> DataFrame:
        """Add each file's `loaded_lines` count, verifying by checksum that previously loaded lines are unchanged."""
        if not (loads := self.loads()):
            return lines.withColumn("loaded_lines", lit(0))
        manifest = materialize(
            self._spark.read.schema(_FILE_MANIFEST_SCHEMA)
            .parquet(
                *(f"{self._path}/{_LOAD_PREFIX}{load_no}/files" for load_no in loads)
            )
            .groupBy("file_name")
            .agg(
                F.max("loaded_lines").alias("loaded_lines"),
                bit_xor("checksum").alias("checksum"),
            )
        )
        annotated_lines = join_lookup(
            lines, manifest.drop("checksum"), ["file_name"], "left"
        ).fillna(0, ["loaded_lines"])
        if (
            changed_file := _build_file_manifest(
                annotated_lines.filter(col("line_no") <= col("loaded_lines"))
            )
            .subtract(manifest)
            .first()
        ):
            raise ValueError(
                f"{changed_file['file_name']} was rewritten after it was loaded; a file may only grow"
            )
        return annotated_lines

    def load(self, lines: DataFrame) -> None:
        """Load records from new files and records appended to previously loaded files.

        Files are identified by name. If previously loaded lines have changed, raise `ValueError` and load nothing.
        """
        loads = self.loads()
        annotated_lines = self._with_loaded_lines(lines)
        is_new = col("line_no") > col("loaded_lines")
        is_valid = col("status") == "ok"
        if loads and annotated_lines.filter(is_new).isEmpty():
            return
        records = parse_history(
            annotated_lines.filter(is_new | (col("line_no") == 1))
        ).withColumns(
            {
                "outcome": when(is_valid, "valid").otherwise("quarantined"),
                "line_text": when(~is_valid, col("line_text")),
            }
        )

        def write_load(folder: str) -> None:
            folders.write_table(records, folder, "outcome")
            folders.write_table(
                _build_file_manifest(annotated_lines.filter(is_new)), f"{folder}/files"
            )

        folders.commit_if_absent(
            self._spark,
            f"{self._path}/{_LOAD_PREFIX}{max(loads, default=0) + 1}",
            write_load,
        )
