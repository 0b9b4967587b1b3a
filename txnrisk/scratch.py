"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss, and allows column pruning downstream.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from txnrisk import folders
from txnrisk.session import core_count, is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="txnrisk-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local sessions fall back to a temp folder deleted on Python exit."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/txnrisk/{prefix}-{uuid.uuid4().hex[:16]}"


class ScratchSpace:
    """A temporary folder for intermediate tables, deleted recursively on context exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = new_scratch_path(spark, "scratch")
        self._files, self._location = folders.resolve_hadoop_path(spark, self._path)
        self._most_files: int | None = None

    def limit_files_to(self, reference_df: DataFrame) -> None:
        """Cap files per saved table at the file count of `reference_df` or the core count, whichever is greater."""
        self._most_files = max(
            len(reference_df.inputFiles()), core_count(reference_df.sparkSession)
        )

    def new_path(self) -> str:
        """Return a unique path in the scratch folder."""
        return f"{self._path}/{uuid.uuid4().hex[:16]}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Eagerly write `rows` to Parquet and return a DataFrame that reads the result."""
        path = self.new_path()
        folders.write_table(
            rows.coalesce(self._most_files) if self._most_files else rows, path
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        """Delete the scratch folder and its contents."""
        self._files.delete(self._location, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def _close_if_reachable(scratch: ScratchSpace) -> None:
    with suppress(Py4JError, ConnectionError):
        scratch.close()


_application_scratch: dict[str, ScratchSpace] = {}
_block_scratch: ContextVar[ScratchSpace | None] = ContextVar(
    "block_scratch", default=None
)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread created with `materialize` inside the context.

    Write out any lazy results that depend on them before exiting.
    """
    with ScratchSpace(spark) as scratch:
        token = _block_scratch.set(scratch)
        try:
            yield
        finally:
            _block_scratch.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table so that downstream plans can reuse it without recomputation.

    The table is kept until the innermost `short_lived_tables` context exits, or until Python exits if there is none.
    """
    if scratch := _block_scratch.get():
        return scratch.save(rows)
    app_id = rows.sparkSession.sparkContext.applicationId
    if app_id not in _application_scratch:
        scratch = _application_scratch.setdefault(
            app_id, ScratchSpace(rows.sparkSession)
        )
        atexit.register(_close_if_reachable, scratch)
    return _application_scratch[app_id].save(rows)
