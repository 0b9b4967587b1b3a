"""Binary file I/O for Spark tasks and path resolution for tokenizer vocabularies."""

import os
import uuid
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from txnrisk import folders

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and host so that tasks resolve it to the same location as the session."""
    filesystem, hadoop_path = folders.resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def make_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its fully qualified URI."""
    folders.make_folder(spark, path)
    return qualify_uri(spark, path)


def write_atomic(uri: str, content: bytes | memoryview) -> None:
    """Write to a hidden temp file and rename it, so failed or retried tasks never leave a partial file at `uri`."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
