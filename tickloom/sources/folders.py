"""File and temporary folder utilities for the cluster's shared file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tickloom.functions.json_values import JSON_OPTIONS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

FILE_OPTIONS = {
    "json": JSON_OPTIONS,
    # Cap row groups for read parallelism: by default one can hold millions of narrow rows, all read by a single task.
    "parquet": {"parquet.block.row.count.limit": "250000"},
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and host of the file system Spark resolves it to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob pattern, on any file system Spark supports."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def _locate_unchecked(spark: SparkSession, path: str):
    """Resolve a path, bypassing local checksums because a file and its checksum sidecar can't be renamed atomically."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getRawFileSystem()
        if file_system.getUri().getScheme() == "file"
        else file_system
    ), hadoop_path


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file, or return None if it does not exist."""
    file_system, hadoop_path = _locate_unchecked(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json_file(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file atomically, so readers see either the old or the new content."""
    file_system, target = _locate_unchecked(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(json.dumps(content).encode())
    if not file_system.rename(temp_path, target):
        # HDFS requires the OVERWRITE option to rename onto an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(temp_path, target, options)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only on paths that the caller created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, folder: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {folder} to {target}")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    folder = f"{_shared_root(spark)}/tickloom-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder that is deleted when the context exits."""
    folder = create_temp_folder(spark)
    file_system, path = _resolve_hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)
