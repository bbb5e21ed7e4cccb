"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from gridshare.session import is_local_mode


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it then uses its warehouse folder.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (shared_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory: ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/gridshare-output-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory, to be deleted when the application exits."""
    scratch_dir = f"{shared_folder(spark)}/gridshare-scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it when the ``with`` block exits."""
    temp_dir = scratch_folder(spark)
    try:
        yield temp_dir
    finally:
        file_system, path = _resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(
    spark: SparkSession, location: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, overwrite)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
    file_system, path = _resolve_hadoop_path(spark, target)
    if file_system.exists(path):
        raise FileExistsError(f"{target} exists already")
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def discarded_on_error(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent`` and delete it if the ``with`` block raises."""
    new_dir = f"{parent}/{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, new_dir)
    file_system.mkdirs(path)
    try:
        yield new_dir
    except BaseException:
        file_system.delete(path, True)
        raise


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, including scheme and host, that Spark resolves ``location`` to."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
