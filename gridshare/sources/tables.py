"""Helpers for stored tables, temporary views and intermediate results."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.sources.files import exists, passing_folder, scratch_folder
from gridshare.sources.publishing import resolve_published_path, publishing
from gridshare.sources.schemas import ddl

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Scratch storage backing each staged view, keyed by session and view name.
_STAGED: WeakKeyDictionary[SparkSession, dict[str, ExitStack]] = WeakKeyDictionary()


def load_table(
    spark: SparkSession, path: str, columns: Mapping[str, str], fmt: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON or CSV (with a header) using an explicit schema, so that keys remain strings."""
    options = {"header": "true", "enforceSchema": "false"} if fmt == "csv" else {}
    return spark.read.load(path, fmt, ddl(columns), mode="FAILFAST", **options)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and read it back. Mode ``errorifexists`` protects an existing table.

    The table is published atomically. Until then, or if the write fails, the old version stays readable, even by ``df``.
    """
    if mode not in ("overwrite", "errorifexists"):
        raise ValueError(f"mode must be overwrite or errorifexists, not {mode}")
    with publishing(df.sparkSession, path, replace=mode == "overwrite") as staging_dir:
        write_files(df, staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_files(df: DataFrame, folder: str, **options: object) -> DataFrame:
    """Write Parquet directly to a new directory that has no readers yet, and read it back."""
    df.write.mode("append").option(SUCCESS_MARKER_CONF, "true").options(
        **options
    ).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a success marker, which is written only after all task output."""
    return exists(spark, f"{resolve_published_path(spark, path)}/{SUCCESS_MARKER}")


def read_committed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed table. Raise if it is missing or partially written."""
    if not is_committed(spark, path):
        raise FileNotFoundError(f"No finished table at {path}")
    return spark.read.parquet(resolve_published_path(spark, path))


def read_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table if committed; otherwise build it, overwriting any partial output from an interrupted run."""
    if is_committed(spark, path):
        log.info("Keeping %s", path)
        return read_committed_table(spark, path)
    log.info("Building %s", path)
    return write_table(build(), path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage.

    This truncates its lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    return write_files(df, scratch_folder(df.sparkSession))


class Scratch(ExitStack):
    """Materializes results scoped to a ``with`` block and deletes their files on exit."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to shared storage."""
        return write_files(df, self.enter_context(passing_folder(df.sparkSession)))

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then delete all previously stored results."""
        with self.pop_all():
            return self.store(df)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view without materializing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and register it as a temporary view, replacing any view of the same name.

    The view owns its files. The old files are deleted only after the new ones are written, so ``df`` may read the old
    view, and a failure leaves it intact. DataFrames derived from the old view are invalid afterwards.
    """
    with Scratch() as scratch:
        materialized_df = scratch.store(df)
        unstage(df.sparkSession, name)
        view = define_view(materialized_df, name)
        _STAGED.setdefault(df.sparkSession, {})[name.lower()] = scratch.pop_all()
    return view


def unstage(spark: SparkSession, name: str) -> None:
    """Drop a staged view and delete its files. Do nothing if ``name`` is not staged."""
    if cleanup_stack := _STAGED.get(spark, {}).pop(name.lower(), None):
        with cleanup_stack:
            spark.catalog.dropTempView(name)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label_col`` column that holds each one's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Mapping[str, str], key: str
) -> DataFrame:
    """Build a small lookup table from literal rows."""
    return require_unique_key(spark.createDataFrame(rows, ddl(columns)), key)


def require_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Raise if ``key`` has null or duplicate values, since Spark does not enforce constraints."""
    violation = df.groupBy(key).count().filter(f"{key} IS NULL OR count > 1").first()
    if violation:
        raise ValueError(
            f"{key} must be unique and never null, but {violation[key]!r} is on {violation['count']} row(s)"
        )
    return df
