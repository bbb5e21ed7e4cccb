"""Spark session setup and recommended configuration for these jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Points and pairs are narrow rows, so partitions become stragglers well below Spark's default size threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Geometries are expensive to process per byte, so split even a few megabytes across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming queries keep state for every pair or edit seen, which would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One study generates more than the 100 classes that Spark caches by default, and jobs share most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages share one generated class and its JIT-compiled code, regardless of position in the plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds classes to its session, so codegen can skip remote class lookups.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("gridshare").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also determines how widely skewed groups are distributed."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_skew_join_forced(spark: SparkSession) -> bool:
    """Return whether AQE splits skewed join partitions even if that adds a shuffle downstream."""
    return spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for evenly sized work: one per shuffle partition, or one per core in local mode."""
    return (
        spark.sparkContext.defaultParallelism
        if is_local_mode(spark)
        else shuffle_partitions(spark)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently in the caller's job group and scheduler pool, and return their results.

    Executors would otherwise idle while each small job is planned. A failure is raised only after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up each query's shuffle files as soon as the query finishes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce disk usage and clean up each query's shuffle files as soon as the query finishes.

    Parquet is compressed with Zstandard, and skew join optimization is forced, which lets a spatial join and the
    following aggregation share one shuffle. Neither option is overridden if it is already set on the session.
    """
    defaults = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    unset_keys = [
        conf_key for conf_key in defaults if spark.conf.get(conf_key, None) is None
    ]
    for conf_key in unset_keys:
        spark.conf.set(conf_key, defaults[conf_key])
    try:
        with freeing_shuffles(spark):
            yield
    finally:
        for conf_key in unset_keys:
            spark.conf.unset(conf_key)
