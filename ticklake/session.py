"""SparkSession setup. The library itself works in any session, regardless of time zone or ANSI mode."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Estimated cost of opening a file, used to pack files into tasks. Spark's 4 MB default fits few small files per task.
FILE_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "128k"}

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **FILE_OPEN_COST_CONF,
}

LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Checksum sidecar files double the cost of writing a partition per symbol to a local disk.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    config = dict(DEFAULTS)
    if master:
        config["spark.master"] = master
        if is_local(master):
            config |= LOCAL_DEFAULTS
    return (
        SparkSession.builder.appName("ticklake")
        .config(map=config | dict(options or {}))
        .getOrCreate()
    )


def is_local(master: str) -> bool:
    """Return whether ``master`` runs the whole application on one machine."""
    return master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster. Core count alone is too low while executors are starting."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions) if shuffle_partitions.isdigit() else 0,
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily list directories with one task per core instead of Spark's default of one per directory.

    Bronze and silver have a directory per symbol, and starting a task costs far more than listing one.
    A file stream lists again for every micro-batch, so it benefits only while the context is active.
    """
    return settings(
        spark,
        {
            LISTING_PARALLELISM_KEY: min(
                int(spark.conf.get(LISTING_PARALLELISM_KEY)), get_parallelism(spark)
            )
        },
    )


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily batch directory listing and pack hundreds of small files into each scan task.

    Otherwise the task count grows with the number of symbols, and each task adds a file to the next
    write, or a block to every shuffle partition.
    """
    with batched_listing(spark), settings(spark, FILE_OPEN_COST_CONF):
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action completes.

    A job that writes every step to a table never reuses them, but by default they remain until the driver's
    next garbage collection.
    """
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
