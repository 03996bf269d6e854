"""Partition layout shared by bronze and silver: one ``symbol_key=`` directory per lower-cased symbol."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import element_at, lit, replace, split, url_decode

from ticklake.functions.keys import folder_name
from ticklake.operators.balancing import balanced_write_conf
from ticklake.session import many_small_files, get_parallelism, settings
from ticklake.sources.files import Location

SYMBOL_PARTITION_COLUMN = "symbol_key"
# Above this many shuffle partitions, Spark tracks only their average size and can no longer detect skew.
WRITE_SHUFFLE_PARTITIONS = 2_000
TASKS_PER_CORE = 4


def rebalance_by_symbol(rows: DataFrame) -> DataFrame:
    """Add the symbol partition column and rebalance the rows for writing.

    Rebalancing produces one file per write for each low-volume symbol and splits a skewed symbol across
    tasks according to its size. The symbol column stays in the data files, because a partition directory
    name cannot distinguish an empty symbol from a null one.
    """
    return rebalance_for_partitioned_write(
        rows.withColumn(SYMBOL_PARTITION_COLUMN, folder_name("symbol")),
        SYMBOL_PARTITION_COLUMN,
    )


def rebalance_for_partitioned_write(
    rows: DataFrame, partition_column: str
) -> DataFrame:
    """Rebalance rows for a ``folder_write`` partitioned by ``partition_column``.

    When Spark splits a skewed shuffle partition, every key in it gets one file per split. Shuffling into many
    small partitions, which are then coalesced, limits this to the few keys that share a partition with a hot key.
    """
    return rows.hint("rebalance", WRITE_SHUFFLE_PARTITIONS, partition_column)


@contextmanager
def folder_write(rows: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark for writing ``rows`` to a large number of partition directories.

    Equally sized tasks can write very different numbers of directories, so each core gets several tasks.
    """
    spark = rows.sparkSession
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": TASKS_PER_CORE
        * get_parallelism(spark),
    }
    with balanced_write_conf(rows), many_small_files(spark), settings(
        spark, coalesce_conf
    ):
        yield


def parent_dir_name() -> Column:
    """Return the name of the directory containing each row's source file."""
    encoded_name = element_at(split("_metadata.file_path", "/"), -2)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def require_no_sink_log(spark: SparkSession, path: str) -> None:
    """Refuse to add files to a folder that a streaming file sink owns; its readers would not see them."""
    if (Location(spark, path) / "_spark_metadata").exists():
        raise ValueError(
            f"{path} is written by a streaming file sink; batch writes need a folder of their own"
        )
