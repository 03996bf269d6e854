"""Mitigate data skew and low parallelism caused by hot keys or input file layout."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from ticklake.functions.names import named, unique_column_name
from ticklake.session import get_parallelism, settings

# Spark estimates files by their compressed size, so this leaves room for a tenfold expansion.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
FREQUENT_KEYS, SALTS = 1_000, 256

# Inputs below SPREAD_FROM_BYTES are not worth a shuffle; from SPLIT_BYTES per core, file splits are sufficient.
SPREAD_FROM_BYTES = 256 * 1024
SPLIT_BYTES = 32 * 1024 * 1024


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Perform a skew-safe inner, left, semi or anti join on ``key``.

    ``table`` is broadcast if its estimated size is within ``broadcast_limit``. Otherwise, hot keys are
    salted into ``SALTS`` buckets by hashing the ``spread_by`` columns, and the matching ``table`` rows
    are replicated for each salt. Key frequencies cannot be precomputed for a stream, so streaming
    joins rely on adaptive query execution (AQE) to split skewed partitions in each micro-batch.

    If replication is expensive, set ``rows_per_salt`` to use only as many salts as a key needs at that bucket size.
    """
    if estimate_size_bytes(table) <= broadcast_limit:
        joined_df = rows.join(broadcast(table), key, how)
    elif rows.isStreaming:
        joined_df = rows.join(table.hint("rebalance"), key, how)
    else:
        salt_col = unique_column_name("_salt", rows, table)
        num_salts_col = unique_column_name("_salts", rows, table)
        key_counts = rows.groupBy(key).count().orderBy(desc("count"), key)
        salts_per_key = (
            least(ceil(col("count") / rows_per_salt), lit(SALTS))
            if rows_per_salt
            else lit(SALTS)
        )
        hot_keys = broadcast(
            key_counts.limit(FREQUENT_KEYS).select(
                key, salts_per_key.cast("int").alias(num_salts_col)
            )
        )
        # Salt null keys too: they never match, but would otherwise all be shuffled to one partition.
        num_salts = coalesce(num_salts_col, when(col(key).isNull(), SALTS), lit(1))
        salted_df = rows.join(hot_keys, key, "left").withColumn(
            salt_col, pmod(F.hash(*spread_by), num_salts)
        )
        replicated_df = table.join(hot_keys, key, "left").withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        joined_df = (
            salted_df.drop(num_salts_col)
            .join(replicated_df.drop(num_salts_col), [key, salt_col], how)
            .drop(salt_col)
        )
    return joined_df.select(
        *map(named, dict.fromkeys([*rows.columns, *joined_df.columns]))
    )


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before an expensive transformation.

    JSON compresses so well that a few megabytes, which Spark would read in one task, can take minutes
    to parse. Large inputs and streams keep their source partitioning and are not shuffled.
    """
    if _is_small_batch(rows) and estimate_size_bytes(rows) >= SPREAD_FROM_BYTES:
        return rows.repartition(get_parallelism(rows.sparkSession), *partition_cols)
    return rows


def balanced_write_conf(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that tunes AQE so writing rebalanced ``rows`` uses all cores at any data size.

    AQE coalesces small partitions and splits those above the advisory size. The cost of a small write is
    dominated by opening one file per partition directory, so it should not be coalesced into one task. Small
    inputs also need a lower advisory size: below a few times that size per core, skewed partitions are not split.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    if _is_small_batch(rows):
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "16m"
    return settings(rows.sparkSession, conf)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when no statistics are available."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_small_batch(rows: DataFrame) -> bool:
    return (
        not rows.isStreaming
        and estimate_size_bytes(rows) < get_parallelism(rows.sparkSession) * SPLIT_BYTES
    )
