"""Deterministic deduplication by key and helpers for distinct values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from ticklake.functions.names import named, unique_column_name
from ticklake.session import get_parallelism

COPIES_PER_CHUNK = 100_000


def message_key_columns(ticks: DataFrame) -> list[str]:
    """Return the columns that identify a message: its topic partition, if present, and sequence number."""
    return [name for name in ("msg_partition", "ingest_seq") if name in ticks.columns]


def arrival_order_columns(ticks: DataFrame) -> list[str]:
    """Return the columns that order ticks by arrival, and duplicates of a message by processing time."""
    tiebreak_cols = ["processed_at"] if "processed_at" in ticks.columns else []
    return ["ingest_ts", *message_key_columns(ticks), *tiebreak_cols]


def first_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, breaking ties on the remaining columns.

    Uses an aggregation instead of a window to avoid skew: with partial aggregation, each task shuffles
    at most one row per key, so hot keys add no cost. Map and variant columns are not orderable and
    are compared as JSON strings.
    """
    return _select_row_per_key(rows, keys, order, F.min)


def last_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``; see ``first_per``."""
    return _select_row_per_key(rows, keys, order, F.max)


def except_all_skew_safe(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Compute ``rows.exceptAll(other)`` for tables with arbitrarily many duplicates of a row.

    Spark's implementation materializes all duplicates of a row in one task's memory. This version
    counts them, then regenerates them in chunks repartitioned across all cores.
    """
    signed_df = rows.withColumn("_copies", lit(1)).unionByName(
        other.withColumn("_copies", lit(-1))
    )
    net_counts = (
        signed_df.groupBy(*rows.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter(col("_copies") > 0)
    )
    chunks = net_counts.withColumn(
        "_left", explode(sequence("_copies", lit(1), lit(-COPIES_PER_CHUNK)))
    )
    repartitioned_df = chunks.repartition(
        get_parallelism(rows.sparkSession), "_left", *rows.columns
    )
    chunk_size = least("_left", lit(COPIES_PER_CHUNK)).cast("int")
    return repartitioned_df.withColumn(
        "_copy", explode(array_repeat(lit(True), chunk_size))
    ).select(*rows.columns)


def collect_distinct_days(rows: DataFrame, day: Column) -> list:
    """Collect the distinct days or periods as a sorted list. The date range bounds its size on the driver."""
    return sorted(row[0] for row in rows.select(day).distinct().collect())


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    unorderable_cols = {
        field.name for field in rows.schema if not _is_orderable(field.dataType)
    }
    row_struct = struct(*map(named, sort_cols))
    row_col = unique_column_name("_row", rows)
    if unorderable_cols:
        sort_key = struct(
            *[
                to_json(array(named(name))) if name in unorderable_cols else named(name)
                for name in sort_cols
            ]
        )
        selected_row = (min_by if agg_func is F.min else max_by)(row_struct, sort_key)
    else:
        selected_row = agg_func(row_struct)
    deduplicated_df = rows.groupBy(*keys).agg(selected_row.alias(row_col))
    return deduplicated_df.select(*keys, f"{row_col}.*").select(
        *map(named, rows.columns)
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
