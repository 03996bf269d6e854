"""Silver layer: cleaned ticks, not deduplicated, stored as plain Parquet partitioned by symbol."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper
from pyspark.sql.types import StructType

from ticklake.functions.keys import folder_name
from ticklake.schemas import EMPTY_SCHEMA, SILVER_SCHEMA, TEXT, schema
from ticklake.session import batched_listing
from ticklake.sources.access import (
    create_append_writer,
    create_file_stream_reader,
    stored_parquet,
    get_no_checksum_options,
)
from ticklake.sources.arrivals import (
    ARRIVAL_PARTITION_PREFIX,
    list_arrival_partitions,
    resolve_append_path,
)
from ticklake.sources.disk_files import (
    append_parquet_files,
    starts_processes,
    supports_arrow_write,
)
from ticklake.sources.files import Location
from ticklake.sources.rewrites import (
    finish_rewrite,
    require_no_pending_rewrite,
    rewrite_table,
)
from ticklake.sources.symbol_folders import (
    SYMBOL_PARTITION_COLUMN,
    rebalance_by_symbol,
    folder_write,
    require_no_sink_log,
)


def read_silver(
    spark: SparkSession, path: str, extra_fields: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Read all symbol partitions. An extra field is null for files written before it was added."""
    return _read(
        spark, path, schema(SILVER_SCHEMA, extra_fields), recursiveFileLookup="true"
    )


def read_symbol_partition(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read the rows for one symbol (case-insensitive), scanning only that symbol's partition."""
    target_symbol = upper(lit(symbol))
    # An alphanumeric symbol maps directly to its partition name, which also avoids listing the other partitions.
    partitions = (
        [f"{SYMBOL_PARTITION_COLUMN}={symbol.lower()}"]
        if re.fullmatch("[A-Za-z0-9]{1,64}", symbol)
        else None
    )
    if list_arrival_partitions(spark, path):
        silver_df = _read(
            spark,
            path,
            SILVER_SCHEMA,
            _expand_partition_paths(spark, path, partitions),
            recursiveFileLookup="true",
        )
        return silver_df.filter(col("symbol") == target_symbol)
    silver_df = _read(
        spark,
        path,
        schema(SILVER_SCHEMA, **{SYMBOL_PARTITION_COLUMN: TEXT}),
        partitions,
    )
    # Spark reads the partition value of an empty symbol back as null.
    partition_filter = (
        col(SYMBOL_PARTITION_COLUMN) == folder_name(target_symbol)
        if symbol
        else col(SYMBOL_PARTITION_COLUMN).isNull()
    )
    return silver_df.filter(partition_filter & (col("symbol") == target_symbol)).drop(
        SYMBOL_PARTITION_COLUMN
    )


def read_run_rows(
    spark: SparkSession, path: str, stamp: Column | str, columns: StructType
) -> DataFrame:
    """Read the rows written by the cleaning run with this ``processed_at``. Other files only have their footers read."""
    return _read(spark, path, columns, recursiveFileLookup="true").filter(
        col("processed_at") == stamp
    )


def discover_extra_fields(
    spark: SparkSession, path: str, folders: Collection[str] | None = None
) -> StructType:
    """Return the fields beyond ``SILVER_SCHEMA`` found in the table, or in ``folders``. This reads every footer."""
    paths = (
        [path]
        if folders is None
        else [(Location(spark, path) / name).path for name in folders]
    )
    if _read(spark, path, SILVER_SCHEMA, folders, recursiveFileLookup="true").isEmpty():
        return EMPTY_SCHEMA
    with batched_listing(spark):
        merged_schema = (
            spark.read.options(mergeSchema="true", recursiveFileLookup="true")
            .parquet(*paths)
            .schema
        )
    return StructType(
        [field for field in merged_schema if field.name not in SILVER_SCHEMA.names]
    )


def read_silver_stream(
    spark: SparkSession,
    path: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream each silver file once, in micro-batches of at most ``max_files`` files or ``max_bytes`` bytes."""
    return create_file_stream_reader(
        spark, SILVER_SCHEMA, max_files, max_bytes
    ).parquet(path)


def silver_sink(silver: DataFrame, path: str) -> None:
    """Append rows to their symbol partitions in a single write."""
    spark = silver.sparkSession
    require_no_sink_log(spark, path)
    finish_rewrite(spark, path)
    with folder_write(silver):
        partitioned_df = rebalance_by_symbol(silver)
        output_path = resolve_append_path(spark, path)
        if starts_processes(spark, path) and supports_arrow_write(silver):
            append_parquet_files(partitioned_df, SYMBOL_PARTITION_COLUMN, output_path)
        else:
            create_append_writer(partitioned_df).options(
                **get_no_checksum_options(spark, path)
            ).partitionBy(SYMBOL_PARTITION_COLUMN).parquet(output_path)


def is_partitioned_by_symbol(spark: SparkSession, path: str) -> bool:
    """Return whether all silver data is in symbol partitions. Other tools may have written files outside them."""
    return all(
        name.startswith((f"{SYMBOL_PARTITION_COLUMN}=", ARRIVAL_PARTITION_PREFIX))
        for name in Location(spark, path).data_names()
    )


def rewrite_symbol_partitions(
    spark: SparkSession,
    path: str,
    folders: Collection[str] | None,
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the given symbol partitions, or the whole table, by applying ``change``. Extra columns are preserved.

    If the table is partitioned by arrival, each symbol's data from all periods is merged into one top-level partition.
    """
    partition_paths = _expand_partition_paths(spark, path, folders)
    arrival_partitions = list_arrival_partitions(spark, path)
    table_schema = schema(
        SILVER_SCHEMA, discover_extra_fields(spark, path, partition_paths)
    )
    transformed_df = change(
        _read(spark, path, table_schema, partition_paths, recursiveFileLookup="true")
    )

    def write_staged(staging_path: str) -> None:
        silver_sink(transformed_df, staging_path)
        if arrival_partitions and partition_paths is None:
            (Location(spark, staging_path) / arrival_partitions[-1]).make_folder()

    rewrite_table(spark, path, write_staged, partition_paths)


def _expand_partition_paths(
    spark: SparkSession, path: str, folders: Collection[str] | None
) -> list[str] | None:
    if folders is None:
        return None
    table = Location(spark, path)
    arrival_partitions = list_arrival_partitions(spark, path)
    nested_paths = [
        f"{partition}/{name}"
        for partition in arrival_partitions
        for name in (table / partition).present(folders)
    ]
    return [*table.present(folders), *nested_paths]


def _read(
    spark: SparkSession,
    path: str,
    columns: StructType,
    folders: Collection[str] | None = None,
    **options: str,
) -> DataFrame:
    require_no_pending_rewrite(spark, path)
    return stored_parquet(spark, path, columns, folders, **options)
