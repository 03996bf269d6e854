"""Gold to warehouse: incrementally sync two SQL tables with gold's appends and rewrites, and log the changes.

Each table has a manifest of the gold files it has loaded. Comparing the manifest with gold's file listing shows,
for each day partition, whether it is unchanged or files were added or removed. Added files are copied. A partition
with a removed file is replaced entirely, and its changes are computed by diffing the old and new rows. The data,
manifest and change log are committed in a single rewrite, so the next load completes an interrupted one without
logging any change twice. Only one row per day is collected to the driver.
"""

import logging
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_extract,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from ticklake.operators.balancing import lookup
from ticklake.operators.changes import diff_rows
from ticklake.schemas import DIM_SCHEMA, FACT_SCHEMA, LONG, TEXT, schema
from ticklake.session import batched_listing
from ticklake.sources.access import stored_parquet
from ticklake.sources.files import Location
from ticklake.sources.gold import DAY_COLUMN, DIM_TABLE, FACT_TABLE, Gold
from ticklake.sources.inventory import (
    INVENTORY_SCHEMA,
    compare_inventories,
    build_file_inventory,
)
from ticklake.sources.rewrites import (
    finish_rewrite,
    require_no_pending_rewrite,
    rewrite_table,
)
from ticklake.sources.scratch import cached
from ticklake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tables in load order. The first column of each schema is the primary key.
TABLE_SCHEMAS = {DIM_TABLE: DIM_SCHEMA, FACT_TABLE: FACT_SCHEMA}
# Each table has one partition per gold day partition, plus one for gold files outside any day partition.
PART_COLUMN, OTHER_FILES = "gold_folder", "other"
MANIFEST, CHANGES = "_manifest", "_changes/log"


@dataclass(frozen=True)
class SyncReport:
    """The result of syncing one table. ``changes`` counts the logged rows by change type."""

    load_number: int
    added_files: int = 0
    retired_files: int = 0
    changes: Counter[str] = field(default_factory=Counter)


def sync_warehouse(
    gold: Gold, warehouse: Warehouse, log_changes: bool = False
) -> dict[str, SyncReport]:
    """Sync both SQL tables with gold, dimension first, copying only what changed since the last call.

    With ``log_changes``, every inserted, updated and deleted row is also written to ``<table>_changes``. A change
    log with gaps would be unusable, so once a warehouse has one, logging stays enabled for all later loads.
    """
    spark = gold.spark
    sources = {DIM_TABLE: gold.dim_path, FACT_TABLE: gold.fact_path}
    targets = {
        table: Location(spark, warehouse.table_path(table)) for table in TABLE_SCHEMAS
    }
    for table in TABLE_SCHEMAS:
        require_no_pending_rewrite(spark, sources[table])
        finish_rewrite(spark, targets[table].path)
    log_changes = log_changes or any(
        (target / CHANGES).exists() for target in targets.values()
    )
    # Coins are written to gold before their facts, so listing the facts first guarantees referential integrity.
    inventories = {
        table: build_file_inventory(spark, sources[table])
        for table in reversed(TABLE_SCHEMAS)
    }

    def sync(table: str, depends_on: Future | None = None) -> SyncReport:
        return _sync_table(
            sources[table],
            inventories[table],
            targets[table],
            TABLE_SCHEMAS[table],
            log_changes,
            depends_on,
        )

    with batched_listing(spark), ThreadPoolExecutor(1) as pool:
        dim_future = pool.submit(inheritable_thread_target(spark)(sync), DIM_TABLE)
        fact_report = sync(FACT_TABLE, depends_on=dim_future)
    reports = {DIM_TABLE: dim_future.result(), FACT_TABLE: fact_report}
    for table, table_schema in TABLE_SCHEMAS.items():
        warehouse.register(table, table_schema)
        if log_changes:
            warehouse.register(
                f"{table}_changes",
                _build_change_log_schema(table_schema),
                (targets[table] / CHANGES).path,
            )
        log.info("Loaded %s: %s", table, reports[table])
    return reports


def read_change_log(warehouse: Warehouse, table: str, after_load: int = 0) -> DataFrame:
    """Read a table's logged changes for the loads after ``after_load``. Use ``operators.changes`` to replay them."""
    return _read_logged_changes(
        Location(warehouse.spark, warehouse.table_path(table)),
        TABLE_SCHEMAS[table],
        after_load,
    )


def _sync_table(
    source: str,
    inventory: DataFrame,
    target: Location,
    table_schema: StructType,
    log_changes: bool,
    depends_on: Future | None,
) -> SyncReport:
    """Sync one table. Its rows are staged immediately, but committed only after ``depends_on`` succeeds."""
    spark = target.spark
    last_load = max((target / MANIFEST).numbers(), default=0)
    manifest = stored_parquet(
        spark, (target / MANIFEST / f"load={last_load}").path, INVENTORY_SCHEMA
    )
    with cached(
        compare_inventories(manifest, inventory).withColumn(
            PART_COLUMN, _partition_expr()
        )
    ) as file_diff:
        partitions = _summarize_partitions(file_diff)
        retained_dirs = {
            _partition_folder(partition)
            for partition in partitions
            if partition.held and not partition.retired
        }
        changed_partitions = [
            partition
            for partition in partitions
            if partition.added or partition.retired
        ]
        replaced_dirs = set(target.data_names()) - retained_dirs
        if not changed_partitions and not replaced_dirs:
            return SyncReport(last_load)

        def write_staged(path: str) -> None:
            staging_dir = Location(spark, path)
            load_dir = f"load={last_load + 1}"
            if non_empty_partitions := [
                partition
                for partition in changed_partitions
                if partition.oldest is not None
            ]:
                df = _read_rows_to_copy(
                    source, file_diff, non_empty_partitions, table_schema
                ).withColumn("load", lit(last_load + 1))
                df.write.partitionBy(PART_COLUMN, "load").parquet(path)
            file_diff.filter("is_there").select(*INVENTORY_SCHEMA.names).write.parquet(
                (staging_dir / MANIFEST / load_dir).path
            )
            if log_changes:
                old_df = stored_parquet(
                    spark,
                    target.path,
                    table_schema,
                    replaced_dirs,
                    recursiveFileLookup="true",
                )
                new_df = stored_parquet(
                    spark, path, table_schema, recursiveFileLookup="true"
                )
                changes = diff_rows(old_df, new_df, table_schema.names[0]).withColumn(
                    "load_number", lit(last_load + 1).cast(LONG)
                )
                changes.write.parquet((staging_dir / CHANGES / load_dir).path)
            if depends_on:
                depends_on.result()

        rewrite_table(
            spark, target.path, write_staged, [*replaced_dirs, MANIFEST], extend=True
        )
    change_counts = (
        _read_logged_changes(target, table_schema, last_load)
        .groupBy("change")
        .count()
        .collect()
        if log_changes
        else []
    )
    added_files, retired_files = (
        sum(partition[metric] for partition in changed_partitions)
        for metric in ("added", "retired")
    )
    return SyncReport(
        last_load + 1, added_files, retired_files, Counter(dict(change_counts))
    )


def _summarize_partitions(file_diff: DataFrame) -> list[Row]:
    """Return per-partition counts of previously loaded, added and removed files.

    Each row also has the modification times of the partition's oldest current file and oldest added file.
    """
    in_manifest = col("was_there")
    in_source = col("is_there")
    partition_stats = file_diff.groupBy(PART_COLUMN).agg(
        count_if(in_manifest).alias("held"),
        count_if(~in_manifest).alias("added"),
        count_if(~in_source).alias("retired"),
        F.min(when(in_source, col("modified"))).alias("oldest"),
        F.min(when(~in_manifest, col("modified"))).alias("oldest_added"),
    )
    return partition_stats.collect()


def _read_rows_to_copy(
    source: str,
    file_diff: DataFrame,
    changed_partitions: list[Row],
    table_schema: StructType,
) -> DataFrame:
    """Read the added files, plus all current files of any partition that had a file removed."""
    partition_values = [partition[PART_COLUMN] for partition in changed_partitions]
    partition_dirs = (
        None
        if OTHER_FILES in partition_values
        else [f"{DAY_COLUMN}={value}" for value in partition_values]
    )
    source_df = stored_parquet(
        file_diff.sparkSession,
        source,
        table_schema,
        partition_dirs,
        recursiveFileLookup="true",
    )

    # The join determines which rows are copied. This filter only avoids opening files older than all required ones.
    min_modified = min(
        partition.oldest if partition.retired else partition.oldest_added
        for partition in changed_partitions
    )
    recent_df = source_df.filter(
        col("_metadata.file_modification_time") >= timestamp_micros(lit(min_modified))
    )
    is_replaced = col(PART_COLUMN).isin(
        [
            partition[PART_COLUMN]
            for partition in changed_partitions
            if partition.retired
        ]
    )
    files_to_copy = file_diff.filter(
        col("is_there") & (is_replaced | ~col("was_there"))
    ).select("file", PART_COLUMN)
    with_file_path = recent_df.withColumn("file", col("_metadata.file_path"))
    return lookup(
        with_file_path, files_to_copy, "file", "inner", spread_by=table_schema.names[:1]
    ).drop("file")


def _read_logged_changes(
    target: Location, table_schema: StructType, after_load: int
) -> DataFrame:
    load_dirs = [
        f"load={load_number}"
        for load_number in (target / CHANGES).numbers()
        if load_number > after_load
    ]
    path = (target / CHANGES).path
    return stored_parquet(
        target.spark,
        path,
        _build_change_log_schema(table_schema),
        load_dirs,
        recursiveFileLookup="true",
    )


def _build_change_log_schema(table_schema: StructType) -> StructType:
    return schema(
        table_schema[:1], schema(change=TEXT), table_schema[1:], load_number=LONG
    )


def _partition_expr() -> Column:
    day = regexp_extract("file", rf"/{DAY_COLUMN}=([\w-]+)/[^/]+\z", 1)
    return when(day != "", day).otherwise(OTHER_FILES)


def _partition_folder(partition: Row) -> str:
    return f"{PART_COLUMN}={partition[PART_COLUMN]}"
