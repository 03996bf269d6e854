"""Migrate silver and gold tables written by a legacy pipeline so that the regular jobs can run on them.

The legacy pipeline inferred schemas on every run, so numeric types drift between its files, and it stored them
in plain directories. The old lake is never modified. Each table is staged, validated by row count, and then moved
into the new lake with a marker recording the state of its source, so a rerun skips tables already migrated.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.types import StructType

from ticklake.schemas import (
    DIM_SCHEMA,
    FACT_SCHEMA,
    EMPTY_SCHEMA,
    SILVER_SCHEMA,
    schema,
)
from ticklake.session import many_small_files
from ticklake.sources.access import stored_parquet
from ticklake.sources.drifted import ROW_METADATA_SCHEMA, read_with_schema_drift
from ticklake.sources.files import AtomicMarker, Location
from ticklake.sources.gold import DIM_TABLE, FACT_TABLE, Gold, write_facts
from ticklake.sources.inventory import build_file_inventory
from ticklake.sources.lake import Lake
from ticklake.sources.rewrites import finish_rewrite, rewrite_table
from ticklake.sources.silver import silver_sink

log = logging.getLogger(__name__)

SILVER_TABLE = "silver"
MIGRATION_MARKER = "_taken_over"


@dataclass(frozen=True)
class CopyReport:
    """Rows read and written for one table in this run. Both are 0 if the table was already migrated."""

    rows_read: int = 0
    rows_written: int = 0


class RowCountMismatchError(RuntimeError):
    """Raised when the row count of a copied table differs from that of its source."""


def migrate_lake(
    spark: SparkSession, old: Lake, new: Lake, extra_fields: StructType = EMPTY_SCHEMA
) -> dict[str, CopyReport]:
    """Copy the dimension, fact and silver tables, row for row, into a lake that does not have them yet.

    Numeric values are cast to double; all others are unchanged. Any additional columns in the old silver table
    must be declared in ``extra_fields``. Silver rows without ingestion metadata use their processing time as the
    ingestion time and get a sequence number based on file and row position, which keeps identical rows distinct.
    """
    if not any(Location(spark, path).exists() for path in (old.silver, old.gold)):
        raise FileNotFoundError(f"{old.root} has neither silver nor gold")
    old_gold = Gold(spark, old.gold)
    new_gold = Gold(spark, new.gold)
    tables = {
        DIM_TABLE: (old_gold.dim_path, new_gold.dim_path, DIM_SCHEMA, _write_coins),
        FACT_TABLE: (old_gold.fact_path, new_gold.fact_path, FACT_SCHEMA, write_facts),
        SILVER_TABLE: (
            old.silver,
            new.silver,
            schema(SILVER_SCHEMA, extra_fields),
            _write_silver,
        ),
    }
    reports = {}
    for table, (source, target, columns, write) in tables.items():
        with many_small_files(spark):
            reports[table] = _copy(source, Location(spark, target), columns, write)
        log.info("Took over %s: %s", table, reports[table])
    return reports


def _copy(
    source: str,
    target: Location,
    columns: StructType,
    write: Callable[[DataFrame, str], object],
) -> CopyReport:
    spark = target.spark

    def count_rows(path: str) -> int:
        return stored_parquet(spark, path, columns, recursiveFileLookup="true").count()

    finish_rewrite(spark, target.path)
    file_count, total_bytes = (
        build_file_inventory(spark, source).agg(count("file"), F.sum("bytes")).first()
    )
    fingerprint = f"{file_count}-files-{total_bytes or 0}-bytes"
    if saved_fingerprint := AtomicMarker(target / MIGRATION_MARKER).get():
        if saved_fingerprint != fingerprint:
            raise ValueError(
                f"{source} has changed since it was taken over, from {saved_fingerprint} to {fingerprint}"
            )
        return CopyReport()
    if target.data_names():
        raise ValueError(
            f"{target.path} is in use; a takeover needs a table of its own"
        )

    source_df, rows_read, rows_written = (
        read_with_schema_drift(spark, source, columns),
        count_rows(source),
        0,
    )

    def write_and_validate(path: str) -> None:
        nonlocal rows_written
        write(source_df, path)
        if (rows_written := count_rows(path)) != rows_read:
            raise RowCountMismatchError(
                f"{source} has {rows_read} rows, but {rows_written} were written"
            )
        AtomicMarker(Location(spark, path) / MIGRATION_MARKER).set(fingerprint)

    rewrite_table(spark, target.path, write_and_validate)
    return CopyReport(rows_read, rows_written)


def _write_coins(coins: DataFrame, path: str) -> None:
    coins.select(*DIM_SCHEMA.names).hint("rebalance").write.parquet(path)


def _write_silver(silver: DataFrame, path: str) -> None:
    processed_ts = when(
        col("processed_at").endswith("Z"), col("processed_at").try_cast("timestamp")
    )
    ingest_columns = {
        "ingest_seq": coalesce("ingest_seq", "_row_number"),
        "ingest_ts": coalesce("ingest_ts", processed_ts, "_written"),
    }
    silver_sink(
        silver.withColumns(ingest_columns).drop(*ROW_METADATA_SCHEMA.names), path
    )
