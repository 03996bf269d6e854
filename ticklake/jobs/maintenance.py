"""Jobs that rewrite stored data: compaction, backfills and corrections.

Each job writes to a staging location and then swaps directories, so a failure loses no data and
a rerun completes the job. Pause all other writers to the table while one of these jobs runs.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    posexplode,
    regexp_replace,
    substring,
    when,
)

from ticklake.functions.keys import UNDATED
from ticklake.jobs.gold_load import (
    append_new_coins,
    count_rows_per_day,
    find_candidate_facts,
)
from ticklake.operators.dedupe import first_per, message_key_columns
from ticklake.operators.star import (
    INSERTED,
    UPDATED,
    build_candidate_facts,
    compute_fact_upserts,
    new_fact_rows,
)
from ticklake.schemas import FACT_SCHEMA
from ticklake.session import batched_listing, many_small_files
from ticklake.sources.files import Location
from ticklake.sources.gold import DAY_COLUMN, Gold, fact_partition_column
from ticklake.sources.rewrites import finish_rewrite, rewrite_table
from ticklake.sources.scratch import materialize
from ticklake.sources.silver import (
    is_partitioned_by_symbol,
    rewrite_symbol_partitions,
    read_silver,
)
from ticklake.sources.symbol_folders import parent_dir_name, require_no_sink_log

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class RewriteReport:
    """Row counts before and after a rewrite."""

    rows_before: int
    rows_after: int


@dataclass(frozen=True)
class MergeReport:
    """Row counts for a merge. ``changes`` holds each inserted or updated fact with its ``action``."""

    inserted: int
    updated: int
    changes: DataFrame


def compact_silver(spark: SparkSession, silver_path: str) -> RewriteReport:
    """Deduplicate silver, keeping each message's earliest cleaned row, and compact each symbol's files.

    Only partitions with duplicates or with small files from multiple writes are rewritten. Finding them reads
    only the message key columns, and a second run changes no files. The report counts all rows in silver.
    """
    require_no_sink_log(spark, silver_path)
    finish_rewrite(spark, silver_path)
    with many_small_files(spark):
        silver = read_silver(spark, silver_path)
        if Location(spark, silver_path).data_names() and is_partitioned_by_symbol(
            spark, silver_path
        ):
            rows_before, partition_dirs = _count_rows_and_find_duplicate_folders(silver)
            partition_dirs |= _find_fragmented_folders(spark, silver_path)
        else:
            rows_before, partition_dirs = silver.count(), None
        rows_after = rows_before
        if rows_before and (partition_dirs is None or partition_dirs):
            rewrite_symbol_partitions(
                spark, silver_path, partition_dirs, _deduplicate_messages
            )
            rows_after = read_silver(spark, silver_path).count()
    report = RewriteReport(rows_before, rows_after)
    log.info("Compacted silver: %s", report)
    return report


def compact_gold(gold: Gold) -> list[str]:
    """Compact the small files that frequent loads leave in day partitions, and return the days rewritten."""
    gold.open_for_writing()
    days = sorted(
        name.removeprefix(f"{DAY_COLUMN}=")
        for name in _find_fragmented_folders(gold.spark, gold.fact_path)
    )
    if days:
        gold.replace_facts(gold.facts(days), days)
    log.info("Compacted %d days of gold", len(days))
    return days


def backfill_days(
    silver: DataFrame,
    gold: Gold,
    first_day: date,
    last_day: date,
    run_ts: datetime | None = None,
) -> RewriteReport:
    """Rebuild from silver the facts whose timestamp starts with a date in the inclusive range.

    A day with no silver rows ends up empty. Partitions for all other days are left untouched.
    """
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before its start on {first_day}"
        )
    days = [
        (first_day + timedelta(days=offset)).isoformat()
        for offset in range((last_day - first_day).days + 1)
    ]
    in_range = substring("timestamp", 1, 10).isin(days) & col("timestamp").isNotNull()
    # Unlike the prefix check, a plain range predicate can be pushed down to skip Parquet row groups.
    day_after = (last_day + timedelta(days=1)).isoformat()
    silver = silver.filter(col("timestamp").between(days[0], day_after) & in_range)

    gold.open_for_writing()
    append_new_coins(silver, gold, run_ts)

    # Imported facts with externally generated ids are in the undated partition, regardless of their timestamp.
    undated_facts = gold.facts([UNDATED])
    rebuilt_facts = new_fact_rows(
        build_candidate_facts(silver), undated_facts.filter(~in_range)
    )
    if not undated_facts.filter(in_range).isEmpty():
        days = [*days, UNDATED]
        rebuilt_facts = rebuilt_facts.unionByName(undated_facts.filter(~in_range))

    rows_before = gold.facts(days).count()
    gold.replace_facts(rebuilt_facts, days)
    report = RewriteReport(rows_before, gold.facts(days).count())
    log.info("Rebuilt %s to %s: %s", first_day, last_day, report)
    return report


def merge_corrections(
    silver: DataFrame, gold: Gold, run_ts: datetime | None = None
) -> MergeReport:
    """Upsert silver into the fact table, so that the latest version of each quote replaces the existing one.

    Only day partitions with updates are rewritten; new facts are appended.
    """
    gold.open_for_writing()
    append_new_coins(silver, gold, run_ts)

    changes = materialize(
        compute_fact_upserts(
            silver, find_candidate_facts(silver, gold, count_rows_per_day(silver))
        )
    )
    daily_counts = (
        changes.groupBy("action", fact_partition_column().alias("day"))
        .count()
        .collect()
    )
    action_counts = {
        action: sum(row["count"] for row in daily_counts if row.action == action)
        for action in (INSERTED, UPDATED)
    }
    updates, inserts = (
        changes.filter(col("action") == action).select(*FACT_SCHEMA.names)
        for action in (UPDATED, INSERTED)
    )

    if updated_days := [row.day for row in daily_counts if row.action == UPDATED]:
        gold.replace_facts(
            new_fact_rows(gold.facts(updated_days), updates).unionByName(updates),
            updated_days,
        )
    gold.append_facts(inserts)
    log.info(
        "Merged corrections: %d inserted, %d updated",
        action_counts[INSERTED],
        action_counts[UPDATED],
    )
    return MergeReport(action_counts[INSERTED], action_counts[UPDATED], changes)


def partition_facts_by_day(gold: Gold) -> None:
    """Partition an unpartitioned fact table by day. Run this once on a gold layer written by another tool."""
    finish_rewrite(gold.spark, gold.fact_path)
    gold.replace_facts(
        gold.spark.read.schema(FACT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(gold.fact_path)
    )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    spark = df.sparkSession
    rewrite_table(spark, path, lambda staging_path: df.write.parquet(staging_path))
    return spark.read.schema(df.schema).parquet(path)


def _deduplicate_messages(silver: DataFrame) -> DataFrame:
    return first_per(silver, message_key_columns(silver), ["processed_at"])


def _count_rows_and_find_duplicate_folders(silver: DataFrame) -> tuple[int, set[str]]:
    """Return the total row count and the partition directories that contain duplicates, in a single scan.

    If a message's duplicates span several directories, its rows are counted only under the first.
    """
    by_message = silver.select(
        *message_key_columns(silver), parent_dir_name().alias("folder")
    ).groupBy(*message_key_columns(silver))
    message_stats = by_message.agg(
        count(lit(1)).alias("rows"), collect_set("folder").alias("folders")
    )
    exploded = message_stats.select(
        "rows", posexplode("folders").alias("place", "folder")
    )
    row_count_expr = F.sum(when(col("place") == 0, col("rows")).otherwise(0))
    folder_counts = (
        exploded.groupBy(when(col("rows") > 1, col("folder")))
        .agg(row_count_expr)
        .collect()
    )
    return sum(row_count for _, row_count in folder_counts), {
        folder for folder, _ in folder_counts if folder is not None
    }


def _find_fragmented_folders(spark: SparkSession, path: str) -> set[str]:
    """Return the directories with small files from multiple writes, based on the write id in Spark's file names."""
    if not Location(spark, path).data_names():
        return set()
    with batched_listing(spark):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
        )
    write_id = regexp_replace("_metadata.file_name", r"^part-\d+-|[.-]c\d+\..*$", "")
    folder = parent_dir_name().alias("folder")
    small_files = files.filter(col("length") < SMALL_FILE_BYTES).select(
        folder, write_id.alias("write")
    )
    folder_stats = small_files.groupBy("folder").agg(
        (F.min("write") != F.max("write")).alias("several")
    )
    return {row.folder for row in folder_stats.filter("several").collect()}
