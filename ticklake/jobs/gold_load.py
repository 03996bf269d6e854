"""Silver to gold: the insert-only load of the star schema.

The dimension is appended before the facts, so a failure between the two leaves no orphaned facts.
Both appends insert only missing rows, so a rerun completes the load without creating duplicates.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, substring

from ticklake.functions.keys import UNDATED, quote_day
from ticklake.operators.balancing import estimate_size_bytes
from ticklake.operators.sieve import sift
from ticklake.operators.star import (
    OrderColumns,
    build_candidate_facts,
    new_dim_rows,
    new_fact_rows,
    with_fact_id,
)
from ticklake.session import many_small_files, settings
from ticklake.sources.gold import Gold
from ticklake.sources.scratch import cached, materialize, temporary_folder
from ticklake.sources.silver import read_silver

log = logging.getLogger(__name__)

SMALL_BATCH_ROWS = 2_000_000
# Cache silver up to this size: opening its many small files costs more than reading their contents.
CACHED_BYTES = 256 * 1024 * 1024
# Larger silver tables are first compacted into a temporary copy if their average file size is below this.
TINY_FILE_BYTES = 1024 * 1024
# Cap rows per file in that copy to avoid skew: otherwise a hot symbol ends up in one file, and one task per scan.
COPY_FILE_ROWS = 250_000


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a gold load. The ``existing_*`` counts are taken before the load, or None if not counted."""

    silver_rows: int = 0
    new_dim_rows: int = 0
    new_fact_rows: int = 0
    existing_dim_rows: int | None = None
    existing_fact_rows: int | None = None


def silver_to_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    run_ts: datetime | None = None,
) -> LoadReport:
    """Load all of silver into gold. If silver is empty, gold is left untouched."""
    with many_small_files(spark), _prepare_for_multiple_scans(
        read_silver(spark, silver_path)
    ) as silver:
        return load_gold(silver, Gold(spark, gold_path), run_ts, count_stored=True)


def load_gold(
    silver: DataFrame,
    gold: Gold,
    run_ts: datetime | None = None,
    count_stored: bool = False,
    order: OrderColumns = None,
) -> LoadReport:
    """Append the new coins and then the new facts from ``silver``.

    Reads only the ids of existing facts, and only from the day partitions that ``silver`` touches.
    ``count_stored`` also reads the footer of every existing file, so avoid it for frequent loads.
    """
    coins = gold.coins()
    rows_per_day, has_new_symbols = _count_days_and_detect_new_symbols(silver, coins)
    if not rows_per_day:
        log.warning("Nothing to load: silver is empty, so gold is left as it is")
        return LoadReport()

    gold.open_for_writing()
    report = LoadReport(silver_rows=sum(rows_per_day.values()))
    if count_stored:
        report = replace(
            report,
            existing_dim_rows=coins.count(),
            existing_fact_rows=gold.facts().count(),
        )
    if has_new_symbols:
        report = replace(
            report,
            new_dim_rows=gold.append_coins(new_dim_rows(silver, coins, run_ts, order)),
        )
    existing_facts = find_candidate_facts(silver, gold, rows_per_day)
    if report.silver_rows <= SMALL_BATCH_ROWS:
        # A batch this small has no hot keys, so existing facts can be filtered out before deduplicating.
        new_facts = build_candidate_facts(
            new_fact_rows(with_fact_id(silver), existing_facts), order
        )
    else:
        new_facts = new_fact_rows(build_candidate_facts(silver, order), existing_facts)
    report = replace(report, new_fact_rows=gold.append_facts(new_facts))
    log.info("%s", report)
    return report


def load_dim_coin(
    silver: DataFrame, gold: Gold, run_ts: datetime | None = None
) -> LoadReport:
    """Load only the coin dimension. Existing rows are never updated, even if a coin was renamed."""
    report = LoadReport(
        silver_rows=silver.count(), existing_dim_rows=gold.coins().count()
    )
    report = replace(report, new_dim_rows=append_new_coins(silver, gold, run_ts))
    log.info("%s", report)
    return report


def append_new_coins(
    silver: DataFrame, gold: Gold, run_ts: datetime | None = None
) -> int:
    """Append a dimension row for each new symbol and return the number of rows added."""
    return gold.append_coins(new_dim_rows(silver, gold.coins(), run_ts))


def find_candidate_facts(
    silver: DataFrame, gold: Gold, rows_per_day: dict[str, int]
) -> DataFrame:
    """Return a superset of the existing facts that share an id with a silver row.

    ``rows_per_day`` is the result of ``count_rows_per_day`` and is used for partition pruning. A Bloom
    filter of silver's ids is applied during the scan to avoid shuffling facts with no match in silver.
    """
    existing_facts = gold.facts(
        {*rows_per_day, UNDATED} if gold.is_filed_by_day() else None
    )
    return sift(
        existing_facts,
        with_fact_id(silver.select("symbol", "timestamp")),
        "fact_id",
        sum(rows_per_day.values()),
    )


def count_rows_per_day(silver: DataFrame) -> dict[str, int]:
    """Count silver rows per gold day partition. The collected result is bounded by the number of calendar days."""
    prefix_counts = silver.groupBy(
        substring("timestamp", 1, 10).alias("prefix")
    ).count()
    return dict(prefix_counts.groupBy(quote_day("prefix")).sum("count").collect())


@contextmanager
def _prepare_for_multiple_scans(silver: DataFrame) -> Iterator[DataFrame]:
    """Yield silver, cached or compacted if needed so that each scan does not reopen a small file per symbol."""
    size_bytes = estimate_size_bytes(silver)
    if size_bytes <= CACHED_BYTES:
        with cached(silver):
            yield silver
    elif size_bytes < TINY_FILE_BYTES * len(silver._jdf.inputFiles()):
        with temporary_folder(silver.sparkSession, "load") as temp_dir:
            with settings(
                silver.sparkSession,
                {"spark.sql.files.maxRecordsPerFile": COPY_FILE_ROWS},
            ):
                compacted = materialize(silver, f"{temp_dir}/silver")
            yield compacted
    else:
        yield silver


def _count_days_and_detect_new_symbols(
    silver: DataFrame, coins: DataFrame
) -> tuple[dict[str, int], bool]:
    """Return the row count per day and whether any symbol is missing from ``coins``, in a single scan of silver."""
    symbol_day_counts = silver.groupBy(
        "symbol", substring("timestamp", 1, 10).alias("prefix")
    ).count()
    known_symbols = coins.select("symbol", lit(True).alias("is_known")).distinct()
    # After aggregation each symbol has one row per day, so the join key is not skewed.
    joined = symbol_day_counts.join(known_symbols, "symbol", "left")
    day_stats = (
        joined.groupBy(quote_day("prefix"))
        .agg(F.sum("count"), bool_or(col("is_known").isNull()))
        .collect()
    )
    return {day: row_count for day, row_count, _ in day_stats}, any(
        has_new for _, _, has_new in day_stats
    )
