"""Clean bronze ticks into silver and quarantine rejected ticks."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ticklake.functions.clock import utc_day
from ticklake.functions.strict_json import ALLOW_DUPLICATE_KEYS_CONF
from ticklake.operators.cleaning import (
    CURRENCY,
    SOURCE,
    clean_ticks,
    load_count_aggregates,
    filter_rejected_ticks,
)
from ticklake.operators.dedupe import collect_distinct_days, except_all_skew_safe
from ticklake.operators.fields import (
    DiscoveredField,
    discover_fields,
    with_discovered_fields,
)
from ticklake.schemas import (
    BRONZE_SCHEMA,
    DATE,
    EMPTY_SCHEMA,
    SILVER_SCHEMA,
    TEXT,
    schema,
)
from ticklake.session import many_small_files, settings
from ticklake.sources.access import create_append_writer, stored_parquet
from ticklake.sources.bronze import read_bronze
from ticklake.sources.rewrites import finish_rewrite
from ticklake.sources.scratch import cached
from ticklake.sources.silver import read_run_rows, silver_sink, discover_extra_fields
from ticklake.sources.symbol_folders import SYMBOL_PARTITION_COLUMN

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5
QUARANTINE_SCHEMA = schema(BRONZE_SCHEMA, reasons=TEXT, arrival_day=DATE)
# Message fields must not collide with these columns. Spark uses ``_metadata`` for source file metadata.
RESERVED_NAMES = (
    *BRONZE_SCHEMA.names,
    *SILVER_SCHEMA.names,
    "msg_offset",
    SYMBOL_PARTITION_COLUMN,
    "_metadata",
)


@dataclass(frozen=True)
class CleaningReport:
    """Row counts, sample cleaned rows and discovered fields from a cleaning run."""

    loaded: int
    skipped: int
    sample: tuple[Row, ...] = ()
    fields: tuple[DiscoveredField, ...] = ()


def bronze_to_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    run_ts: datetime | None = None,
    *,
    currency: str = CURRENCY,
    source: str = SOURCE,
    extra_fields: StructType = EMPTY_SCHEMA,
    infer_fields: bool = False,
) -> CleaningReport:
    """Clean all ticks under ``bronze_path`` and append them to silver.

    Intended for a one-off backlog. For incremental loads, use ``silver_stream``, which tracks
    processed files. With ``infer_fields``, undeclared fields are also written to silver as typed
    columns; inferring them takes an extra pass over bronze.
    """
    with settings(spark, ALLOW_DUPLICATE_KEYS_CONF), many_small_files(spark):
        ticks, fields = (
            read_bronze(spark, bronze_path, extra_fields, keep_undeclared=infer_fields),
            (),
        )
        if infer_fields:
            finish_rewrite(spark, silver_path)
            existing_fields = discover_extra_fields(spark, silver_path)
            fields = discover_fields(
                ticks, [*RESERVED_NAMES, *extra_fields.names], existing_fields
            )
            ticks = with_discovered_fields(ticks, fields)
        for field in fields:
            log.info("Found the field %s", field)
        return replace(
            append_cleaned(
                ticks, silver_path, run_ts, currency=currency, source=source
            ),
            fields=fields,
        )


def append_cleaned(
    ticks: DataFrame,
    silver_path: str,
    run_ts: datetime | None = None,
    *,
    currency: str = CURRENCY,
    source: str = SOURCE,
    may_be_repeat: bool = False,
) -> CleaningReport:
    """Clean ``ticks`` and append them to silver, writing nothing if none are valid.

    Counts are observed during the write to avoid a second pass over the JSON. ``may_be_repeat`` makes
    retries idempotent by excluding rows already written by an interrupted attempt with the same ``run_ts``.
    """
    run_ts = run_ts or datetime.now(UTC)
    cleaned_df = clean_ticks(ticks, run_ts, currency, source)
    sample = cleaned_df.take(SAMPLE_ROWS)
    if not sample:
        return _log_report(CleaningReport(loaded=0, skipped=ticks.count()))

    processed_at = sample[0].processed_at
    existing_df = (
        read_run_rows(ticks.sparkSession, silver_path, processed_at, cleaned_df.schema)
        if may_be_repeat
        else None
    )
    if existing_df is not None and not existing_df.isEmpty():
        silver_sink(except_all_skew_safe(cleaned_df, existing_df), silver_path)
        counts = ticks.agg(*load_count_aggregates()).first().asDict()
    else:
        observation = Observation()
        silver_sink(
            clean_ticks(
                ticks.observe(observation, *load_count_aggregates()),
                run_ts,
                currency,
                source,
            ),
            silver_path,
        )
        counts = observation.get
    return _log_report(
        CleaningReport(counts["loaded"], counts["skipped"], tuple(sample))
    )


def quarantine(ticks: DataFrame, quarantine_path: str) -> int:
    """Quarantine rejected bronze ticks with their rejection reasons and return the number of rows added.

    Only rows not already quarantined are appended, so the job is idempotent.
    """
    spark = ticks.sparkSession
    rejected_df = filter_rejected_ticks(ticks).withColumn(
        "arrival_day", utc_day("ingest_ts")
    )
    with cached(rejected_df.to(QUARANTINE_SCHEMA)) as pending_df:
        partitions = {
            f"arrival_day={day}"
            for day in collect_distinct_days(pending_df, col("arrival_day"))
        }
        existing_df = stored_parquet(
            spark, quarantine_path, QUARANTINE_SCHEMA, partitions
        )
        if not existing_df.isEmpty():
            pending_df = except_all_skew_safe(pending_df, existing_df)
        rows_added = pending_df.count()
        if rows_added:
            create_append_writer(
                pending_df.hint("rebalance", "arrival_day")
            ).partitionBy("arrival_day").parquet(quarantine_path)
    log.info("Quarantined %d ticks", rows_added)
    return rows_added


def quarantine_scan(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the quarantined ticks."""
    return stored_parquet(spark, quarantine_path, QUARANTINE_SCHEMA)


def _log_report(report: CleaningReport) -> CleaningReport:
    log.info("Loaded %d ticks, skipped %d", report.loaded, report.skipped)
    if not report.loaded:
        log.warning(
            "Nothing to load: none of %d ticks is usable, so silver is left as it is",
            report.skipped,
        )
    for row in report.sample:
        log.info("Cleaned: %s", row.asDict())
    return report
