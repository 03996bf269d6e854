"""Load topic messages into gold and record the lineage of every message.

Each run processes the messages that have no lineage record yet through bronze, silver and gold. Every step reads
back the previous step's output, and the lineage is committed only if it reconciles with all three layers. Before
writing to gold, a run records which of its facts already exist, so a retry does not mistake facts appended by
the failed attempt for pre-existing ones.

This job replaces the ingestion, cleaning and loading streams. Do not run it alongside them.
"""

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from ticklake.functions.clock import format_run_timestamp
from ticklake.jobs.cleaning import append_cleaned
from ticklake.jobs.gold_load import load_gold, count_rows_per_day, find_candidate_facts
from ticklake.operators.balancing import lookup
from ticklake.operators.cleaning import is_usable, rename_columns, normalise_valid_ticks
from ticklake.operators.dedupe import first_per, message_key_columns
from ticklake.operators.ingest import landed_ticks
from ticklake.operators.messages import (
    OFFSET_KEY_COLUMNS,
    get_messages_at_offsets,
    find_unprocessed_messages,
)
from ticklake.operators.star import with_natural_key, measures_equal, with_fact_id
from ticklake.schemas import INSTANT, LONG, MEASURES, SILVER_SCHEMA, TEXT, schema
from ticklake.session import many_small_files
from ticklake.sources.bronze import write_bronze_batch, read_bronze
from ticklake.sources.gold import Gold
from ticklake.sources.runs import Run, RunTable
from ticklake.sources.scratch import materialize, temporary_folder
from ticklake.sources.silver import read_run_rows

log = logging.getLogger(__name__)

CORRUPT = "corrupt"
SKIPPED = "skipped"
STORED = "stored"
LOADED = "loaded"
DUPLICATE = "duplicate"
# Deduplication order: for each quote, the first message by broker time, offset and partition becomes the fact.
BROKER_ORDER = ("ingest_ts", "ingest_seq", "msg_partition")
LINEAGE_SCHEMA = schema(
    msg_partition=LONG,
    msg_offset=LONG,
    fate=TEXT,
    coin_id=TEXT,
    fact_id=TEXT,
    kept_partition=LONG,
    kept_offset=LONG,
    broker_ts=INSTANT,
)


class LineageMismatchError(RuntimeError):
    """Raised when a layer's contents do not reconcile with the lineage."""


def load_with_lineage(
    messages: DataFrame,
    bronze_path: str,
    silver_path: str,
    gold: Gold,
    lineage_path: str,
    run_ts: datetime | None = None,
) -> Counter[str]:
    """Load the messages not yet in the lineage table, add a lineage row for each, and return counts by outcome.

    The outcome (``fate`` column) is ``corrupt`` if the message is not a JSON object, ``skipped`` if cleaning
    rejects it, ``stored`` if its fact already existed in gold, or ``loaded`` if it became a fact. Otherwise it is
    a ``duplicate`` of the loaded message identified by ``kept_partition`` and ``kept_offset``.
    """
    table = lineage_table(gold.spark, lineage_path)
    outcome_counts = Counter()
    offsets = messages.select(*OFFSET_KEY_COLUMNS, "broker_ts")
    for run in table.runs(
        lambda: find_unprocessed_messages(offsets, table.read()).dropDuplicates(
            OFFSET_KEY_COLUMNS
        ),
        run_ts,
    ):
        with temporary_folder(gold.spark, "lineage") as temp_dir, many_small_files(
            gold.spark
        ):
            raw_ticks = landed_ticks(get_messages_at_offsets(messages, run.work()))
            batch_path = write_bronze_batch(
                raw_ticks, bronze_path, f"traced-{run.label}", run.is_repeat
            )
            ticks = materialize(
                read_bronze(gold.spark, batch_path), f"{temp_dir}/bronze"
            )

            append_cleaned(ticks, silver_path, run.time, may_be_repeat=run.is_repeat)
            run_rows = read_run_rows(
                gold.spark, silver_path, format_run_timestamp(run.time), SILVER_SCHEMA
            )
            silver = materialize(
                run_rows.join(ticks, message_key_columns(ticks), "left_semi"),
                f"{temp_dir}/silver",
            )

            facts = materialize(_load_facts(silver, gold, run), f"{temp_dir}/facts")
            lineage = materialize(
                build_message_lineage(ticks, facts), f"{temp_dir}/lineage"
            )
            outcome_counts += _verify_and_count_outcomes(
                lineage, run.work(), silver, facts
            )
            table.complete(run, lineage)
    log.info(
        "Accounted for %d messages: %s", outcome_counts.total(), dict(outcome_counts)
    )
    return outcome_counts


def lineage_table(spark: SparkSession, path: str) -> RunTable:
    return RunTable(spark, path, LINEAGE_SCHEMA)


def build_message_lineage(ticks: DataFrame, facts: DataFrame) -> DataFrame:
    """Build a lineage row for each bronze tick. ``facts`` holds the matching gold facts, flagged with ``is_appended``.

    For a loaded message, ``is_intact`` indicates whether its fact exists and has the same measures.
    """
    quotes = with_natural_key(
        with_fact_id(rename_columns(normalise_valid_ticks(ticks)))
    )
    first_quotes = first_per(
        quotes.select("fact_id", *BROKER_ORDER, *MEASURES), ["fact_id"], BROKER_ORDER
    )
    joined = first_quotes.alias("first").join(facts.alias("fact"), "fact_id", "left")
    loaded_messages = joined.filter(~col("is_appended").eqNullSafe(False)).select(
        "fact_id",
        col("msg_partition").alias("kept_partition"),
        col("ingest_seq").alias("kept_offset"),
        (col("is_appended").isNotNull() & measures_equal("first", "fact")).alias(
            "is_intact"
        ),
    )
    quote_keys = quotes.select(*BROKER_ORDER, "coin_id", "fact_id")
    enriched = lookup(
        quote_keys,
        materialize(loaded_messages),
        "fact_id",
        "left",
        spread_by=BROKER_ORDER,
    )
    is_loaded = (col("msg_partition") == col("kept_partition")) & (
        col("ingest_seq") == col("kept_offset")
    )
    valid_lineage = enriched.withColumn(
        "fate", when(is_loaded, LOADED).when(~is_loaded, DUPLICATE).otherwise(STORED)
    )
    rejected_outcome = when(col("is_corrupt"), CORRUPT).otherwise(SKIPPED).alias("fate")
    lineage = valid_lineage.unionByName(
        ticks.filter(~is_usable()).select(*BROKER_ORDER, rejected_outcome),
        allowMissingColumns=True,
    )
    return lineage.withColumnsRenamed(
        {"ingest_seq": "msg_offset", "ingest_ts": "broker_ts"}
    )


def _load_facts(silver: DataFrame, gold: Gold, run: Run) -> DataFrame:
    """Load gold and read back the facts matching silver's ids. ``is_appended`` flags those added by this run."""
    rows_per_day = count_rows_per_day(silver)
    fact_ids = with_fact_id(silver).select("fact_id").distinct()

    def read_matching_facts() -> DataFrame:
        return find_candidate_facts(silver, gold, rows_per_day).join(
            fact_ids, "fact_id", "left_semi"
        )

    gold.open_for_writing()
    existing_ids = run.record(
        "held", read_matching_facts().select("fact_id", lit(True).alias("was_held"))
    )
    load_gold(silver, gold, run.time, order=BROKER_ORDER)
    # Another job may have loaded some facts while this run was interrupted; those carry that job's processed_at.
    is_appended = col("was_held").isNull() & (
        col("processed_at") == format_run_timestamp(run.time)
    )
    return (
        read_matching_facts()
        .join(existing_ids, "fact_id", "left")
        .select("fact_id", *MEASURES, is_appended.alias("is_appended"))
    )


def _verify_and_count_outcomes(
    lineage: DataFrame, offsets: DataFrame, silver: DataFrame, facts: DataFrame
) -> Counter[str]:
    outcome_stats = (
        lineage.groupBy("fate").agg(count("fate"), count_if("is_intact")).collect()
    )
    outcome_counts, intact_counts = (
        Counter({row.fate: row[index] for row in outcome_stats}) for index in (1, 2)
    )
    checks = {
        "messages in bronze": (offsets.count(), outcome_counts.total()),
        "ticks in silver": (
            outcome_counts[STORED] + outcome_counts[LOADED] + outcome_counts[DUPLICATE],
            silver.count(),
        ),
        "facts appended to gold": (
            outcome_counts[LOADED],
            facts.filter("is_appended").count(),
        ),
        "facts with the numbers of their message": (
            outcome_counts[LOADED],
            intact_counts[LOADED],
        ),
    }
    mismatches = [
        f"{actual} {label} instead of {expected}"
        for label, (expected, actual) in checks.items()
        if actual != expected
    ]
    if mismatches:
        raise LineageMismatchError(f"Found {', '.join(mismatches)}")
    return outcome_counts
