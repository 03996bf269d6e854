"""Replay the messages skipped by cleaning to recover quotes that would otherwise never reach gold.

A run first classifies every skipped message that has no outcome yet and persists the result. Only then does it
write to silver, gold and the dead-letter table. This prevents a retry from finding its own facts in gold and
misclassifying their messages as covered.
"""

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from ticklake.functions.keys import fact_id, normalize_symbol
from ticklake.jobs.cleaning import append_cleaned
from ticklake.jobs.gold_load import load_gold, count_rows_per_day, find_candidate_facts
from ticklake.operators.cleaning import (
    clean_ticks,
    is_usable,
    filter_rejected_ticks,
    normalise_valid_ticks,
)
from ticklake.operators.ingest import decode_ticks
from ticklake.operators.messages import OFFSET_KEY_COLUMNS, find_unprocessed_messages
from ticklake.operators.repairs import (
    RECOVERED,
    UNUSABLE,
    repair_ticks,
    with_repair_outcome,
)
from ticklake.operators.sieve import sift
from ticklake.schemas import (
    BRONZE_TICK_SCHEMA,
    INSTANT,
    LONG,
    MESSAGE_SCHEMA,
    NUMBER,
    TEXT,
    schema,
)
from ticklake.sources.access import stored_parquet, write_parquet_if_absent
from ticklake.sources.files import Location
from ticklake.sources.gold import Gold
from ticklake.sources.runs import RunTable
from ticklake.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = schema(
    msg_partition=LONG,
    msg_offset=LONG,
    outcome=TEXT,
    fact_id=TEXT,
    coin_id=TEXT,
    coin_name=TEXT,
    price=NUMBER,
    broker_ts=INSTANT,
)
DEAD_LETTER_SCHEMA = schema(MESSAGE_SCHEMA, reasons=TEXT)


def recover_skipped(
    messages: DataFrame,
    silver_path: str,
    gold: Gold,
    outcomes_path: str,
    dead_letters_path: str,
    run_ts: datetime | None = None,
) -> Counter[str]:
    """Reprocess the skipped messages that have no recorded outcome, and return counts by outcome.

    A message that is still ``unusable`` after ``repair_ticks`` is quarantined as a dead letter. A repaired message
    is ``covered`` if its quote already exists in gold, in a valid message or in an earlier repaired message, so a
    repair never replaces an original. All others are ``recovered`` and loaded into silver and gold.
    """
    spark = gold.spark
    table = outcome_table(gold.spark, outcomes_path)
    outcome_counts = Counter()
    with temporary_folder(spark, "recovery") as temp_dir:
        for run in table.runs(
            lambda: _classify_skipped_messages(messages, gold, table.read(), temp_dir),
            run_ts,
        ):
            classified = run.work()
            recovered = classified.filter(col("outcome") == RECOVERED).select(
                *BRONZE_TICK_SCHEMA.names, "msg_partition"
            )
            if not recovered.isEmpty():
                append_cleaned(
                    recovered, silver_path, run.time, may_be_repeat=run.is_repeat
                )
                load_gold(clean_ticks(recovered, run.time), gold, run.time)
            dead_letters = filter_rejected_ticks(classified).select(
                *DEAD_LETTER_SCHEMA.names
            )
            write_parquet_if_absent(
                dead_letters, Location(spark, dead_letters_path), f"run={run.label}"
            )

            column_mapping = {
                "fact_id": "fact_id",
                "coin_id": "coin_id",
                "coin_name": "name",
                "price": "price",
            }
            repaired_columns = [
                when(col("outcome") != UNUSABLE, col(source)).alias(target)
                for target, source in column_mapping.items()
            ]
            table.complete(
                run,
                classified.select(
                    *OFFSET_KEY_COLUMNS, "broker_ts", "outcome", *repaired_columns
                ),
            )
            outcome_counts += Counter(
                dict(classified.groupBy("outcome").count().collect())
            )
    log.info(
        "Replayed %d skipped messages: %s", outcome_counts.total(), dict(outcome_counts)
    )
    return outcome_counts


def outcome_table(spark: SparkSession, path: str) -> RunTable:
    return RunTable(spark, path, OUTCOME_SCHEMA)


def dead_letter_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined messages in their original form, with the validation rules they still fail after repair."""
    return stored_parquet(spark, path, DEAD_LETTER_SCHEMA, recursiveFileLookup="true")


def _classify_skipped_messages(
    messages: DataFrame, gold: Gold, processed: DataFrame, temp_dir: str
) -> DataFrame:
    """Return the skipped messages not in ``processed``, each with its repaired tick and outcome."""
    gold.open_for_writing()
    ticks = decode_ticks(messages, carried=["msg_offset", "broker_ts", "msg_value"])
    # Decode the topic only once. For valid messages, which are the vast majority, keep only the fact id.
    valid_fact_id = when(
        is_usable(), fact_id(normalize_symbol("symbol"), "timestamp")
    ).alias("fact_id")
    skipped_struct = when(
        ~is_usable(), struct(*BRONZE_TICK_SCHEMA.names, *MESSAGE_SCHEMA.names)
    ).alias("skipped")
    decoded = materialize(
        ticks.select(valid_fact_id, skipped_struct), f"{temp_dir}/decoded"
    )

    pending = find_unprocessed_messages(
        decoded.filter(col("fact_id").isNull()).select("skipped.*"), processed
    ).dropDuplicates(OFFSET_KEY_COLUMNS)
    repaired = materialize(repair_ticks(pending, gold.coins()), f"{temp_dir}/repaired")
    valid_repaired = normalise_valid_ticks(repaired)
    rows_per_day = count_rows_per_day(valid_repaired)
    original_ids = sift(
        decoded.select("fact_id").dropna(),
        valid_repaired,
        "fact_id",
        sum(rows_per_day.values()),
    )
    return with_repair_outcome(
        repaired,
        original_ids.union(
            find_candidate_facts(valid_repaired, gold, rows_per_day).select("fact_id")
        ),
    )
