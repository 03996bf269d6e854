"""Load responses into the versioned (SCD Type 2) star schema.

Dimension versions are committed before the facts that reference them, and both steps add only missing rows. The
load is therefore idempotent: reloading a batch adds nothing, and rerunning an interrupted load completes it.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ticklake.jobs.gold_load import count_rows_per_day
from ticklake.operators.dedupe import first_per
from ticklake.operators.sieve import sift
from ticklake.operators.versions import (
    FEED_ORDER,
    apply_scd2_changes,
    extract_ticks_with_api_id,
    find_version_starts,
    with_version,
)
from ticklake.sources.rewrites import finish_rewrite
from ticklake.sources.scratch import materialize, temporary_folder
from ticklake.sources.versioned_star import VersionedStar

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedLoadReport:
    """Row counts for a versioned load. A version opened and closed in one batch counts as both new and closed."""

    new_versions: int = 0
    closed_versions: int = 0
    new_facts: int = 0


def load_versioned(responses: DataFrame, star: VersionedStar) -> VersionedLoadReport:
    """Load a batch of responses, inserting the first tick for each new coin and source timestamp pair as a fact.

    As long as batches arrive in feed order, the result does not depend on batch boundaries. A late-arriving tick
    never modifies a closed version; its fact references the version that was valid at the time of the tick.
    """
    finish_rewrite(star.spark, star.version_path)
    with temporary_folder(star.spark, "versions") as temp_dir:
        ticks = materialize(extract_ticks_with_api_id(responses), f"{temp_dir}/ticks")
        if not (rows_per_day := count_rows_per_day(ticks)):
            return VersionedLoadReport()

        current_versions = star.versions(only_current=True)
        version_starts = materialize(
            find_version_starts(ticks, current_versions), f"{temp_dir}/starts"
        )
        new_coin_count_expr = count_distinct(
            when(col("last_version") == 0, col("api_id"))
        )
        new_version_count, new_coin_count = version_starts.agg(
            count("api_id"), new_coin_count_expr
        ).first()
        if new_version_count:
            star.replace_current(apply_scd2_changes(current_versions, version_starts))

        existing_ids = sift(
            star.facts(rows_per_day).select("quote_id"),
            ticks,
            "quote_id",
            sum(rows_per_day.values()),
        )
        new_quotes = first_per(ticks, ["quote_id"], FEED_ORDER).join(
            existing_ids, "quote_id", "left_anti"
        )
        min_fetched_at = timestamp_micros(
            lit(ticks.agg(F.min(unix_micros("fetched_at"))).first()[0])
        )
        candidate_versions = star.versions().filter(
            col("valid_to").isNull() | (col("valid_to") >= min_fetched_at)
        )
        new_fact_count = star.append_facts(
            with_version(
                materialize(new_quotes, f"{temp_dir}/facts"), candidate_versions
            )
        )
    report = VersionedLoadReport(
        new_version_count, new_version_count - new_coin_count, new_fact_count
    )
    log.info("%s", report)
    return report
