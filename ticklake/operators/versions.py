"""SCD Type 2 history of each coin's name and ticker, keyed by the quote API's id.

A version is a maximal run of one coin's consecutive ticks with the same name and ticker. Each version stores
the exact feed position at which it started, so any tick, including a replayed one, can be matched to the
version in effect at its position without additional state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    to_json,
    upper,
)

from ticklake.functions.clock import HOUR, period
from ticklake.operators.balancing import lookup
from ticklake.operators.cleaning import rename_columns, normalise_valid_ticks
from ticklake.operators.ingest import TICK_FIELDS, flatten_responses
from ticklake.operators.windows import with_preceding_aggregates, with_lag_lead
from ticklake.schemas import COIN_VERSION_SCHEMA, MEASURES

FEED_ORDER = ["fetched_at", "response_id", "position"]
TRACKED_COLUMNS = ["coin_name", "symbol"]


def extract_ticks_with_api_id(responses: DataFrame) -> DataFrame:
    """Extract valid ticks that have an ``api_id``, with silver column names and a ``quote_id`` per coin and source time."""
    coins = (
        flatten_responses(responses)
        .filter(col("api_id").isNotNull())
        .withColumnsRenamed(TICK_FIELDS)
    )
    ticks = rename_columns(
        normalise_valid_ticks(coins.withColumn("symbol", upper("symbol")))
    )
    # Hash a JSON array because an id may contain any delimiter and a null timestamp must remain distinct.
    quote_id = sha2(to_json(array("api_id", "timestamp")), 256).alias("quote_id")
    return ticks.select(
        quote_id, "api_id", "timestamp", *MEASURES, *TRACKED_COLUMNS, *FEED_ORDER
    )


def find_version_starts(ticks: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ticks that start a new version, with their coin's ``current`` version number as ``last_version``.

    Ticks from before the current version's start are ignored, so history is never rewritten.
    """
    start = struct(col("valid_from").alias("fetched_at"), *FEED_ORDER[1:]).alias(
        "start"
    )
    current_state = current.select(
        "api_id",
        start,
        struct(*TRACKED_COLUMNS).alias("label"),
        col("version").alias("last_version"),
    )
    joined = lookup(
        ticks.select("api_id", *TRACKED_COLUMNS, *FEED_ORDER),
        current_state,
        "api_id",
        "left",
        spread_by=FEED_ORDER,
    )
    newer_ticks = joined.filter(
        col("start").isNull() | (struct(*FEED_ORDER) > col("start"))
    )
    with_previous = with_lag_lead(
        newer_ticks,
        ["api_id"],
        FEED_ORDER,
        _fetch_hour(),
        struct(*TRACKED_COLUMNS),
        previous=-1,
    )
    version_starts = with_previous.filter(
        ~struct(*TRACKED_COLUMNS).eqNullSafe(coalesce("previous", "label"))
    )
    return version_starts.select(
        "api_id",
        *TRACKED_COLUMNS,
        *FEED_ORDER,
        coalesce("last_version", lit(0)).alias("last_version")
    )


def apply_scd2_changes(current: DataFrame, version_starts: DataFrame) -> DataFrame:
    """Return the new versions from ``version_starts`` and the ``current`` versions, closing any that are superseded."""
    with_valid_to = with_lag_lead(
        version_starts,
        ["api_id"],
        FEED_ORDER,
        _fetch_hour(),
        col("fetched_at"),
        valid_to=1,
    )
    with_prior_count = with_preceding_aggregates(
        with_valid_to, ["api_id"], FEED_ORDER, _fetch_hour(), earlier=(F.sum, lit(1))
    )
    version_number = (col("last_version") + coalesce("earlier", lit(0)) + 1).cast("int")
    new_versions = _with_version_id(
        with_prior_count.withColumns(
            {"version": version_number, "valid_from": col("fetched_at")}
        )
    )
    end_times = version_starts.groupBy("api_id").agg(
        F.min("fetched_at").alias("valid_to")
    )
    return new_versions.select(*COIN_VERSION_SCHEMA.names).unionByName(
        current.drop("valid_to").join(end_times, "api_id", "left")
    )


def with_version(ticks: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version`` and ``version_id`` as of each tick's feed position; ticks before all versions get version 1."""
    version_starts = versions.select(
        "api_id", col("valid_from").alias("fetched_at"), *FEED_ORDER[1:], "version"
    )
    combined = ticks.unionByName(version_starts, allowMissingColumns=True).withColumn(
        "is_tick", col("version").isNull()
    )
    versioned = with_preceding_aggregates(
        combined,
        ["api_id"],
        [*FEED_ORDER, "is_tick"],
        _fetch_hour(),
        in_force=(F.max, col("version")),
    )
    effective_version = coalesce("in_force", lit(1)).alias("version")
    return _with_version_id(
        versioned.filter("is_tick").select(*ticks.columns, effective_version)
    )


def _with_version_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("version_id", concat_ws("#", "api_id", "version"))


def _fetch_hour() -> Column:
    return period("fetched_at", HOUR)
