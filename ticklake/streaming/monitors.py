"""Streaming monitors for the feed: data quality, gaps and new symbols."""

from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import HOUR, SECOND, micros_between, period
from ticklake.functions.keys import normalize_symbol
from ticklake.operators.cleaning import (
    is_usable,
    normalise_valid_ticks,
    filter_valid_ticks,
)
from ticklake.operators.dedupe import (
    arrival_order_columns,
    collect_distinct_days,
    first_per,
    message_key_columns,
)
from ticklake.schemas import FLAG, INSTANT, LONG, NUMBER, TEXT, schema
from ticklake.sources.batch_tables import REMOVED_COLUMN, BatchTable, WindowedStateLog
from ticklake.sources.scratch import cached
from ticklake.streaming.batches import (
    SharedBatchSequence,
    create_foreach_batch_writer,
    create_running_aggregate_writer,
)
from ticklake.streaming.runner import POLL_INTERVAL, start

ALERT_WINDOW, ALERT_SLIDE = "1 hour", "15 minutes"
ALERT_MIN_SKIPPED, ALERT_ONE_IN = 3, 10
SESSION_GAP = 300 * SECOND

QUALITY_WINDOW_SCHEMA = schema(
    window_start=INSTANT, ticks=LONG, skipped=LONG, skipped_share=NUMBER, alert=FLAG
)
SESSION_SCHEMA = schema(
    symbol=TEXT, session_start=INSTANT, session_end=INSTANT, ticks=LONG
)
LISTING_SCHEMA = schema(
    symbol=TEXT, raw_symbol=TEXT, coin_name=TEXT, first_price=NUMBER, first_seen=INSTANT
)


def quality_table(root: str) -> BatchTable:
    """Return the output table of ``quality_alert_stream`` under ``root``."""
    return BatchTable(
        f"{root}/quality_windows", QUALITY_WINDOW_SCHEMA, ("window_start",)
    )


def session_table(root: str) -> BatchTable:
    """Return the output table of ``feed_session_stream`` under ``root``."""
    return BatchTable(
        f"{root}/feed_sessions", SESSION_SCHEMA, ("symbol", "session_start")
    )


def listing_table(root: str) -> BatchTable:
    """Return the output table of ``new_listing_stream`` under ``root``."""
    return BatchTable(f"{root}/new_listings", LISTING_SCHEMA)


def quality_alert_stream(
    ticks: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    numbering: SharedBatchSequence | None = None,
) -> StreamingQuery:
    """Track the skip rate per one-hour sliding window, alerting when at least three ticks and 10% are skipped.

    There is no watermark, so late rows are never dropped; the state grows by only 96 windows a day.
    """
    writer = create_running_aggregate_writer(
        ticks,
        _aggregate_quality_windows,
        _merge_quality_windows,
        quality_table(root),
        numbering,
    )
    return start(writer, checkpoint, every)


def _aggregate_quality_windows(ticks: DataFrame) -> DataFrame:
    windows = ticks.groupBy(window("ingest_ts", ALERT_WINDOW, ALERT_SLIDE)).agg(
        count(lit(1)).alias("ticks"), count_if(~is_usable()).alias("skipped")
    )
    return _add_alert_columns(windows.withColumn("window_start", col("window.start")))


def _merge_quality_windows(windows: DataFrame) -> DataFrame:
    return _add_alert_columns(
        windows.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in ("ticks", "skipped"))
        )
    )


def _add_alert_columns(windows: DataFrame) -> DataFrame:
    skipped, total = col("skipped"), col("ticks")
    return windows.withColumns(
        {
            "skipped_share": skipped / total,
            "alert": (skipped >= ALERT_MIN_SKIPPED) & (skipped * ALERT_ONE_IN >= total),
        }
    )


def feed_session_stream(
    ticks: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    numbering: SharedBatchSequence | None = None,
) -> StreamingQuery:
    """Sessionize each symbol's ticks by arrival time, starting a new session after a gap of over five minutes.

    Ticks in the same five-minute bucket always share a session, so each batch is pre-aggregated into
    one interval per bucket: at most 288 per symbol per day, regardless of volume. The intervals are then
    merged with nearby existing sessions, so an arbitrarily late tick can extend or merge sessions.
    """
    key_columns = message_key_columns(ticks)
    table = session_table(root)
    seen_message_log = WindowedStateLog(
        f"{root}/session_messages",
        schema(period=LONG, **dict.fromkeys(key_columns, LONG)),
        SESSION_GAP,
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if table.has_batch(spark, batch_id):
            return
        with cached(batch_df.distinct()) as distinct_ticks:
            seen_keys = seen_message_log.earlier(distinct_ticks, batch_id).select(
                struct(*key_columns).alias("message")
            )
            new_ticks = distinct_ticks.join(
                seen_keys, struct(*key_columns) == col("message"), "left_anti"
            )
            intervals = new_ticks.groupBy("symbol", "period").agg(
                F.min("ingest_ts").alias("session_start"),
                F.max("ingest_ts").alias("session_end"),
                count(lit(1)).alias("ticks"),
            )
            existing_sessions = find_extendable_sessions(table, distinct_ticks)
            seen_message_log.append(distinct_ticks, batch_id)
            table.commit(
                _compute_session_changes(existing_sessions, intervals.drop("period")),
                batch_id,
            )

    valid_ticks = normalise_valid_ticks(ticks).withColumn(
        "period", period("ingest_ts", SESSION_GAP)
    )
    writer = create_foreach_batch_writer(
        valid_ticks.select("symbol", "ingest_ts", "period", *key_columns),
        upsert_sessions,
        numbering,
    )
    return start(writer, checkpoint, every)


def find_extendable_sessions(table: BatchTable, ticks: DataFrame) -> DataFrame:
    """Return the existing sessions that ``ticks`` may extend: those with the same symbols, near their arrival hours.

    A session's end never decreases, so the time filter can safely skip old row versions as well as old sessions.
    A very late tick adds one more range to the scan instead of widening it to cover all the time since.
    """
    hours = collect_distinct_days(ticks, period("ingest_ts", HOUR))
    consecutive_hour_runs = [
        [hour for _, hour in run]
        for _, run in groupby(enumerate(hours), lambda pair: pair[1] - pair[0])
    ]
    range_predicates = [
        f"session_end >= timestamp_micros({hour_run[0] * HOUR - SESSION_GAP})"
        f" AND session_start <= timestamp_micros({(hour_run[-1] + 1) * HOUR + SESSION_GAP})"
        for hour_run in consecutive_hour_runs
    ]
    return table.read(
        ticks.sparkSession,
        expr(" OR ".join(range_predicates) or "false"),
        ticks.select("symbol").distinct(),
    )


def _compute_session_changes(
    existing_sessions: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the sessions that ``intervals`` create or update, plus tombstones for sessions merged into them."""
    all_intervals = existing_sessions.withColumn("is_new", lit(False)).unionByName(
        intervals.withColumn("is_new", lit(True))
    )
    ordered_window = Window.partitionBy("symbol").orderBy("session_start", "is_new")
    previous_max_end = F.max("session_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = all_intervals.withColumn(
        "opens",
        coalesce(
            micros_between(previous_max_end, "session_start") > SESSION_GAP, lit(True)
        ),
    ).withColumn("session", count_if("opens").over(ordered_window))
    session_window = Window.partitionBy("symbol", "session")
    merged_df = sessionized_df.withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "ticks": F.sum("ticks").over(session_window),
            "is_changed": F.max("is_new").over(session_window),
            REMOVED_COLUMN: ~col("opens"),
        }
    )
    return merged_df.filter(col("is_changed") & (col("opens") | ~col("is_new")))


def new_listing_stream(
    ticks: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    numbering: SharedBatchSequence | None = None,
    *,
    coins: DataFrame,
) -> StreamingQuery:
    """Record one listing for each symbol missing from ``coins``, using its first valid tick."""
    table = listing_table(root)
    order_columns = arrival_order_columns(ticks)
    dim_symbols = coins.select("symbol")

    def append_new_listings(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if table.has_batch(spark, batch_id):
            return
        known_symbols = dim_symbols.unionByName(table.read(spark).select("symbol"))
        listings = first_per(batch_df, ["symbol"], order_columns).join(
            known_symbols, "symbol", "left_anti"
        )
        table.commit(listings.withColumnRenamed("ingest_ts", "first_seen"), batch_id)

    candidate_listings = filter_valid_ticks(ticks).select(
        normalize_symbol("symbol").alias("symbol"),
        col("symbol").alias("raw_symbol"),
        col("name").alias("coin_name"),
        col("price").alias("first_price"),
        *order_columns,
    )
    return start(
        create_foreach_batch_writer(candidate_listings, append_new_listings, numbering),
        checkpoint,
        every,
    )
