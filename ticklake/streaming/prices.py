"""Streaming price outputs: OHLC candles, the latest quote per symbol, and price jump alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import MINUTE, period
from ticklake.operators.cleaning import (
    filter_priced_quotes,
    rename_columns,
    normalise_valid_ticks,
    with_quote_time,
)
from ticklake.operators.dedupe import (
    arrival_order_columns,
    first_per,
    message_key_columns,
)
from ticklake.operators.ingest import decode_ticks
from ticklake.operators.windows import with_preceding_aggregates
from ticklake.schemas import INSTANT, LONG, NUMBER, TEXT, schema
from ticklake.sources.batch_tables import BatchTable, WindowedStateLog
from ticklake.sources.scratch import cached
from ticklake.streaming.batches import (
    SharedBatchSequence,
    create_foreach_batch_writer,
    create_running_aggregate_writer,
)
from ticklake.streaming.runner import POLL_INTERVAL, start

CANDLE_WIDTH = 5 * MINUTE
JUMP_THRESHOLD = 0.05

CANDLE_SCHEMA = schema(
    symbol=TEXT,
    window_start=INSTANT,
    open=NUMBER,
    high=NUMBER,
    low=NUMBER,
    close=NUMBER,
    quotes=LONG,
)
SEEN_QUOTE_SCHEMA = schema(
    period=LONG,
    symbol=TEXT,
    timestamp=TEXT,
    quoted_at=INSTANT,
    ingest_ts=INSTANT,
    msg_partition=LONG,
    ingest_seq=LONG,
    price=NUMBER,
)
LATEST_QUOTE_SCHEMA = schema(
    symbol=TEXT,
    coin_name=TEXT,
    quoted_at=INSTANT,
    price=NUMBER,
    market_cap_usd=NUMBER,
    volume_24h_usd=NUMBER,
    ingest_ts=INSTANT,
)
ACCEPTED_QUOTE_SCHEMA = schema(symbol=TEXT, quoted_at=INSTANT, price=NUMBER)
JUMP_SCHEMA = schema(
    schema(ingest_seq=LONG),
    ACCEPTED_QUOTE_SCHEMA,
    previous_quoted_at=INSTANT,
    previous_price=NUMBER,
    change=NUMBER,
)


def candle_table(root: str) -> BatchTable:
    """Return the output table of ``candle_stream`` under ``root``."""
    return BatchTable(f"{root}/candles", CANDLE_SCHEMA, ("symbol", "window_start"))


def latest_quote_table(root: str) -> BatchTable:
    """Return the output table of ``latest_quote_stream`` under ``root``."""
    return BatchTable(f"{root}/latest_quotes", LATEST_QUOTE_SCHEMA, ("symbol",))


def jump_table(root: str) -> BatchTable:
    """Return the output table of ``price_jump_stream`` under ``root``."""
    return BatchTable(f"{root}/price_jumps", JUMP_SCHEMA)


def candle_stream(
    messages: DataFrame, root: str, checkpoint: str, every: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Upsert five-minute event-time candles from a stream of topic messages.

    Quotes are deduplicated by earliest arrival. Topic partitions are consumed at different rates, so
    the earliest arrival may be processed last and invalidate a high or low. Quotes are therefore
    stored in a state log, and each batch recomputes the candles it affects.
    """
    table = candle_table(root)
    quote_log = WindowedStateLog(
        f"{root}/candle_quotes", SEEN_QUOTE_SCHEMA, CANDLE_WIDTH
    )
    ticks = with_quote_time(normalise_valid_ticks(decode_ticks(messages)))
    ticks = ticks.withColumn("period", period("quoted_at", CANDLE_WIDTH))
    arrival_columns = arrival_order_columns(ticks)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch.sparkSession, batch_id):
            return
        with cached(
            first_per(batch, ["symbol", "timestamp"], arrival_columns)
        ) as quotes:
            previous_quotes = quote_log.earlier(quotes, batch_id).join(
                quotes, ["symbol", "period"], "left_semi"
            )
            quote_log.append(quotes, batch_id)
            # A candle holds at most one quote per millisecond here, so it fits into one task.
            candle_quotes = quotes.unionByName(previous_quotes).repartition(
                "symbol", "period"
            )
            table.commit(
                _build_candles(
                    first_per(
                        candle_quotes,
                        ["symbol", "period", "timestamp"],
                        arrival_columns,
                    ),
                    arrival_columns,
                ),
                batch_id,
            )

    writer = ticks.select(*SEEN_QUOTE_SCHEMA.names).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, checkpoint, every)


def _build_candles(quotes: DataFrame, arrival_columns: list[str]) -> DataFrame:
    sort_key = struct("quoted_at", *arrival_columns, "price")
    candles = quotes.groupBy("symbol", "period").agg(
        F.min(sort_key)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(sort_key)["price"].alias("close"),
        count(lit(1)).alias("quotes"),
    )
    return candles.withColumn(
        "window_start", timestamp_micros(col("period") * CANDLE_WIDTH)
    )


def latest_quote_stream(
    ticks: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    numbering: SharedBatchSequence | None = None,
) -> StreamingQuery:
    """Upsert the latest quote per symbol by event time, breaking ties by earliest arrival.

    The state is one row per symbol, and a late tick never overwrites a newer quote.
    """
    quotes = rename_columns(filter_priced_quotes(normalise_valid_ticks(ticks)))
    # Store the message key with each quote to break ties against quotes from a later stream.
    table = replace(
        latest_quote_table(root),
        columns=schema(
            LATEST_QUOTE_SCHEMA, **dict.fromkeys(message_key_columns(quotes), LONG)
        ),
    )
    return start(
        create_running_aggregate_writer(
            quotes, _get_latest_quotes, _get_latest_quotes, table, numbering
        ),
        checkpoint,
        every,
    )


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    arrival_columns = arrival_order_columns(quotes)
    payload_columns = [
        name
        for name in LATEST_QUOTE_SCHEMA.names
        if name not in ("symbol", *arrival_columns)
    ]
    sort_key = struct(
        (-unix_micros("quoted_at")).alias("age"), *arrival_columns, *payload_columns
    )
    return (
        quotes.groupBy("symbol")
        .agg(F.min(sort_key).alias("quote"))
        .select("symbol", "quote.*")
    )


def price_jump_stream(
    ticks: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = POLL_INTERVAL,
    threshold: float = JUMP_THRESHOLD,
    numbering: SharedBatchSequence | None = None,
) -> StreamingQuery:
    """Append an alert whenever the relative change from the last accepted price exceeds ``threshold``.

    A tick is accepted if its event time is later than that of every earlier tick for its symbol, so
    duplicates, revisions and late ticks neither trigger an alert nor serve as its baseline. Each symbol's
    last accepted quote is stored in a table, which lets a batch distribute a hot symbol across many tasks.
    """
    alert_table = jump_table(root)
    state_table = BatchTable(
        f"{root}/last_accepted_quotes", ACCEPTED_QUOTE_SCHEMA, ("symbol",)
    )
    quotes = filter_priced_quotes(normalise_valid_ticks(ticks))
    arrival_columns = arrival_order_columns(quotes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state_table.has_batch(spark, batch_id):
            return
        with cached(
            _filter_accepted_ticks(batch, state_table.read(spark), arrival_columns)
        ) as accepted_ticks:
            alert_table.commit(
                accepted_ticks.filter(F.abs("change") > threshold), batch_id
            )
            latest_quotes = accepted_ticks.groupBy("symbol").agg(
                F.max(struct("quoted_at", "price")).alias("quote")
            )
            state_table.commit(latest_quotes.select("symbol", "quote.*"), batch_id)

    writer = create_foreach_batch_writer(
        quotes.select(*ACCEPTED_QUOTE_SCHEMA.names, *arrival_columns),
        process_batch,
        numbering,
    )
    return start(writer, checkpoint, every)


def _filter_accepted_ticks(
    batch: DataFrame, stored_quotes: DataFrame, arrival_columns: list[str]
) -> DataFrame:
    """Return the accepted ticks in a batch. Stored quotes have a null arrival time, so they sort first."""
    candidates = first_per(
        batch.unionByName(stored_quotes, allowMissingColumns=True),
        ["symbol", "quoted_at"],
        arrival_columns,
    )
    ingest_minute = coalesce(period("ingest_ts", MINUTE), lit(-(2**62)))
    with_previous = with_preceding_aggregates(
        candidates,
        ["symbol"],
        arrival_columns,
        ingest_minute,
        previous=(F.max, struct("quoted_at", "price")),
    )
    is_newer = col("previous").isNull() | (col("quoted_at") > col("previous.quoted_at"))
    return with_previous.filter(is_newer & col("ingest_ts").isNotNull()).select(
        "ingest_seq",
        *ACCEPTED_QUOTE_SCHEMA.names,
        col("previous.quoted_at").alias("previous_quoted_at"),
        col("previous.price").alias("previous_price"),
        (col("price") / col("previous.price") - 1).alias("change"),
    )
