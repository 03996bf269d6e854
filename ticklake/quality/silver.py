"""Data quality reports on silver, covering details that the insert-only gold load discards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    lower,
    struct,
)

from ticklake.functions.clock import HOUR, floor_div, period
from ticklake.operators.cleaning import with_quote_time
from ticklake.operators.dedupe import arrival_order_columns, message_key_columns
from ticklake.operators.star import build_candidate_facts, measures_equal
from ticklake.operators.windows import with_preceding_aggregates, with_lag_lead
from ticklake.schemas import MEASURES
from ticklake.sources.scratch import materialize

MESSAGES_PER_SLICE = 100_000


def get_distinct_symbols(silver: DataFrame) -> DataFrame:
    """Return the distinct lowercase symbols, which are silver's partition values."""
    return silver.select(lower("symbol").alias("symbol_key")).distinct()


def summarize_symbol_partitions(silver: DataFrame) -> DataFrame:
    """Return row count, message count and arrival range per partition. Duplicate rows indicate a need for compaction."""
    return silver.groupBy(lower("symbol").alias("symbol_key")).agg(
        count(lit(1)).alias("row_count"),
        count_distinct(struct(*message_key_columns(silver))).alias("messages"),
        F.min("ingest_ts").alias("first_arrival"),
        F.max("ingest_ts").alias("last_arrival"),
    )


def summarize_cleaning_runs(silver: DataFrame) -> DataFrame:
    """Count the appended rows and first-seen messages of each cleaning run.

    A run with few new messages has reprocessed old bronze files.
    """
    message_keys = message_key_columns(silver)
    run_stats = silver.groupBy("processed_at").agg(
        count(lit(1)).alias("row_count"),
        F.min("ingest_ts").alias("first_arrival"),
        F.max("ingest_ts").alias("last_arrival"),
    )
    first_runs = silver.groupBy(*message_keys).agg(
        F.min("processed_at").alias("processed_at")
    )
    new_message_counts = first_runs.groupBy("processed_at").agg(
        count(lit(1)).alias("new_messages")
    )
    return run_stats.join(new_message_counts, "processed_at", "left").fillna(
        {"new_messages": 0}
    )


def find_conflicting_quotes(silver: DataFrame) -> DataFrame:
    """Find quotes that arrived with conflicting measures. Gold keeps only the first version."""
    by_arrival = struct(*arrival_order_columns(silver), "price")
    quotes = silver.groupBy("symbol", "timestamp").agg(
        count_distinct(struct(*MEASURES)).alias("versions"),
        count_distinct(struct(*message_key_columns(silver))).alias("messages"),
        F.min(by_arrival).alias("first"),
        F.max(by_arrival).alias("last"),
    )
    return quotes.filter(col("versions") > 1).select(
        "symbol",
        "timestamp",
        "versions",
        "messages",
        col("first.price").alias("first_price"),
        col("last.price").alias("last_price"),
        col("first.ingest_ts").alias("first_arrival"),
        col("last.ingest_ts").alias("last_arrival"),
    )


def reconcile(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile silver with gold, counting per coin the facts that match, differ or exist in only one layer."""
    expected_facts = build_candidate_facts(silver).alias("new")
    stored_facts = facts.alias("old")
    joined = expected_facts.join(
        stored_facts, col("new.fact_id") == col("old.fact_id"), "full"
    )
    in_silver = col("new.fact_id").isNotNull()
    in_gold = col("old.fact_id").isNotNull()
    is_match = measures_equal("new", "old")
    return joined.groupBy(coalesce("old.coin_id", "new.coin_id").alias("coin_id")).agg(
        count_if(in_silver & in_gold & is_match).alias("matching"),
        count_if(in_silver & in_gold & ~is_match).alias("differing"),
        count_if(~in_gold).alias("silver_only"),
        count_if(~in_silver).alias("gold_only"),
    )


def build_name_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's names, with validity ranges based on source time.

    A row that repeats the previous row's name starts no version, so it can be dropped within any
    contiguous range of the sort order. Consecutive duplicates are removed first within each quote time,
    because a stale quote can be polled indefinitely, and then across each symbol's hourly buckets.
    """
    order_by = ["quoted_at", *message_key_columns(silver), "processed_at", "coin_name"]
    hour_bucket = period("quoted_at", HOUR)
    name = col("coin_name")
    observations = with_quote_time(silver).select("symbol", *order_by).distinct()

    # If messages have a topic partition, their sequence numbers are ordered only within that partition.
    slice_keys = [
        *message_key_columns(silver)[:-1],
        floor_div(col("ingest_seq"), MESSAGES_PER_SLICE),
    ]
    poll_window = Window.partitionBy("symbol", "quoted_at", *slice_keys).orderBy(
        *order_by
    )
    is_change = ~name.eqNullSafe(col("previous"))
    deduped = (
        observations.withColumn("previous", lag(name).over(poll_window))
        .filter(is_change)
        .drop("previous")
    )
    changes = materialize(
        with_lag_lead(
            deduped, ["symbol"], order_by, hour_bucket, name, previous=-1
        ).filter(is_change)
    )

    versions = with_lag_lead(
        changes, ["symbol"], order_by, hour_bucket, col("quoted_at"), valid_to=1
    )
    return with_preceding_aggregates(
        versions, ["symbol"], order_by, hour_bucket, earlier=(F.sum, lit(1))
    ).select(
        "symbol",
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version"),
        "coin_name",
        col("quoted_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
