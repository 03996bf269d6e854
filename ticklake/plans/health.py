"""Data quality reports for the API, the topic and the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators.ingest import last_write_wins
from ticklake.quality import api, bronze, gold, silver, sketches, topic
from ticklake.schemas import BRONZE_TICK_SCHEMA
from ticklake.sources.scratch import materialize, new_scratch_path
from ticklake.sources.tables import (
    BRONZE_TICKS,
    COINS,
    FACTS,
    MESSAGES,
    RESPONSES,
    SILVER_TICKS,
    WATCHED,
    read_table,
)


def poll_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty and successful API polls per hour."""
    return api.summarize_poll_health(read_table(spark, data_dir, RESPONSES))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each watched coin was requested, returned and priced."""
    return api.compute_watchlist_coverage(
        read_table(spark, data_dir, WATCHED), read_table(spark, data_dir, RESPONSES)
    )


def ticker_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct coins that gold merges because their tickers normalize to the same symbol."""
    return api.find_ticker_collisions(read_table(spark, data_dir, RESPONSES))


def coin_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of API coins connected by shared or reused tickers."""
    return api.find_connected_api_ids(read_table(spark, data_dir, RESPONSES))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in tick message payloads."""
    return topic.profile_payload_fields(read_table(spark, data_dir, MESSAGES))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from offset gaps in each topic partition."""
    return topic.find_offset_gaps(read_table(spark, data_dir, MESSAGES))


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded ticks, skipped ticks and violations of each rule, per arrival day and in total."""
    return bronze.compute_quality_counts(read_table(spark, data_dir, BRONZE_TICKS))


def bronze_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick per symbol and second, and how many it would overwrite if they shared a file."""
    latest_ticks = last_write_wins(read_table(spark, data_dir, BRONZE_TICKS))
    return latest_ticks.select("object_key", *BRONZE_TICK_SCHEMA.names, "overwritten")


def repeat_polls_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate quote rate per symbol and day."""
    return bronze.compute_duplicate_quote_rate(
        read_table(spark, data_dir, BRONZE_TICKS)
    )


def ingest_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between source time and arrival, per hour."""
    return bronze.summarize_ingest_lag(read_table(spark, data_dir, BRONZE_TICKS))


def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that arrived after a newer quote for the same symbol."""
    return bronze.find_out_of_order_ticks(read_table(spark, data_dir, BRONZE_TICKS))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per arrival day and estimate distinct symbols and quotes from the stored sketches."""
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, BRONZE_TICKS)
    )
    return sketches.estimate_distinct_counts(
        materialize(daily_sketches, new_scratch_path(spark, "daily-sketches"))
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between source time and arrival."""
    return sketches.estimate_lag_percentiles(read_table(spark, data_dir, BRONZE_TICKS))


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent symbols in bronze."""
    return sketches.find_hot_symbols(read_table(spark, data_dir, BRONZE_TICKS))


def silver_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List silver's symbol partitions and their sizes."""
    return silver.summarize_symbol_partitions(read_table(spark, data_dir, SILVER_TICKS))


def silver_cleaning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows each cleaning run appended to silver, and how many were new."""
    return silver.summarize_cleaning_runs(read_table(spark, data_dir, SILVER_TICKS))


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that arrived more than once with conflicting values."""
    return silver.find_conflicting_quotes(read_table(spark, data_dir, SILVER_TICKS))


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against the stored facts for each coin."""
    return silver.reconcile(
        read_table(spark, data_dir, SILVER_TICKS), read_table(spark, data_dir, FACTS)
    )


def gold_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the star schema's keys, referential integrity and values."""
    return gold.audit_integrity(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, COINS)
    )


def same_instant_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate facts caused by different timestamp formats for the same instant."""
    return gold.find_same_instant_facts(read_table(spark, data_dir, FACTS))


def load_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored facts' daily latency from source time to cleaning, against a two-hour target."""
    return gold.summarize_load_latency(read_table(spark, data_dir, FACTS))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in each coin's quotes."""
    return gold.feed_gaps(read_table(spark, data_dir, FACTS))


def stale_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins in the dimension with stale quotes or none at all."""
    return gold.find_stale_coins(
        read_table(spark, data_dir, COINS), read_table(spark, data_dir, FACTS)
    )


def market_cap_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose market cap does not match price times supply."""
    return gold.find_market_cap_mismatches(read_table(spark, data_dir, FACTS))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to neighbouring quotes."""
    return gold.find_price_spikes(read_table(spark, data_dir, FACTS))
