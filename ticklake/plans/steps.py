"""Individual pipeline steps, each applied to a full table so its output can be inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ticklake.functions import clock, keys
from ticklake.operators import cleaning, ingest, star
from ticklake.plans.replay import CLEANING_TIME, LOAD_TIME, materialize_scan
from ticklake.quality import silver
from ticklake.schemas import BRONZE_TICK_SCHEMA, SILVER_TICK_SCHEMA
from ticklake.sources.bronze import read_bronze, bronze_sink
from ticklake.sources.scratch import new_scratch_path
from ticklake.sources.silver import read_silver, silver_sink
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


def watched_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response elements that pass the watchlist filter, plus any unparseable responses."""
    coins = ingest.flatten_responses(read_table(spark, data_dir, RESPONSES))
    return ingest.filter_by_watchlist(coins, read_table(spark, data_dir, WATCHED)).drop(
        "corrupt_text"
    )


def projected_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each response element onto the tick fields."""
    return ingest.project_ticks(
        ingest.flatten_responses(read_table(spark, data_dir, RESPONSES))
    )


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that would be published, with their values cast to strings."""
    messages = ingest.build_tick_messages(
        read_table(spark, data_dir, RESPONSES), read_table(spark, data_dir, WATCHED)
    )
    return messages.withColumn("msg_value", col("msg_value").cast("string")).drop(
        "msg_id"
    )


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into a tick, keeping the raw text of corrupt messages."""
    return ingest.decode_ticks(read_table(spark, data_dir, MESSAGES)).drop(
        "corrupt_bytes"
    )


def routing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bronze symbol with its partition key and tick count."""
    symbol_counts = (
        read_table(spark, data_dir, BRONZE_TICKS)
        .groupBy("symbol")
        .agg(count(lit(1)).alias("ticks"))
    )
    return symbol_counts.withColumn("symbol_key", keys.routing_key("symbol"))


def normalized_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bronze symbol with its normalized form and tick count."""
    ticks = read_table(spark, data_dir, BRONZE_TICKS)
    symbol_counts = ticks.groupBy(col("symbol").alias("raw_symbol")).agg(
        count(lit(1)).alias("ticks")
    )
    return symbol_counts.withColumn("symbol", keys.normalize_symbol("raw_symbol"))


def object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze tick's object key in a layout with one file per symbol and second."""
    ticks = read_table(spark, data_dir, BRONZE_TICKS)
    return ticks.select(
        "ingest_seq", keys.object_key("symbol", "ingest_ts").alias("object_key")
    )


def arrival_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze tick's arrival time in the ISO format used for run timestamps."""
    ticks = read_table(spark, data_dir, BRONZE_TICKS)
    return ticks.select("ingest_seq", clock.iso_stamp("ingest_ts").alias("arrived_at"))


def stored_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze as JSON partitioned by symbol and read it back."""
    bronze_path = new_scratch_path(spark, "bronze")
    bronze_sink(read_table(spark, data_dir, BRONZE_TICKS), bronze_path)
    return materialize_scan(
        read_bronze(spark, bronze_path).select(*BRONZE_TICK_SCHEMA.names)
    )


def valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze ticks that pass validation, unmodified."""
    return cleaning.filter_valid_ticks(read_table(spark, data_dir, BRONZE_TICKS))


def renamed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the bronze columns to their silver names."""
    return cleaning.rename_columns(read_table(spark, data_dir, BRONZE_TICKS))


def stamped_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the silver lineage columns to the bronze ticks."""
    return cleaning.add_lineage(
        read_table(spark, data_dir, BRONZE_TICKS), CLEANING_TIME
    )


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as Parquet partitioned by symbol and read it back."""
    silver_path = new_scratch_path(spark, "silver")
    silver_sink(read_table(spark, data_dir, SILVER_TICKS), silver_path)
    return materialize_scan(
        read_silver(spark, silver_path).select(*SILVER_TICK_SCHEMA.names)
    )


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lower-cased symbols in silver."""
    return silver.get_distinct_symbols(read_table(spark, data_dir, SILVER_TICKS))


def coins_by_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin dimension with the symbol as its natural key, regardless of the stored id."""
    return star.with_natural_key(read_table(spark, data_dir, COINS))


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin attributes from the first silver row for each symbol."""
    return star.deduplicate_dim(read_table(spark, data_dir, SILVER_TICKS))


def candidate_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate dimension rows from silver alone."""
    return star.project_dim(
        star.deduplicate_dim(read_table(spark, data_dir, SILVER_TICKS)), LOAD_TIME
    )


def new_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension rows that a load would insert."""
    return star.new_dim_rows(
        read_table(spark, data_dir, SILVER_TICKS),
        read_table(spark, data_dir, COINS),
        LOAD_TIME,
    )


def combined_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the existing dimension with the candidates from silver, keeping the existing row on conflict."""
    return star.merge_dim(
        read_table(spark, data_dir, COINS), candidate_coins(spark, data_dir)
    )


def silver_of_known_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows whose symbol is in the existing dimension, with their coin id."""
    return star.lookup_coin_ids(
        read_table(spark, data_dir, SILVER_TICKS), read_table(spark, data_dir, COINS)
    )


def silver_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fact id to each silver row."""
    return star.with_fact_id(read_table(spark, data_dir, SILVER_TICKS))


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by fact id, keeping the first row to arrive."""
    return star.deduplicate_facts(read_table(spark, data_dir, SILVER_TICKS))


def candidate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate facts from silver alone."""
    return star.build_candidate_facts(read_table(spark, data_dir, SILVER_TICKS))


def new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that a load would insert."""
    return star.new_fact_rows(
        candidate_facts(spark, data_dir), read_table(spark, data_dir, FACTS)
    )
