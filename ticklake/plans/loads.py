"""Replays of the jobs that move data from one stage to the next."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, when

from ticklake.functions.keys import routing_key
from ticklake.functions.names import named
from ticklake.jobs import cleaning, flow, gold_load, lineage
from ticklake.jobs.warehouse_load import sync_warehouse as load_warehouse
from ticklake.operators.balancing import spread
from ticklake.operators.cleaning import clean_ticks
from ticklake.operators.ingest import decode_ticks, flatten_responses, landed_ticks
from ticklake.operators.star import (
    build_candidate_facts,
    compute_load_counts,
    with_coin_attributes,
)
from ticklake.plans.replay import (
    CLEANING_TIME,
    LOAD_TIME,
    get_added_facts,
    append_json,
    append_parquet,
    create_scratch_gold,
    replay_batches,
    replay_arrival_partitions,
    split_by_time_midpoint,
    materialize_scan,
    generate_scratch_database_name,
    spans,
)
from ticklake.schemas import MEASURES, SILVER_TICK_SCHEMA, TICK_SCHEMA
from ticklake.sources import silver
from ticklake.sources.bronze import read_bronze, bronze_sink
from ticklake.sources.gold import DIM_TABLE, FACT_TABLE, Gold
from ticklake.sources.lake import Lake
from ticklake.sources.responses import read_responses
from ticklake.sources.scratch import new_scratch_path, temporary_folder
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
from ticklake.sources.topic import FolderTopic
from ticklake.sources.versioned_star import VersionedStar
from ticklake.sources.warehouse import Warehouse
from ticklake.streaming import ingest, layers

log = logging.getLogger(__name__)


def facts_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive facts from raw bronze ticks, cleaning and deduplicating in a single plan with no writes."""
    return build_candidate_facts(
        clean_ticks(read_table(spark, data_dir, BRONZE_TICKS), CLEANING_TIME)
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each API response into one row per coin, or one flagged row if it cannot be parsed."""
    return flatten_responses(read_table(spark, data_dir, RESPONSES)).drop(
        "fetched_at", "corrupt_text"
    )


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into a topic and return the published ticks."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    watchlist = read_table(spark, data_dir, WATCHED)
    replay_batches(
        spark,
        split_by_time_midpoint(
            spread(read_table(spark, data_dir, RESPONSES), "response_id"), "fetched_at"
        ),
        lambda input_dir, checkpoint: ingest.start_snapshot_stream(
            read_responses(spark, input_dir, streaming=True),
            watchlist,
            topic,
            checkpoint,
            every=None,
        ),
    )
    return decode_ticks(topic.log(spark)).select(*TICK_SCHEMA.names)


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze and return the bronze table."""
    bronze_path = new_scratch_path(spark, "bronze")
    replay_batches(
        spark,
        split_by_time_midpoint(
            spread(
                read_table(spark, data_dir, MESSAGES), "msg_partition", "msg_offset"
            ),
            "broker_ts",
        ),
        lambda input_dir, checkpoint: ingest.bronze_stream(
            spark, FolderTopic(input_dir), bronze_path, checkpoint, every=None
        ),
    )
    bronze_df = read_bronze(spark, bronze_path).select(
        "msg_partition",
        "ingest_seq",
        "ingest_ts",
        routing_key("symbol").alias("symbol_key"),
        *TICK_SCHEMA.names,
        "is_corrupt",
    )
    return materialize_scan(bronze_df)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze into an empty silver table and return that table."""
    silver_path = new_scratch_path(spark, "silver")
    with temporary_folder(spark, "bronze") as bronze_path:
        bronze_sink(read_table(spark, data_dir, BRONZE_TICKS), bronze_path)
        cleaning.bronze_to_silver(spark, bronze_path, silver_path, CLEANING_TIME)
    return materialize_scan(
        silver.read_silver(spark, silver_path).select(*SILVER_TICK_SCHEMA.names)
    )


def silver_inferred_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the topic with schema inference for extra fields, and return silver with those fields."""
    silver_path = new_scratch_path(spark, "silver")
    with temporary_folder(spark, "bronze") as bronze_path:
        bronze_sink(landed_ticks(read_table(spark, data_dir, MESSAGES)), bronze_path)
        cleaning.bronze_to_silver(
            spark, bronze_path, silver_path, CLEANING_TIME, infer_fields=True
        )
    extra_schema = silver.discover_extra_fields(spark, silver_path)
    non_null_field_names = [
        when(named(name).isNotNull(), lit(name)) for name in sorted(extra_schema.names)
    ]
    silver_df = silver.read_silver(spark, silver_path, extra_schema).select(
        "msg_partition",
        col("ingest_seq").alias("msg_offset"),
        *["coin_name", "symbol", *MEASURES, "timestamp"],
        concat_ws(",", *non_null_field_names).alias("further_fields"),
        to_json(struct(*map(named, extra_schema.names))).alias("further_values"),
    )
    return materialize_scan(silver_df)


def silver_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze files as they arrive and return the silver table."""
    silver_path = new_scratch_path(spark, "silver")
    replay_batches(
        spark,
        split_by_time_midpoint(read_table(spark, data_dir, BRONZE_TICKS), "ingest_ts"),
        lambda input_dir, checkpoint: layers.silver_stream(
            spark, input_dir, silver_path, checkpoint, every=None
        ),
        write=append_json,
    )
    return materialize_scan(
        silver.read_silver(spark, silver_path).select(*SILVER_TICK_SCHEMA.names)
    )


def silver_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a bronze that is filed by arrival hour and gets files out of turn; return silver without its run stamps."""
    silver_path = new_scratch_path(spark, "silver")
    replay_arrival_partitions(
        read_table(spark, data_dir, BRONZE_TICKS),
        "ingest_ts",
        lambda table_path, checkpoint, recheck: flow.run_cleaning_stream(
            spark, table_path, silver_path, checkpoint, None, recheck=recheck
        ),
        write=append_json,
    )
    return materialize_scan(
        silver.read_silver(spark, silver_path)
        .select(*SILVER_TICK_SCHEMA.names)
        .drop("processed_at")
    )


def symbol_slice(spark: SparkSession, data_dir: str, symbol: str = "qvx") -> DataFrame:
    """Write silver partitioned by symbol and read one symbol's partition."""
    silver_path = new_scratch_path(spark, "silver")
    silver.silver_sink(read_table(spark, data_dir, SILVER_TICKS), silver_path)
    return silver.read_symbol_partition(spark, silver_path, symbol).select(
        *SILVER_TICK_SCHEMA.names
    )


def gold_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a gold load would read and insert."""
    return compute_load_counts(
        *[read_table(spark, data_dir, name) for name in (SILVER_TICKS, COINS, FACTS)]
    )


def gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial gold load from silver and return each fact joined to its dimension row."""
    gold = Gold(spark, new_scratch_path(spark, "gold"))
    gold_load.load_gold(read_table(spark, data_dir, SILVER_TICKS), gold, LOAD_TIME)
    return with_coin_attributes(
        gold.facts(), gold.coins(), "coin_name", "source", "currency", "created_at"
    )


def dim_coin_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new silver symbols into the coin dimension and return the dimension."""
    gold = Gold(spark, new_scratch_path(spark, "gold"))
    read_table(spark, data_dir, COINS).write.parquet(gold.dim_path)
    gold_load.load_dim_coin(read_table(spark, data_dir, SILVER_TICKS), gold, LOAD_TIME)
    return gold.coins()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into a copy of the existing gold tables and return the full fact table."""
    gold = create_scratch_gold(spark, data_dir)
    with temporary_folder(spark, "silver") as silver_path:
        silver.silver_sink(read_table(spark, data_dir, SILVER_TICKS), silver_path)
        gold_load.silver_to_gold(spark, silver_path, gold.root, LOAD_TIME)
    return gold.facts()


def gold_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver files into a copy of the existing gold tables as they arrive and return the inserted facts."""
    gold = create_scratch_gold(spark, data_dir)
    initial_files = gold.fact_files()
    replay_batches(
        spark,
        split_by_time_midpoint(read_table(spark, data_dir, SILVER_TICKS), "ingest_ts"),
        lambda input_dir, checkpoint: layers.start_gold_stream(
            spark, input_dir, gold.root, checkpoint, every=None
        ),
    )
    return get_added_facts(gold, initial_files, data_dir)


def gold_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a silver that is filed by arrival hour and gets files out of turn; return the facts that were added."""
    gold = create_scratch_gold(spark, data_dir)
    initial_files = gold.fact_files()
    replay_arrival_partitions(
        read_table(spark, data_dir, SILVER_TICKS),
        "ingest_ts",
        lambda table_path, checkpoint, recheck: flow.load_arrivals(
            spark, table_path, gold.root, checkpoint, None, recheck=recheck
        ),
    )
    return get_added_facts(gold, initial_files, data_dir)


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze, load it into a copy of the existing gold tables and return the inserted facts."""
    gold = create_scratch_gold(spark, data_dir)
    initial_files = gold.fact_files()
    with temporary_folder(spark, "lake") as temp_dir:
        lake = Lake(temp_dir)
        append_json(read_table(spark, data_dir, BRONZE_TICKS), lake.bronze)
        flow.bronze_to_gold(spark, lake.bronze, lake.silver, gold.root, CLEANING_TIME)
    return get_added_facts(gold, initial_files, data_dir)


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic through bronze and silver into a copy of the existing gold tables; return per-message lineage."""
    gold = create_scratch_gold(spark, data_dir)
    lineage_path = new_scratch_path(spark, "lineage")
    with temporary_folder(spark, "lake") as temp_dir:
        lake = Lake(temp_dir)
        messages = read_table(spark, data_dir, MESSAGES)
        lineage.load_with_lineage(
            messages, lake.bronze, lake.silver, gold, lineage_path, CLEANING_TIME
        )
    return lineage.lineage_table(spark, lineage_path).read().drop("broker_ts")


def versioned_coin_star(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Stream the responses into a star schema keyed by API coin id; return each fact with its dimension version."""
    star = VersionedStar(spark, new_scratch_path(spark, "versioned"))
    replay_batches(
        spark,
        spans(read_table(spark, data_dir, RESPONSES), "fetched_at", batches),
        lambda input_dir, checkpoint: layers.start_versioned_star_stream(
            read_responses(spark, input_dir, streaming=True),
            star.root,
            checkpoint,
            every=None,
        ),
    )
    return star.joined()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold files into SQL tables with a late-arriving coin dimension, and return the two tables joined."""
    warehouse = _build_warehouse(spark, data_dir)
    coins = warehouse.table(DIM_TABLE)
    return with_coin_attributes(
        warehouse.table(FACT_TABLE), coins, *coins.drop("coin_id").columns
    )


def warehouse_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SQL tables, log five coins and return five facts."""
    warehouse = _build_warehouse(spark, data_dir)
    for coin in warehouse.preview(DIM_TABLE).collect():
        log.info("%s: %s", DIM_TABLE, coin.asDict())
    return warehouse.preview(FACT_TABLE)


def responses_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responses through every stage of an empty lake and return the warehouse facts with coin names."""
    lake = Lake(new_scratch_path(spark, "lake"))
    append_parquet(
        spread(read_table(spark, data_dir, RESPONSES), "response_id"), lake.responses
    )
    warehouse = flow.run_end_to_end(
        spark,
        lake,
        read_table(spark, data_dir, WATCHED),
        database=generate_scratch_database_name(),
    )
    return with_coin_attributes(
        warehouse.table(FACT_TABLE), warehouse.table(DIM_TABLE), "coin_name"
    )


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), generate_scratch_database_name()
    )
    facts = read_table(spark, data_dir, FACTS)
    in_first_batch = col("fact_id") < "8"
    with temporary_folder(spark, "lake") as temp_dir:
        gold = Gold(spark, temp_dir)
        append_parquet(facts.filter(in_first_batch), gold.fact_path)
        load_warehouse(gold, warehouse)
        append_parquet(facts.filter(~in_first_batch), gold.fact_path)
        append_parquet(read_table(spark, data_dir, COINS), gold.dim_path)
        load_warehouse(gold, warehouse)
    return warehouse
