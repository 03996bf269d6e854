"""Check physical plans for the optimizations that keep queries fast at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.rows import NOON, cleaned, make_fact, make_df
from ticklake.operators import star
from ticklake.operators.balancing import lookup
from ticklake.plans import health, loads, market, steps
from ticklake.schemas import FACT_SCHEMA, SILVER_TICK_SCHEMA
from ticklake.sources.gold import Gold
from ticklake.sources.scratch import get_scratch_root, temporary_folder
from ticklake.sources.tables import COINS, FACTS, read_table

PER_QUOTE_QUERIES = [
    market.trailing_24h_range,
    market.price_ema,
    market.max_drawdown,
    market.supply_changes,
    market.twap_daily,
    health.price_spikes,
]
OTHER_QUERIES = [
    *[
        loads.facts_from_bronze,
        loads.snapshot_scan,
        loads.gold_load_counts,
        health.stale_coins,
        health.ingest_lag_hourly,
    ],
    *[
        health.watchlist_coverage,
        market.cross_rates,
        market.market_dominance_daily,
        market.capped_index_weights,
    ],
]


def explain_plan(df: DataFrame) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize("query", PER_QUOTE_QUERIES + OTHER_QUERIES)
def test_reports_avoid_python_udfs_and_non_equi_joins(spark, awkward_dir, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", explain_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query", [steps.decoded_messages, steps.projected_ticks, health.poll_health_hourly]
)
def test_filters_do_not_reparse_json(spark, awkward_dir, query):
    assert not re.search(
        r"Condition : .*from_json", explain_plan(query(spark, awkward_dir))
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = explain_plan(health.feed_gaps(spark, awkward_dir))
    assert "ReadSchema: struct<coin_id:string,timestamp:string,price:double>" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(coin_id,QVX\)",
        explain_plan(market.benchmark_beta(spark, awkward_dir)),
    )


def test_load_reads_only_fact_ids_from_affected_partitions(spark, tmp_path):
    gold = Gold(spark, str(tmp_path))
    gold.append_facts(
        make_df(
            spark,
            [make_fact("A", NOON), make_fact("A", "2026-03-01T00:00:00Z")],
            FACT_SCHEMA,
        )
    )
    existing_df = gold.facts(["2026-04-27", "2026-04-28"])
    new_facts_df = star.new_fact_rows(
        star.build_candidate_facts(make_df(spark, [cleaned(0)], SILVER_TICK_SCHEMA)),
        existing_df,
    )
    assert "ReadSchema: struct<fact_id:string>" in explain_plan(new_facts_df)
    assert [file.split("/")[-2] for file in existing_df.inputFiles()] == [
        "quote_day=2026-04-27"
    ]


def test_top_movers_apply_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        explain_plan(market.top_movers_daily(spark, awkward_dir)),
    )


def test_lookup_uses_salted_join_only_above_broadcast_limit(spark, awkward_dir):
    facts_df = read_table(spark, awkward_dir, FACTS)
    coins_df = read_table(spark, awkward_dir, COINS)
    assert "_salt" not in explain_plan(
        lookup(facts_df, coins_df, "coin_id", "left", ["fact_id"])
    )
    assert "_salt" in explain_plan(
        lookup(facts_df, coins_df, "coin_id", "left", ["fact_id"], broadcast_limit=10)
    )


def test_job_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    loads.gold_first_load(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_temporary_folder_is_under_scratch_root_and_removed_on_exit(spark):
    with temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(get_scratch_root(spark))
        spark.range(1).write.parquet(f"{temp_dir}/table")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{temp_dir}/table")
