"""End-to-end job tests on a synthetic feed with many low-volume symbols."""

import json

import pyarrow.parquet as pq
import pytest

from tests.many_symbols import (
    SYMBOLS,
    assert_one_row_per_symbol_in_few_tasks,
    no_process_per_symbol,
)
from tests.rows import make_arrow_table, at, make_df, make_message, make_payload, tick
from ticklake.jobs import flow
from ticklake.plans import loads, steps
from ticklake.schemas import BRONZE_TICK_SCHEMA, MESSAGE_SCHEMA
from ticklake.sources.bronze import bronze_sink
from ticklake.sources.lake import Lake

TICKS = [tick(seq, symbol) for seq, symbol in enumerate(SYMBOLS)]


def test_backlog_loads_to_gold_without_subprocess_per_symbol(spark, tmp_path):
    lake = Lake(str(tmp_path))
    bronze_sink(make_df(spark, TICKS, BRONZE_TICK_SCHEMA), lake.bronze)
    with no_process_per_symbol(spark):
        silver_report, gold_report = flow.bronze_to_gold(
            spark, lake.bronze, lake.silver, lake.gold
        )
    assert (
        silver_report.loaded
        == gold_report.new_dim_rows
        == gold_report.new_fact_rows
        == len(SYMBOLS)
    )


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    """Write one tick and one message per symbol. The messages span ten days and have conflicting ``tier`` types."""
    export_dir = tmp_path_factory.mktemp("many-symbols")
    payloads = [
        make_payload(symbol, tier=[1, "top", None][i % 3])
        for i, symbol in enumerate(SYMBOLS)
    ]
    messages = [
        make_message(offset, payload, broker_ts=at(days=offset % 10))
        for offset, payload in enumerate(payloads)
    ]
    pq.write_table(
        make_arrow_table(TICKS, BRONZE_TICK_SCHEMA), export_dir / "bronze_ticks.parquet"
    )
    pq.write_table(
        make_arrow_table(messages, MESSAGE_SCHEMA),
        export_dir / "topic_messages.parquet",
    )
    return str(export_dir)


def test_mixed_type_fields_are_written_without_subprocess_per_symbol(spark, export):
    with no_process_per_symbol(spark):
        silver_df = loads.silver_inferred_fields(spark, export)
    assert_one_row_per_symbol_in_few_tasks(silver_df)
    tiers = [
        json.loads(row.further_values).get("tier")
        for row in silver_df.orderBy("msg_offset").collect()
    ]
    assert tiers == [[1, "top", None][i % 3] for i in range(len(SYMBOLS))]


def test_multi_batch_silver_is_read_in_few_tasks(spark, export):
    assert_one_row_per_symbol_in_few_tasks(loads.silver_on_arrival(spark, export))


def test_bronze_is_written_without_subprocess_per_symbol_and_read_in_few_tasks(
    spark, export
):
    with no_process_per_symbol(spark):
        bronze_df = steps.stored_bronze(spark, export)
    assert_one_row_per_symbol_in_few_tasks(bronze_df)
