"""Tests for syncing rewritten gold tables to the warehouse, and for the resulting change log."""

import math
import os
from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, assert_matches_table
from tests.restarts import crash_before_each_rename
from tests.rows import make_coin, make_fact, get_file_mtimes, make_df
from ticklake.jobs.maintenance import compact_gold
from ticklake.jobs.warehouse_load import SyncReport, read_change_log, sync_warehouse
from ticklake.operators.changes import apply_changes
from ticklake.plans.replay import generate_scratch_database_name
from ticklake.schemas import DIM_SCHEMA, FACT_SCHEMA
from ticklake.sources.gold import DIM_TABLE, FACT_TABLE, Gold
from ticklake.sources.warehouse import Warehouse

CALM, BUSY, GONE = (f"2026-04-{day}T10:00:00Z" for day in (23, 24, 25))
SAME = make_fact("SAME", BUSY, math.nan, volume_24h_usd=None)
INITIAL_FACTS = [
    make_fact("A", CALM),
    make_fact("A", GONE, 5.0),
    SAME,
    make_fact("A", BUSY),
    make_fact("B", BUSY),
    make_fact("C", BUSY, 7.0),
]
REBUILT_FACTS = [
    SAME,
    make_fact("A", BUSY, volume_24h_usd=None),
    make_fact("B", BUSY, processed_at="later"),
    make_fact("NEW", BUSY, 3.0),
]
EXPECTED_CHANGES = [
    ("update", "A", BUSY, 1.0, None),
    ("update", "B", BUSY, 1.0, 1e5),
    ("insert", "NEW", BUSY, 3.0, 1e5),
    ("delete", "C", BUSY, 7.0, 1e5),
    ("delete", "A", GONE, 5.0, 1e5),
]


@pytest.fixture
def gold(spark, tmp_path):
    gold = Gold(spark, f"{tmp_path}/gold")
    gold.append_facts(make_df(spark, INITIAL_FACTS, FACT_SCHEMA))
    return gold


@pytest.fixture
def warehouse(spark, tmp_path, gold):
    warehouse = Warehouse(
        spark, f"{tmp_path}/warehouse", generate_scratch_database_name()
    )
    sync_warehouse(gold, warehouse)
    return warehouse


def test_syncs_dimension_first_and_logs_changes_exactly_once_across_crashes(
    spark, gold, warehouse
):
    unchanged_partition_mtimes = get_file_mtimes(
        f"{warehouse.table_path(FACT_TABLE)}/gold_folder=2026-04-23"
    )
    gold.append_coins(make_df(spark, [make_coin("NEW")], DIM_SCHEMA))
    gold.replace_facts(
        make_df(spark, REBUILT_FACTS, FACT_SCHEMA), ["2026-04-24", "2026-04-25"]
    )

    steps = list(
        crash_before_each_rename(
            lambda: sync_warehouse(gold, warehouse, log_changes=True)
        )
    )
    is_fact_step = [f"/{FACT_TABLE}/" in step for step in steps]
    assert is_fact_step == sorted(is_fact_step) and Counter(is_fact_step) == {
        False: 4,
        True: 7,
    }

    change_log_df = read_change_log(warehouse, FACT_TABLE)
    assert_rows_equal(
        change_log_df.select(
            "change", "coin_id", "timestamp", "price", "volume_24h_usd"
        ),
        EXPECTED_CHANGES,
    )
    assert_rows_equal(
        warehouse.table(f"{DIM_TABLE}_changes").select("change", "coin_id"),
        [("insert", "NEW")],
    )
    assert_matches_table(
        apply_changes(
            make_df(spark, INITIAL_FACTS, FACT_SCHEMA), change_log_df, "fact_id"
        ),
        gold.facts(),
    )
    assert_matches_table(warehouse.table(FACT_TABLE), gold.facts())
    assert_matches_table(warehouse.table(DIM_TABLE), gold.coins())

    mtimes_after_sync = get_file_mtimes(warehouse.root)
    assert (
        unchanged_partition_mtimes
        and unchanged_partition_mtimes.items() <= mtimes_after_sync.items()
    )
    assert (
        sync_warehouse(gold, warehouse)[FACT_TABLE] == SyncReport(2)
        and get_file_mtimes(warehouse.root) == mtimes_after_sync
    )


def test_copies_only_new_file_regardless_of_mtime_and_compaction_logs_no_changes(
    spark, gold, warehouse
):
    warehouse_mtimes = get_file_mtimes(warehouse.table_path(FACT_TABLE))
    initial_gold_files = set(get_file_mtimes(gold.fact_path))
    gold.append_facts(make_df(spark, [make_fact("LATE", BUSY)], FACT_SCHEMA))
    for file in set(get_file_mtimes(gold.fact_path)) - initial_gold_files:
        os.utime(file, (0, 0))
    assert sync_warehouse(gold, warehouse, log_changes=True)[FACT_TABLE] == SyncReport(
        2, 1, 0, Counter(insert=1)
    )
    assert all(
        Path(file).exists() for file in warehouse_mtimes if "gold_folder=" in file
    )

    assert compact_gold(gold) == ["2026-04-24"]
    assert sync_warehouse(gold, warehouse)[FACT_TABLE] == SyncReport(3, 1, 2)
    gold.replace_facts(make_df(spark, [], FACT_SCHEMA), ["2026-04-23"])
    assert sync_warehouse(gold, warehouse)[FACT_TABLE] == SyncReport(
        4, 0, 1, Counter(delete=1)
    )
    assert_rows_equal(
        read_change_log(warehouse, FACT_TABLE, after_load=2).select(
            "timestamp", "load_number"
        ),
        [(CALM, 4)],
    )
    assert_matches_table(warehouse.table(FACT_TABLE), gold.facts())


def test_replaces_directories_missing_from_manifest_without_logging_unchanged_rows(
    spark, tmp_path, gold
):
    warehouse = Warehouse(
        spark, f"{tmp_path}/warehouse", generate_scratch_database_name()
    )
    make_df(spark, INITIAL_FACTS[1:], FACT_SCHEMA).write.parquet(
        f"{warehouse.table_path(FACT_TABLE)}/copied-earlier"
    )
    assert sync_warehouse(gold, warehouse, log_changes=True)[
        FACT_TABLE
    ].changes == Counter(insert=1)
    assert_matches_table(warehouse.table(FACT_TABLE), gold.facts())
