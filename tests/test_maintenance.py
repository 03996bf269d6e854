from datetime import date
from itertools import count
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, assert_matches_table
from tests.restarts import Stop
from tests.rows import cleaned, make_fact, get_file_mtimes, make_df
from ticklake.jobs.maintenance import (
    RewriteReport,
    backfill_days,
    compact_gold,
    compact_silver,
    merge_corrections,
    publish_table,
)
from ticklake.jobs.warehouse_load import sync_warehouse
from ticklake.plans.replay import generate_scratch_database_name
from ticklake.schemas import (
    FACT_SCHEMA,
    SILVER_SCHEMA,
    SILVER_TICK_SCHEMA,
    TEXT,
    schema,
)
from ticklake.sources.files import Location
from ticklake.sources.gold import Gold
from ticklake.sources.rewrites import (
    RewriteInProgressError,
    finish_rewrite,
    require_no_pending_rewrite,
    rewrite_table,
)
from ticklake.sources.silver import read_silver, silver_sink
from ticklake.sources.warehouse import Warehouse

DAYS = [f"2026-04-{day}T10:00:00Z" for day in (23, 24, 25, 26)]


def crash_at_rename(patch: pytest.MonkeyPatch, rename_index: int) -> None:
    """Simulate a crash by raising ``Stop`` in place of the rename at zero-based ``rename_index``."""
    move_counter = count()
    original_move = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if next(move_counter) == rename_index:
            raise Stop
        original_move(source, target)

    patch.setattr(Location, "move_to", move_or_crash)


@pytest.fixture
def gold(spark, tmp_path):
    gold = Gold(spark, str(tmp_path))
    gold.append_facts(
        make_df(
            spark,
            [make_fact("AAA", timestamp) for timestamp in [*DAYS, None]],
            FACT_SCHEMA,
        )
    )
    return gold


def write_partitions(path, **partitions):
    for name, content in partitions.items():
        Path(path, name).mkdir(parents=True)
        Path(path, name, "data").write_text(content)


def read_partitions(path):
    return {
        file.parent.name: file.read_text() for file in Path(path).glob("[a-z]/data")
    }


@pytest.mark.parametrize("stop", range(5))
def test_interrupted_rewrite_recovers_to_old_or_new_table(
    spark, tmp_path, monkeypatch, stop
):
    old = {"a": "old", "b": "old", "c": "old"}
    new = {"a": "new", "c": "old", "d": "new"}
    write_partitions(tmp_path, **old)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_at_rename(patch, stop)
        rewrite_table(
            spark,
            str(tmp_path),
            lambda path: write_partitions(path, a="new", d="new"),
            ["a", "b", "d"],
        )
    assert not list(tmp_path.glob("_rewrites/*/done"))
    if stop:
        with pytest.raises(RewriteInProgressError):
            require_no_pending_rewrite(spark, str(tmp_path))
    finish_rewrite(spark, str(tmp_path))
    assert read_partitions(tmp_path) == (new if stop else old)
    assert sum(file.read_text() == "old" for file in tmp_path.rglob("data")) == 3


def test_rewrite_rejects_writes_to_undeclared_partitions(spark, tmp_path):
    write_partitions(tmp_path, a="old", b="old")
    with pytest.raises(ValueError, match="does not replace"):
        rewrite_table(
            spark, str(tmp_path), lambda path: write_partitions(path, b="new"), ["a"]
        )
    assert read_partitions(tmp_path) == {"a": "old", "b": "old"}


def test_compaction_deduplicates_messages_and_preserves_all_columns(
    spark, tmp_path, monkeypatch
):
    extra_schema = schema(venue=TEXT)
    first_batch = [
        cleaned(1, msg_partition=0),
        cleaned(1, msg_partition=1),
        cleaned(2, ""),
    ]
    silver_sink(make_df(spark, first_batch, SILVER_SCHEMA), str(tmp_path))
    duplicates = [row | {"processed_at": "2026-04-29T00:00:00Z"} for row in first_batch]
    silver_sink(
        make_df(
            spark,
            [*duplicates, cleaned(3, venue="x")],
            schema(SILVER_SCHEMA, extra_schema),
        ),
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_at_rename(patch, 2)
        compact_silver(spark, str(tmp_path))

    assert compact_silver(spark, str(tmp_path)) == RewriteReport(4, 4)
    processed_at = first_batch[0]["processed_at"]
    assert_rows_equal(
        read_silver(spark, str(tmp_path), extra_schema).select(
            "msg_partition", "ingest_seq", "symbol", "processed_at", "venue"
        ),
        [
            (0, 1, "AAA", processed_at, None),
            (1, 1, "AAA", processed_at, None),
            (None, 2, "", processed_at, None),
            (None, 3, "AAA", processed_at, "x"),
        ],
    )
    assert len(list(tmp_path.glob("symbol_key=aaa/*.parquet"))) == 1


def test_rewrite_journal_lists_only_latest_entry(spark, tmp_path):
    for version in range(4):
        rewrite_table(
            spark, str(tmp_path), lambda path: write_partitions(path, a=str(version))
        )
    assert Location(spark, f"{tmp_path}/_rewrites").data_names() == ["000004"]
    assert sorted(file.read_text() for file in tmp_path.rglob("data")) == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_compaction_rewrites_only_partitions_with_duplicates_or_multiple_small_writes(
    spark, tmp_path
):
    path = str(tmp_path / "a silver+1")
    silver_sink(
        make_df(
            spark,
            [cleaned(0, "CALM"), cleaned(1, "TWICE"), cleaned(1, "TWICE"), cleaned(2)],
            SILVER_SCHEMA,
        ),
        path,
    )
    silver_sink(make_df(spark, [cleaned(3)], SILVER_SCHEMA), path)
    untouched_mtimes = get_file_mtimes(f"{path}/symbol_key=calm")
    assert compact_silver(spark, path) == RewriteReport(5, 4)
    assert get_file_mtimes(f"{path}/symbol_key=calm") == untouched_mtimes
    assert len(list(Path(path).glob("symbol_key=*/*.parquet"))) == 3
    compacted_mtimes = get_file_mtimes(path)
    assert (
        compact_silver(spark, path) == RewriteReport(4, 4)
        and get_file_mtimes(path) == compacted_mtimes
    )


def test_gold_compaction_rewrites_only_partitions_with_multiple_loads(spark, gold):
    gold.append_facts(make_df(spark, [make_fact("BBB", DAYS[1])], FACT_SCHEMA))
    fact_rows = gold.facts().collect()
    untouched_mtimes = get_file_mtimes(f"{gold.fact_path}/quote_day=2026-04-23")
    assert compact_gold(gold) == ["2026-04-24"]
    assert_rows_equal(gold.facts(), map(tuple, fact_rows))
    compacted_mtimes = get_file_mtimes(gold.root)
    assert untouched_mtimes.items() <= compacted_mtimes.items()
    assert compact_gold(gold) == [] and get_file_mtimes(gold.root) == compacted_mtimes


@pytest.mark.parametrize("stop", [1, 3])
def test_warehouse_sync_copies_only_backfilled_partition_despite_crash(
    spark, gold, tmp_path, monkeypatch, stop
):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), generate_scratch_database_name()
    )
    sync_warehouse(gold, warehouse)
    table_dir = Path(warehouse.table_path("fact_market_metrics"))
    mtimes_before = {
        file: file.stat().st_mtime_ns
        for file in table_dir.glob("gold_folder=*/*/*.parquet")
    }
    backfill_days(
        make_df(spark, [cleaned(0, "NEW", 2.0, DAYS[1])], SILVER_TICK_SCHEMA),
        gold,
        *[date(2026, 4, 24)] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_at_rename(patch, stop)
        sync_warehouse(gold, warehouse)

    sync_warehouse(gold, warehouse)
    mtimes_after = {
        file: file.stat().st_mtime_ns
        for file in table_dir.glob("gold_folder=*/*/*.parquet")
    }
    assert (
        len(mtimes_before),
        len(mtimes_after),
        len(mtimes_before.items() & mtimes_after.items()),
    ) == (5, 5, 4)
    assert_matches_table(warehouse.table("fact_market_metrics"), gold.facts())
    assert_matches_table(warehouse.table("dim_coin"), gold.coins())
    synced_mtimes = get_file_mtimes(warehouse.root)
    sync_warehouse(gold, warehouse)
    assert get_file_mtimes(warehouse.root) == synced_mtimes


def test_backfill_overwrites_only_partitions_in_date_range(spark, gold, monkeypatch):
    silver_df = make_df(
        spark,
        [cleaned(0, "NEW", 2.0, DAYS[1]), cleaned(1, "OUT", 3.0, DAYS[3])],
        SILVER_TICK_SCHEMA,
    )
    untouched_mtimes = get_file_mtimes(
        f"{gold.fact_path}/quote_day=2026-04-23"
    ) | get_file_mtimes(f"{gold.fact_path}/quote_day=undated")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_at_rename(patch, 2)
        backfill_days(silver_df, gold, date(2026, 4, 24), date(2026, 4, 25))

    assert backfill_days(
        silver_df, gold, date(2026, 4, 24), date(2026, 4, 25)
    ) == RewriteReport(1, 1)
    assert_rows_equal(
        gold.facts().select("coin_id", "timestamp"),
        [("AAA", DAYS[0]), ("NEW", DAYS[1]), ("AAA", DAYS[3]), ("AAA", None)],
    )
    assert_rows_equal(gold.coins().select("symbol"), [("NEW",)])
    assert untouched_mtimes.items() <= get_file_mtimes(gold.fact_path).items()


def test_backfill_rejects_end_date_before_start_date(spark, gold):
    with pytest.raises(ValueError, match="before its start"):
        backfill_days(
            make_df(spark, [], SILVER_TICK_SCHEMA),
            gold,
            date(2026, 4, 25),
            date(2026, 4, 24),
        )


def test_merge_resumes_after_crash_and_is_idempotent(spark, gold, monkeypatch):
    unchanged_metrics = {
        "market_cap_usd": 1e7,
        "volume_24h_usd": 1e5,
        "circulating_supply": 1e7,
    }
    rows = [
        cleaned(0, price=2.0, timestamp=DAYS[1]),
        cleaned(1, price=3.0, timestamp=DAYS[1]),
        cleaned(2, timestamp=DAYS[2], **unchanged_metrics),
    ]
    silver_df = make_df(
        spark, [*rows, cleaned(3, "NEW", 4.0, DAYS[2])], SILVER_TICK_SCHEMA
    )
    untouched_mtimes = get_file_mtimes(f"{gold.fact_path}/quote_day=2026-04-25")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        crash_at_rename(patch, 2)
        merge_corrections(silver_df, gold)

    assert merge_corrections(silver_df, gold).inserted == 1
    assert_rows_equal(
        gold.facts().filter("price > 1").select("coin_id", "price"),
        [("AAA", 3.0), ("NEW", 4.0)],
    )
    assert gold.facts().count() == 6
    assert untouched_mtimes.items() <= get_file_mtimes(gold.fact_path).items()

    mtimes_before = get_file_mtimes(gold.root)
    report = merge_corrections(silver_df, gold)
    assert (report.inserted, report.updated) == (0, 0)
    assert get_file_mtimes(gold.root) == mtimes_before


def test_publish_overwrites_existing_table(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    assert_rows_equal(publish_table(spark.range(5, 7), str(tmp_path)), [(5,), (6,)])


def test_compaction_reuses_duplicate_scan_for_row_count(spark, tmp_path, monkeypatch):
    rows = [
        cleaned(0, "AAA"),
        cleaned(0, "BBB", processed_at="later"),
        cleaned(1, "CCC"),
        cleaned(2, "AAA"),
    ]
    silver_sink(make_df(spark, rows, SILVER_TICK_SCHEMA), str(tmp_path))
    recorded_counts = []
    df_class = type(spark.range(0))
    original_count = df_class.count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: recorded_counts.append(original_count(df)) or recorded_counts[-1],
    )
    assert compact_silver(spark, str(tmp_path)) == RewriteReport(4, 3)
    assert recorded_counts == [3]
