import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, assert_matches_table
from tests.rows import (
    NOON,
    at,
    cleaned,
    make_coin,
    make_fact,
    get_file_mtimes,
    make_df,
    make_fact_id,
    tick,
)
from ticklake.jobs import gold_load
from ticklake.jobs.audit import FolderState, audited_bronze_to_gold
from ticklake.jobs.flow import bronze_to_gold
from ticklake.jobs.gold_load import LoadReport, load_dim_coin, load_gold, silver_to_gold
from ticklake.jobs.maintenance import partition_facts_by_day
from ticklake.operators import star
from ticklake.quality.silver import get_distinct_symbols
from ticklake.schemas import (
    BRONZE_TICK_SCHEMA,
    DIM_SCHEMA,
    FACT_SCHEMA,
    SILVER_TICK_SCHEMA,
)
from ticklake.sources.bronze import bronze_sink
from ticklake.sources.gold import Gold
from ticklake.sources.silver import silver_sink

RUN_TS = datetime(2026, 5, 5, 1)
LATER = "2026-04-27T12:05:00Z"
SILVER_ROWS = [
    cleaned(0, "BTC", 110000.0),
    cleaned(1, "ETH", 4000.0),
    cleaned(2, "BTC", 110500.0, LATER),
]
CORRUPT_PARQUET = "made-up bytes that are not Parquet"


@pytest.fixture
def gold(spark, tmp_path):
    return Gold(spark, f"{tmp_path}/gold")


def load(gold, rows):
    return load_gold(make_df(gold.spark, rows, SILVER_TICK_SCHEMA), gold, RUN_TS)


def test_load_writes_both_tables_and_is_idempotent(spark, tmp_path, gold):
    silver_sink(make_df(spark, SILVER_ROWS, SILVER_TICK_SCHEMA), f"{tmp_path}/silver")
    assert silver_to_gold(spark, f"{tmp_path}/silver", gold.root, RUN_TS) == LoadReport(
        3, 2, 3, 0, 0
    )
    assert_rows_equal(
        gold.coins(),
        [
            (symbol, "Alpha", symbol, "feed", "USD", "2026-05-05T01:00:00.000000Z")
            for symbol in ("BTC", "ETH")
        ],
    )
    assert_rows_equal(
        gold.facts().select("fact_id"),
        [(make_fact_id(row["symbol"], row["timestamp"]),) for row in SILVER_ROWS],
    )
    assert spark.read.parquet(gold.dim_path).schema == DIM_SCHEMA
    assert spark.read.parquet(gold.fact_path).drop("quote_day").schema == FACT_SCHEMA

    mtimes_before = get_file_mtimes(gold.root)
    assert silver_to_gold(spark, f"{tmp_path}/silver", gold.root) == LoadReport(
        3, 0, 0, 2, 3
    )
    assert get_file_mtimes(gold.root) == mtimes_before


def test_deduplication_keeps_first_arrival_and_compares_timestamps_as_strings(spark):
    silver_rows = [
        cleaned(0, price=1.0, ingest_ts=at(9)),
        cleaned(1, price=2.0, ingest_ts=at(5)),
        cleaned(2, price=3.0, timestamp="2026-04-27T12:00:00.000Z"),
        cleaned(3, price=4.0, timestamp=None),
        cleaned(4, price=5.0, timestamp=None),
    ]
    assert_rows_equal(
        star.build_candidate_facts(
            make_df(spark, silver_rows, SILVER_TICK_SCHEMA)
        ).select("price"),
        [(2.0,), (3.0,), (4.0,)],
    )


def test_merge_dim_unions_by_column_name(spark):
    existing_df = make_df(spark, [make_coin("A", "Stored")], DIM_SCHEMA)
    new_df = make_df(spark, [make_coin("A", "New"), make_coin("B", "New")], DIM_SCHEMA)
    merged_df = star.merge_dim(existing_df, new_df.select(*reversed(DIM_SCHEMA.names)))
    assert_matches_table(
        merged_df,
        make_df(spark, [make_coin("A", "Stored"), make_coin("B", "New")], DIM_SCHEMA),
    )


def test_empty_silver_leaves_gold_unchanged(spark, tmp_path, gold):
    assert silver_to_gold(spark, f"{tmp_path}/silver", gold.root) == LoadReport()
    assert not Path(gold.root).exists()


def test_directory_without_data_files_is_read_as_empty_table(gold):
    Path(gold.fact_path).mkdir(parents=True)
    Path(gold.fact_path, "_SUCCESS").touch()
    assert load(gold, SILVER_ROWS).new_fact_rows == 3


@pytest.mark.parametrize(
    "table", ["dim_coin", "fact_market_metrics/quote_day=2026-04-27"]
)
def test_load_fails_on_corrupt_gold_file(gold, table):
    load(gold, SILVER_ROWS[:1])
    Path(gold.root, table, "broken.parquet").write_text(CORRUPT_PARQUET)
    mtimes_before = get_file_mtimes(gold.fact_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(gold, SILVER_ROWS)
    assert get_file_mtimes(gold.fact_path) == mtimes_before


def test_load_reads_only_affected_day_partitions(gold):
    load(gold, [cleaned(0, timestamp="2026-03-01T00:00:00Z")])
    Path(gold.fact_path, "quote_day=2026-03-01", "broken.parquet").write_text(
        CORRUPT_PARQUET
    )
    assert load(gold, SILVER_ROWS).new_fact_rows == 3


def test_coin_lookup_distinct_symbols_and_load_counts_match_expected_rows(spark):
    ticks = [
        *SILVER_ROWS,
        cleaned(3, "BTC"),
        cleaned(4, "", timestamp=None),
        cleaned(5, "0042"),
        cleaned(5, "0042"),
    ]
    silver_df = make_df(spark, ticks, SILVER_TICK_SCHEMA)
    coins_df = make_df(
        spark,
        [
            make_coin("BTC", coin_id="legacy-7"),
            make_coin(""),
            make_coin("42"),
            make_coin("eth"),
        ],
        DIM_SCHEMA,
    )
    facts_df = make_df(
        spark, [make_fact("BTC", NOON), make_fact("GONE", NOON)], FACT_SCHEMA
    )
    expected_matches = [(0, "BTC"), (2, "BTC"), (3, "BTC"), (4, "")]
    assert_rows_equal(
        star.lookup_coin_ids(silver_df, coins_df).select("ingest_seq", "coin_id"),
        expected_matches,
    )
    assert_rows_equal(
        get_distinct_symbols(silver_df), [("btc",), ("eth",), ("",), ("0042",)]
    )
    assert_rows_equal(
        star.compute_load_counts(silver_df, coins_df, facts_df), [(7, 4, 2, 2, 4)]
    )


def test_audit_reports_changes_and_empty_load_is_noop(spark, tmp_path, gold, caplog):
    def run_audited_load(name, ticks):
        bronze_sink(
            make_df(spark, ticks, BRONZE_TICK_SCHEMA), f"{tmp_path}/{name}/bronze"
        )
        return audited_bronze_to_gold(
            spark, f"{tmp_path}/{name}/bronze", f"{tmp_path}/{name}/silver", gold.root
        )

    expected_loaded = [
        ("silver", 3, 1, 2, 2, 1),
        ("dim_coin", 2, 1, 1, 1, 1),
        ("fact_market_metrics", 2, 1, 1, 1, 1),
    ]
    assert_rows_equal(
        run_audited_load("usable", [tick(0), tick(1), tick(2, price=0.0)]),
        expected_loaded,
    )
    assert "Nothing to load" not in caplog.text
    mtimes_before = get_file_mtimes(gold.root)
    expected_unchanged = [
        ("silver", 2, 2, 0, 0, 0),
        ("dim_coin", 0, 0, 0, 1, 0),
        ("fact_market_metrics", 0, 0, 0, 1, 0),
    ]
    assert_rows_equal(
        run_audited_load("unusable", [tick(3, None), tick(3, None)]), expected_unchanged
    )
    assert (
        caplog.text.count("Nothing to load") == 2
        and get_file_mtimes(gold.root) == mtimes_before
    )


def test_modified_deleted_and_new_empty_files_count_as_changes(spark, tmp_path):
    for name in ("kept", "altered", "removed"):
        (tmp_path / name).write_text("some")
    state_before = FolderState.of(spark, str(tmp_path))
    (tmp_path / "altered").write_text("other")
    (tmp_path / "removed").unlink()
    (tmp_path / "_SUCCESS").touch()
    assert FolderState.of(spark, str(tmp_path)).changes_since(state_before) == 3


def test_rerun_recovers_from_failure_between_dim_and_fact_appends(gold, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Gold, "append_facts", lambda *_: 1 / 0)
        load(gold, SILVER_ROWS)
    assert (gold.coins().count(), gold.facts().count()) == (2, 0)
    assert load(gold, SILVER_ROWS) == LoadReport(3, 0, 3)


def test_load_does_not_commit_orphaned_task_files_from_killed_run(
    spark, tmp_path, gold
):
    completed_gold = Gold(spark, f"{tmp_path}/finished")
    load(completed_gold, SILVER_ROWS)
    # Task output is staged under _temporary until the job commits, which a killed application never does.
    for source, target in (
        (completed_gold.dim_path, gold.dim_path),
        (completed_gold.fact_path, gold.fact_path),
    ):
        shutil.copytree(
            source, Path(target, "_temporary", "0", "task_202605050000_0001_m_000000")
        )
    load(gold, SILVER_ROWS)
    assert (gold.coins().count(), gold.facts().count()) == (2, 3)


def test_dimension_can_be_loaded_without_facts(spark, gold):
    silver_df = make_df(spark, SILVER_ROWS, SILVER_TICK_SCHEMA)
    assert load_dim_coin(silver_df, gold) == LoadReport(
        3, new_dim_rows=2, existing_dim_rows=0
    )
    assert load_dim_coin(silver_df, gold) == LoadReport(
        3, new_dim_rows=0, existing_dim_rows=2
    )
    assert not Path(gold.fact_path).exists()


def test_load_rejects_unpartitioned_fact_table_until_migrated(spark, gold):
    make_df(
        spark, [make_fact("BTC", NOON), make_fact("BTC", None)], FACT_SCHEMA
    ).write.parquet(gold.fact_path)
    assert gold.facts().count() == 2
    with pytest.raises(ValueError, match="partition-facts"):
        load(gold, SILVER_ROWS)
    partition_facts_by_day(gold)
    assert load(gold, SILVER_ROWS).new_fact_rows == 2
    assert gold.facts().count() == 4


def test_rerun_from_bronze_adds_no_facts(spark, tmp_path, gold):
    bronze_sink(
        make_df(spark, [tick(0), tick(1), tick(2, price=None)], BRONZE_TICK_SCHEMA),
        f"{tmp_path}/bronze",
    )
    reports = [
        bronze_to_gold(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", gold.root)
        for _ in range(2)
    ]
    counts = [
        (cleaning_report.loaded, cleaning_report.skipped, load_report.new_fact_rows)
        for cleaning_report, load_report in reports
    ]
    assert counts == [(2, 1, 1), (2, 1, 0)]


def test_silver_too_large_to_cache_is_staged_to_avoid_rereading_small_files(
    spark, tmp_path, gold, monkeypatch
):
    silver_sink(make_df(spark, SILVER_ROWS, SILVER_TICK_SCHEMA), f"{tmp_path}/silver")
    input_files = []

    def spy_load_gold(silver_df, *args, **kwargs):
        input_files.extend(silver_df.inputFiles())
        return load_gold(silver_df, *args, **kwargs)

    monkeypatch.setattr(gold_load, "CACHED_BYTES", 0)
    monkeypatch.setattr(gold_load, "load_gold", spy_load_gold)
    assert silver_to_gold(spark, f"{tmp_path}/silver", gold.root, RUN_TS) == LoadReport(
        3, 2, 3, 0, 0
    )
    assert input_files and not any("symbol_key=" in file for file in input_files)
