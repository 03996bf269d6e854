"""Tests for migrating a lake with schema drift across its files. The corrupt files are synthetic."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal
from tests.restarts import crash_before_each_rename
from tests.rows import (
    NOON,
    RUN_TIMESTAMP,
    at,
    cleaned,
    make_coin,
    make_fact,
    get_file_mtimes,
    make_df,
    tick,
)
from ticklake.jobs import takeover
from ticklake.jobs.flow import bronze_to_gold
from ticklake.jobs.takeover import CopyReport, RowCountMismatchError, migrate_lake
from ticklake.schemas import ARRIVAL_SCHEMA, BRONZE_TICK_SCHEMA, NUMBER, TEXT, schema
from ticklake.sources.bronze import bronze_sink
from ticklake.sources.drifted import WHOLE_FILE_BYTES, read_with_schema_drift
from ticklake.sources.gold import Gold
from ticklake.sources.lake import Lake
from ticklake.sources.silver import read_silver

QUOTE_SCHEMA = schema(symbol=TEXT, price=NUMBER, volume=NUMBER)


def write(directory: str | Path, relative_path: str, rows: list[dict]) -> None:
    Path(directory, relative_path).parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows)
    pq.write_table(
        table.select(
            [name for name in table.column_names if name not in ARRIVAL_SCHEMA.names]
        ),
        Path(directory, relative_path),
    )


@pytest.fixture
def old(tmp_path):
    lake = Lake(f"{tmp_path}/old")
    write(lake.silver, "0042/early.parquet", [cleaned(0, "0042", 7)] * 2)
    write(
        lake.silver,
        "root.parquet",
        [cleaned(0, "", math.nan, None, volume_24h_usd=None)],
    )
    write(lake.gold, "dim_coin/a.parquet", [{"symbol": "0042"} | make_coin("0042")])
    write(lake.gold, "fact_market_metrics/early.parquet", [make_fact("0042", NOON, 7)])
    write(lake.gold, "fact_market_metrics/late.parquet", [make_fact("B", NOON, 0.5)])
    return lake


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_reads_each_file_with_its_own_schema(spark, tmp_path, whole_file_bytes):
    write(
        tmp_path,
        "a b/whole.parquet",
        [{"symbol": "A", "price": 3, "volume": 2**62}] * 2,
    )
    write(
        tmp_path,
        "fraction.parquet",
        [{"volume": math.nan, "Price": 0.5, "symbol": "B"}],
    )
    write(
        tmp_path,
        "text.parquet",
        [{"symbol": "C", "price": "1.5"}, {"symbol": None, "price": None}],
    )
    df = read_with_schema_drift(spark, str(tmp_path), QUOTE_SCHEMA, whole_file_bytes)
    expected = [
        *[("A", 3.0, 2.0**62)] * 2,
        ("B", 0.5, math.nan),
        ("C", 1.5, None),
        (None, None, None),
    ]
    assert_rows_equal(df.select(*QUOTE_SCHEMA.names), expected)
    assert df.select("_row_number").distinct().count() == 5


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
@pytest.mark.parametrize(
    "content, complaint",
    [
        (b"", "no bytes"),
        (b"not Parquet at all", "bad.parquet"),
        ({"symbol": "A", "venue": "x"}, "undeclared column 'venue'"),
        ({"symbol": 42}, "text column 'symbol'"),
        ({"price": "dear"}, "double"),
    ],
)
def test_raises_on_corrupt_or_incompatible_files(
    spark, tmp_path, content, complaint, whole_file_bytes
):
    if isinstance(content, bytes):
        (tmp_path / "bad.parquet").write_bytes(content)
    else:
        write(tmp_path, "bad.parquet", [content])
    with pytest.raises(Exception, match=complaint):
        read_with_schema_drift(
            spark, str(tmp_path), QUOTE_SCHEMA, whole_file_bytes
        ).collect()


def test_migration_is_idempotent_across_crashes_and_regular_jobs_resume(
    spark, tmp_path, old
):
    target_lake = Lake(f"{tmp_path}/new")
    source_mtimes = get_file_mtimes(old.root)
    assert (
        len(
            list(
                crash_before_each_rename(
                    lambda: migrate_lake(spark, old, target_lake),
                    "dim_coin/_taken|quote_day|silver",
                )
            )
        )
        == 6
    )
    silver_df = read_silver(spark, target_lake.silver)
    assert_rows_equal(
        silver_df.select(
            "symbol", "price", "volume_24h_usd", "processed_at", "ingest_ts"
        ),
        [
            *[("0042", 7.0, 5e10, RUN_TIMESTAMP, at(days=1))] * 2,
            ("", math.nan, None, RUN_TIMESTAMP, at(days=1)),
        ],
    )
    assert (
        silver_df.select("ingest_seq").distinct().count() == 3
        and get_file_mtimes(old.root) == source_mtimes
    )

    bronze_sink(
        make_df(spark, [tick(0, "0042", 8.0), tick(1, "C", 2.0)], BRONZE_TICK_SCHEMA),
        target_lake.bronze,
    )
    bronze_to_gold(spark, target_lake.bronze, target_lake.silver, target_lake.gold)
    facts_df = Gold(spark, target_lake.gold).facts().select("coin_id", "price")
    assert_rows_equal(facts_df, [("0042", 7.0), ("B", 0.5), ("", math.nan), ("C", 2.0)])
    target_mtimes = get_file_mtimes(target_lake.root)
    assert (
        set(migrate_lake(spark, old, target_lake).values()) == {CopyReport()}
        and get_file_mtimes(target_lake.root) == target_mtimes
    )

    write(old.gold, "dim_coin/b.parquet", [make_coin("B")])
    with pytest.raises(ValueError, match="has changed since"):
        migrate_lake(spark, old, target_lake)


def test_migration_rejects_row_count_mismatch_and_target_in_use(
    spark, tmp_path, old, monkeypatch
):
    target_lake = Lake(f"{tmp_path}/new")
    with monkeypatch.context() as patch, pytest.raises(
        RowCountMismatchError, match="2 rows, but 1"
    ):
        original_write_facts = takeover.write_facts
        patch.setattr(
            takeover,
            "write_facts",
            lambda facts, path: original_write_facts(facts.limit(1), path),
        )
        migrate_lake(spark, old, target_lake)
    assert list(migrate_lake(spark, old, target_lake).values()) == [
        CopyReport(),
        CopyReport(2, 2),
        CopyReport(3, 3),
    ]
    with pytest.raises(ValueError, match="in use"):
        migrate_lake(spark, old, old)


def test_staged_copy_is_counted_once_before_commit(spark, tmp_path, old, monkeypatch):
    target_lake = Lake(f"{tmp_path}/new")
    read_paths = []
    original_read = takeover.stored_parquet

    def spy_read(spark, path, *args, **kwargs):
        read_paths.append(path)
        return original_read(spark, path, *args, **kwargs)

    monkeypatch.setattr(takeover, "stored_parquet", spy_read)
    assert migrate_lake(spark, old, target_lake)["silver"] == CopyReport(3, 3)
    assert sum(path.startswith(target_lake.silver) for path in read_paths) == 1
