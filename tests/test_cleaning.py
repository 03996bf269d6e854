import json
import math
from datetime import datetime

import pytest

from tests.comparing import assert_rows_equal, assert_matches_table
from tests.rows import get_file_mtimes, make_df, make_payload, tick
from ticklake.jobs.cleaning import (
    append_cleaned,
    bronze_to_silver,
    quarantine,
    quarantine_scan,
)
from ticklake.operators import cleaning
from ticklake.schemas import BRONZE_TICK_SCHEMA, TEXT, schema
from ticklake.sources.bronze import (
    read_bronze,
    bronze_sink,
    create_bronze_stream_writer,
)
from ticklake.sources.silver import read_silver, read_symbol_partition

RUN_TS = datetime(2026, 5, 5)


def test_clean_ticks_validates_normalises_renames_and_adds_metadata(spark):
    ticks = [
        tick(0, "BTC", 110000.0),
        tick(1, "ETH", -100.0, name=None),
        tick(2, "sol-123", 200.0),
        tick(3, "XRP", 0.5),
    ]
    silver_df = cleaning.clean_ticks(make_df(spark, ticks, BRONZE_TICK_SCHEMA), RUN_TS)
    assert_rows_equal(
        silver_df.select(
            "symbol",
            "coin_name",
            "market_cap_usd",
            "volume_24h_usd",
            "currency",
            "source",
            "processed_at",
        ),
        [
            (
                symbol,
                "Alpha",
                2.2e12 + 1,
                5e10,
                "USD",
                "coingecko",
                "2026-05-05T00:00:00.000000Z",
            )
            for symbol in ("BTC", "SOL123", "XRP")
        ],
    )


def test_ticks_are_rejected_only_when_a_validation_rule_fails(spark):
    invalid_ticks = [
        tick(0, price=None),
        tick(1, price=0.0),
        tick(2, price=-1.0),
        tick(3, name=None),
        tick(4, None),
        tick(5, None, None, name=None),
    ]
    valid_ticks = [
        tick(6, price=math.nan),
        tick(7, "---"),
        tick(8, name=""),
        tick(9, timestamp=None),
        tick(10, volume=None),
    ]
    ticks_df = make_df(spark, invalid_ticks + valid_ticks, BRONZE_TICK_SCHEMA)
    assert_matches_table(
        cleaning.filter_valid_ticks(ticks_df),
        make_df(spark, valid_ticks, BRONZE_TICK_SCHEMA),
    )
    expected_reasons = [
        "null_price",
        "nonpositive_price",
        "nonpositive_price",
        "null_name",
        "null_symbol",
        "null_name,null_symbol,null_price",
    ]
    assert_rows_equal(
        cleaning.filter_rejected_ticks(ticks_df).select("ingest_seq", "reasons"),
        enumerate(expected_reasons),
    )


def test_bronze_to_silver_reports_counts_and_partitions_by_symbol(spark, tmp_path):
    symbols = ["a-a", "AA", "007", "--", "B", "B", "B", None]
    bronze_sink(
        make_df(
            spark,
            [tick(seq, symbol) for seq, symbol in enumerate(symbols)],
            BRONZE_TICK_SCHEMA,
        ),
        f"{tmp_path}/bronze",
    )
    report = bronze_to_silver(
        spark,
        f"{tmp_path}/bronze",
        f"{tmp_path}/silver",
        RUN_TS,
        currency="EUR",
        source="desk",
    )

    assert (report.loaded, report.skipped, len(report.sample)) == (7, 1, 5)
    assert {"symbol_key=a-a", "symbol_key=unknown"} <= {
        path.name for path in (tmp_path / "bronze").iterdir()
    }
    assert {"symbol_key=aa", "symbol_key=007", "symbol_key=b"} <= {
        path.name for path in (tmp_path / "silver").iterdir()
    }
    silver_df = read_silver(spark, f"{tmp_path}/silver")
    assert_rows_equal(
        silver_df.groupBy("symbol", "currency", "source").count(),
        [(s, "EUR", "desk", n) for s, n in {"AA": 2, "007": 1, "": 1, "B": 3}.items()],
    )


@pytest.mark.parametrize("ticks", [[], [tick(0, price=0.0)]])
def test_nothing_is_written_without_valid_ticks(spark, tmp_path, ticks):
    report = append_cleaned(
        make_df(spark, ticks, BRONZE_TICK_SCHEMA), f"{tmp_path}/silver"
    )
    assert (report.loaded, report.skipped) == (0, len(ticks))
    assert not (tmp_path / "silver").exists()


def test_cleans_bronze_with_one_json_file_per_tick(spark, tmp_path):
    # The last file is deliberately truncated.
    files = {
        "btc/a.json": json.dumps(make_payload("BTC", 110000)),
        "btc/b.json": json.dumps(make_payload("BTC", 0.5, venue="x")),
        "eth/a.json": '{"name": ',
    }
    for name, text in files.items():
        (tmp_path / "bronze" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bronze" / name).write_text(text)
    extra_fields = schema(venue=TEXT)
    report = bronze_to_silver(
        spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", extra_fields=extra_fields
    )

    silver_df = read_silver(spark, f"{tmp_path}/silver", extra_fields)
    assert (report.loaded, report.skipped) == (2, 1)
    assert_rows_equal(
        silver_df.select("price", "venue"), [(110000.0, None), (0.5, "x")]
    )
    assert (
        silver_df.filter("ingest_ts IS NOT NULL")
        .select("ingest_seq")
        .distinct()
        .count()
        == 2
    )


def test_schema_evolution_does_not_rewrite_existing_silver_files(spark, tmp_path):
    extra_fields = schema(venue=TEXT)
    append_cleaned(make_df(spark, [tick(0)], BRONZE_TICK_SCHEMA), str(tmp_path))
    mtimes_before = {
        name: mtime
        for name, mtime in get_file_mtimes(tmp_path).items()
        if name.endswith(".parquet")
    }
    append_cleaned(
        make_df(spark, [tick(1, venue="x")], schema(BRONZE_TICK_SCHEMA, extra_fields)),
        str(tmp_path),
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_rows_equal(
        read_silver(spark, str(tmp_path), extra_fields).select("ingest_seq", "venue"),
        [(0, None), (1, "x")],
    )


def test_read_symbol_partition_prunes_other_partitions(spark, tmp_path):
    append_cleaned(
        make_df(
            spark,
            [tick(0, "AA"), tick(1, "007"), tick(2, "-"), tick(3, "B")],
            BRONZE_TICK_SCHEMA,
        ),
        str(tmp_path),
    )
    (tmp_path / "symbol_key=b" / "broken.parquet").write_text(
        "made-up bytes that are not Parquet"
    )
    for symbol, expected in {
        "aA": [(0,)],
        "007": [(1,)],
        "": [(2,)],
        "7": [],
        "a-a": [],
    }.items():
        assert_rows_equal(
            read_symbol_partition(spark, str(tmp_path), symbol).select("ingest_seq"),
            expected,
        )


def test_batch_append_to_streaming_sink_directory_is_rejected(spark, tmp_path):
    ticks_df = make_df(spark, [tick(0)], BRONZE_TICK_SCHEMA)
    ticks_df.write.parquet(f"{tmp_path}/inbox")
    writer = create_bronze_stream_writer(
        spark.readStream.schema(BRONZE_TICK_SCHEMA).parquet(f"{tmp_path}/inbox"),
        f"{tmp_path}/bronze",
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    with pytest.raises(ValueError, match="streaming file sink"):
        bronze_sink(ticks_df, f"{tmp_path}/bronze")
    assert read_bronze(spark, f"{tmp_path}/bronze").count() == 1


def test_quarantine_appends_only_new_rows(spark, tmp_path):
    ticks = [tick(0, None, math.nan), tick(0, None, math.nan), tick(1)]
    assert quarantine(make_df(spark, ticks, BRONZE_TICK_SCHEMA), str(tmp_path)) == 2
    mtimes_before = get_file_mtimes(tmp_path)
    assert quarantine(make_df(spark, ticks, BRONZE_TICK_SCHEMA), str(tmp_path)) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (
        quarantine(
            make_df(spark, [*ticks, tick(2, price=0.0)], BRONZE_TICK_SCHEMA),
            str(tmp_path),
        )
        == 1
    )
    assert_rows_equal(
        quarantine_scan(spark, str(tmp_path)).select("ingest_seq"), [(0,), (0,), (2,)]
    )


def test_undeclared_fields_reach_silver_only_with_schema_inference(spark, tmp_path):
    (tmp_path / "bronze").mkdir()
    lines = [
        json.dumps(make_payload(venue="north", depth={"bids": 3}, currency="EUR")),
        json.dumps(make_payload()),
        "{cut off",
    ]
    (tmp_path / "bronze/ticks.json").write_text("\n".join(lines))
    bronze_to_silver(spark, str(tmp_path / "bronze"), str(tmp_path / "declared"))
    assert "venue" not in spark.read.parquet(str(tmp_path / "declared")).columns
    bronze_to_silver(
        spark, str(tmp_path / "bronze"), str(tmp_path / "inferred"), infer_fields=True
    )
    silver_df = spark.read.parquet(str(tmp_path / "inferred"))
    assert_rows_equal(
        silver_df.select("venue", "depth.bids", "currency"),
        [("north", 3, "USD"), (None, None, "USD")],
    )
