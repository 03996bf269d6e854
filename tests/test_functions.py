from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import to_sorted_rows
from tests.rows import make_fact_id
from ticklake.functions import clock, keys, numbers


def evaluate(spark, column_fn, data_type, values):
    """Apply ``column_fn`` to each value and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    results = dict(
        to_sorted_rows(df.select("position", column_fn(col("value")).alias("result")))
    )
    return [results[position] for position in range(len(values))]


def test_normalize_symbol_strips_before_uppercasing(spark):
    cases = {
        "sol-123": "SOL123",
        "aß": "A",
        "---": "",
        " 007 ": "007",
        "é∞": "",
        None: None,
    }
    assert evaluate(spark, keys.normalize_symbol, "string", list(cases)) == list(
        cases.values()
    )


def test_routing_key_keeps_punctuation_and_maps_null_to_unknown(spark):
    cases = {"BTC": "btc", "$A/B ": "$a/b ", "": "", "É": "é", None: "unknown"}
    assert evaluate(spark, keys.routing_key, "string", list(cases)) == list(
        cases.values()
    )


def test_folder_names_are_short_printable_and_distinct(spark):
    names = evaluate(
        spark,
        keys.folder_name,
        "string",
        ["A-b", "x" * 500, "x" * 501, "é", "a\n", "\0"],
    )
    assert names[0] == "a-b"
    assert len(set(names)) == len(names)
    assert all(
        name.isascii() and name.isprintable() and len(name) <= 64 for name in names
    )


def test_fact_id_hashes_raw_timestamp_string(spark):
    ids = evaluate(
        spark,
        lambda ts: keys.fact_id(lit("BTC"), ts),
        "string",
        ["2025-10-29T12:00:00Z", "2025-10-29T12:00:00.000Z", None, ""],
    )
    assert ids == [
        "362e935faeb0e0edf36cfbf0a80aa34fd004a34784727824b85a9681dabfc9e6",
        "9146687705c769c96fc9b14bb504d2262b16d121bac06082a2bf8143b71125d7",
        make_fact_id("BTC", None),
        make_fact_id("BTC", ""),
    ]


def test_quote_day_maps_invalid_dates_to_undated_partition(spark):
    timestamps = [
        "2026-04-27T99",
        "2026-04-27",
        "2026-04-31T00:00:00Z",
        "2026-4-2",
        "2026",
        "0000-00-00T00:00:00Z",
        "",
        None,
    ]
    assert (
        evaluate(spark, keys.quote_day, "string", timestamps)
        == ["2026-04-27"] * 2 + [keys.UNDATED] * 6
    )


def test_quote_time_parses_only_valid_timestamps_in_two_supported_formats(spark):
    valid = {
        "2026-04-27T12:00:05Z": datetime(2026, 4, 27, 12, 0, 5),
        "2024-02-29T23:59:59.120Z": datetime(2024, 2, 29, 23, 59, 59, 120000),
    }
    invalid = [
        "2026-02-29T00:00:00Z",
        "2026-04-27T24:00:00Z",
        "2026-04-27T12:00:60Z",
        "2026-04-27T12:00:05",
        "2026-04-27T12:00:05.1Z",
    ]
    invalid += [
        "2026-04-27T12:00:05+00:00",
        "2026-04-27T12:00:05Z\n",
        " 2026-04-27T12:00:05Z",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    assert evaluate(spark, clock.quote_time, "string", [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_calendar_functions_use_utc_before_epoch_and_at_dst_transitions(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2026, 4, 4, 14, 0, 0, 1, UTC),
        datetime(2026, 9, 27, 3, 0, tzinfo=UTC),
    ]
    assert evaluate(spark, clock.utc_day, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, clock.iso_stamp, "timestamp", [*timestamps, None]) == [
        *[f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z" for ts in timestamps],
        None,
    ]
    hours = evaluate(
        spark, lambda ts: clock.period_start(ts, clock.HOUR), "timestamp", timestamps
    )
    assert hours == [
        ts.replace(minute=0, second=0, microsecond=0, tzinfo=None) for ts in timestamps
    ]
    assert evaluate(
        spark, clock.week_start, "date", [date(2026, 4, 26), date(2026, 4, 27)]
    ) == [
        date(2026, 4, 20),
        date(2026, 4, 27),
    ]


def test_object_key_truncates_ingest_time_to_seconds(spark):
    ingest_ts = datetime(2025, 10, 30, 12, 0, 0, 999999, UTC)
    assert evaluate(
        spark, lambda ts: keys.object_key(lit("BTC"), ts), "timestamp", [ingest_ts]
    ) == ["bronze/btc/2025-10-30_12-00-00.json"]


@pytest.mark.parametrize(
    "run_ts",
    [
        datetime(2026, 5, 5),
        datetime(2026, 5, 5, 2, tzinfo=timezone(timedelta(hours=2))),
    ],
)
def test_run_timestamp_always_has_six_fractional_digits(spark, run_ts):
    assert (
        spark.range(1).select(clock.format_run_timestamp(run_ts)).first()[0]
        == "2026-05-05T00:00:00.000000Z"
    )


def test_is_positive_accepts_only_finite_numbers_above_zero(spark):
    values = [1e-300, 0.0, -1.0, float("nan"), float("inf"), None]
    assert evaluate(spark, numbers.is_positive, "double", values) == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_sorted_median(spark):
    arrays = [[], [3.0], [1.0, 2.0], [1.0, 2.0, 9.0], [1.6e308, 1.6e308]]
    assert evaluate(spark, numbers.sorted_median, "array<double>", arrays) == [
        None,
        3.0,
        1.5,
        2.0,
        1.6e308,
    ]


def test_magnitude_bands_are_monotonic_and_bounded(spark):
    values = [-1e308, -5.0, -1e-9, -0.0, 0.0, 1e-320, 0.5, 1.0, 1e9, 1e9 + 1, 1e308]
    bands = evaluate(spark, numbers.magnitude_band, "double", values)
    assert bands == sorted(bands) and bands[-1] - bands[0] < 100_000
