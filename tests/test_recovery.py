"""Tests for replaying skipped messages. The malformed values are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.restarts import Stop, stop, crash_before_each_rename
from tests.rows import (
    NOON,
    at,
    make_coin,
    make_fact,
    get_file_mtimes,
    make_df,
    make_fact_id,
    make_message,
    make_payload,
)
from ticklake.jobs.recovery import dead_letter_scan, outcome_table, recover_skipped
from ticklake.operators.repairs import parse_string_price
from ticklake.schemas import DIM_SCHEMA, FACT_SCHEMA, MESSAGE_SCHEMA
from ticklake.sources.gold import Gold
from ticklake.sources.lake import Lake
from ticklake.sources.silver import read_silver

MESSAGES = [
    make_message(0, make_payload("n-ew", "1.5e1")),
    make_message(1, make_payload("old", "2", None, name=7)),
    make_message(2, make_payload("OLD", "3")),
    make_message(3, make_payload("LATER", "4")),
    make_message(4, make_payload("LATER", 5.0)),
    # When broker timestamps tie, the message in the lower partition sorts first.
    make_message(5, make_payload("TIE", "6"), 1, broker_ts=at(9)),
    make_message(6, make_payload("TIE", "7"), 0, broker_ts=at(9)),
    # Unusable messages. The first could only get its name from a coin inserted by this same run.
    make_message(7, make_payload("NEW", 8.0, None, name=None)),
    make_message(8, make_payload("OLD", "-1")),
    make_message(9, b"\xff"),
]
EXPECTED_OUTCOMES = [
    (0, 0, "recovered", make_fact_id("NEW", NOON), "NEW", "Alpha", 15.0),
    (0, 1, "recovered", make_fact_id("OLD", None), "OLD", "Old coin", 2.0),
    (0, 2, "covered", make_fact_id("OLD", NOON), "OLD", "Alpha", 3.0),
    (0, 3, "covered", make_fact_id("LATER", NOON), "LATER", "Alpha", 4.0),
    (1, 5, "covered", make_fact_id("TIE", NOON), "TIE", "Alpha", 6.0),
    (0, 6, "recovered", make_fact_id("TIE", NOON), "TIE", "Alpha", 7.0),
    *[(0, offset, "unusable", None, None, None, None) for offset in (7, 8, 9)],
]


def test_parse_string_price_accepts_only_finite_json_number_strings(spark):
    valid_prices = {"0": 0.0, "-1.25": -1.25, "1E-3": 0.001, "12e+2": 1200.0}
    invalid_prices = [
        " 1",
        "1\n",
        "+1",
        "01",
        "1.",
        ".5",
        "1,5",
        "1d",
        "0x10",
        "1e999",
        "NaN",
        "Infinity",
        "١",
        "",
        1,
        True,
    ]
    rows = [
        (json.dumps({"price": price}).encode(),)
        for price in [*valid_prices, *invalid_prices]
    ]
    parsed_prices = (
        spark.createDataFrame(rows, "value binary")
        .select(parse_string_price(col("value")))
        .collect()
    )
    assert [price for price, in parsed_prices] == [
        *valid_prices.values(),
        *[None] * len(invalid_prices),
    ]


def test_recovery_records_each_outcome_exactly_once_despite_crashes(
    spark, tmp_path, monkeypatch
):
    lake = Lake(str(tmp_path))
    gold = Gold(spark, f"{tmp_path}/gold")
    gold.append_coins(make_df(spark, [make_coin("OLD", "Old coin")], DIM_SCHEMA))
    gold.append_facts(make_df(spark, [make_fact("OLD", NOON, 9.0)], FACT_SCHEMA))
    initial_mtimes = get_file_mtimes(gold.root)

    def run_recovery(messages=MESSAGES):
        messages_df = make_df(spark, messages, MESSAGE_SCHEMA)
        return recover_skipped(
            messages_df, lake.silver, gold, lake.path("outcomes"), lake.path("dead")
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Gold, "append_facts", stop)
        run_recovery()
    assert_rows_equal(gold.coins().select("symbol"), [("OLD",), ("NEW",), ("TIE",)])
    assert len(list(crash_before_each_rename(run_recovery))) == 2

    assert_rows_equal(
        outcome_table(spark, lake.path("outcomes")).read().drop("broker_ts"),
        EXPECTED_OUTCOMES,
    )
    assert_rows_equal(
        read_silver(spark, lake.silver).select("symbol", "price"),
        [("NEW", 15.0), ("OLD", 2.0), ("TIE", 7.0)],
    )
    assert_rows_equal(gold.facts().select("price"), [(9.0,), (15.0,), (2.0,), (7.0,)])
    expected_reasons = [
        "null_name",
        "nonpositive_price",
        "null_name,null_symbol,null_price",
    ]
    dead_letters_df = dead_letter_scan(spark, lake.path("dead")).select(
        "msg_value", "reasons"
    )
    assert_rows_equal(
        dead_letters_df,
        zip([row["msg_value"] for row in MESSAGES[-3:]], expected_reasons),
    )

    final_mtimes = get_file_mtimes(lake.root)
    assert (
        initial_mtimes.items() <= final_mtimes.items()
        and run_recovery() == Counter()
        and get_file_mtimes(lake.root) == final_mtimes
    )
    assert run_recovery(
        [*MESSAGES, make_message(10, make_payload("TIE", "8"))]
    ) == Counter(covered=1)
