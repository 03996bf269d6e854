"""Test per-message lineage tracking. All corrupt values are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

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
from ticklake.jobs import lineage
from ticklake.jobs.lineage import LineageMismatchError, lineage_table, load_with_lineage
from ticklake.schemas import DIM_SCHEMA, FACT_SCHEMA, MESSAGE_SCHEMA
from ticklake.session import settings
from ticklake.sources.bronze import read_bronze
from ticklake.sources.gold import Gold
from ticklake.sources.lake import Lake
from ticklake.sources.silver import read_silver

RUN_TS = datetime(2026, 5, 5)
MESSAGES = [
    make_message(0, None),
    make_message(1, b"[1]"),
    make_message(2, make_payload(price="1.5")),
    make_message(3, make_payload("o-ld")),
    make_message(4, make_payload("OLD", 2.0)),
    # Three messages share a broker timestamp: ties are broken by lowest offset, then by lowest partition.
    make_message(9, make_payload("TIE", 1.0), 0, broker_ts=at(50)),
    make_message(5, make_payload("TIE", 2.0), 2, broker_ts=at(50)),
    make_message(5, make_payload("TIE", 3.0), 1, broker_ts=at(50)),
    make_message(0, make_payload("TIE", 4.0), 1, broker_ts=at(51)),
    make_message(6, make_payload("--", 5.0, None)),
]
TIE = "TIE", make_fact_id("TIE", NOON), 1, 5
EXPECTED_LINEAGE = [
    (0, 0, "corrupt", None, None, None, None),
    (0, 1, "corrupt", None, None, None, None),
    (0, 2, "skipped", None, None, None, None),
    (0, 3, "stored", "OLD", make_fact_id("OLD", NOON), None, None),
    (0, 4, "stored", "OLD", make_fact_id("OLD", NOON), None, None),
    (0, 9, "duplicate", *TIE),
    (2, 5, "duplicate", *TIE),
    (1, 5, "loaded", *TIE),
    (1, 0, "duplicate", *TIE),
    (0, 6, "loaded", "", make_fact_id("", None), 0, 6),
]


@pytest.fixture
def lake(spark, tmp_path):
    gold = Gold(spark, Lake(str(tmp_path)).gold)
    gold.append_coins(make_df(spark, [make_coin("OLD")], DIM_SCHEMA))
    # This existing fact's processed_at equals RUN_TS, but it must not be counted as appended by the run.
    gold.append_facts(
        make_df(
            spark,
            [make_fact("OLD", NOON, 9.0, processed_at="2026-05-05T00:00:00.000000Z")],
            FACT_SCHEMA,
        )
    )
    return Lake(str(tmp_path))


def load(spark, lake, messages):
    messages_df = make_df(spark, messages, MESSAGE_SCHEMA)
    gold = Gold(spark, lake.gold)
    return load_with_lineage(
        messages_df, lake.bronze, lake.silver, gold, lake.path("lineage"), RUN_TS
    )


def read_lineage(spark, lake):
    return lineage_table(spark, lake.path("lineage")).read().drop("broker_ts")


def test_records_each_message_outcome_exactly_once_across_crashes(
    spark, lake, monkeypatch
):
    crash_points = []
    for crash_path in crash_before_each_rename(lambda: load(spark, lake, MESSAGES)):
        crash_points.append(crash_path.rpartition("/")[2].partition("=")[0])
        if crash_points[-1] == "held":
            with monkeypatch.context() as patch, pytest.raises(Stop):
                patch.setattr(Gold, "append_facts", stop)
                load(spark, lake, MESSAGES)
            assert Gold(spark, lake.gold).coins().count() == 3
    assert crash_points == ["1", "delivery", "held", "run"]

    assert_rows_equal(read_lineage(spark, lake), EXPECTED_LINEAGE)
    assert_rows_equal(
        Gold(spark, lake.gold).facts().select("coin_id", "price"),
        [("OLD", 9.0), ("TIE", 3.0), ("", 5.0)],
    )
    assert (
        read_bronze(spark, lake.bronze).count(),
        read_silver(spark, lake.silver).count(),
    ) == (10, 7)
    mtimes_before = get_file_mtimes(lake.root)
    assert (
        load(spark, lake, MESSAGES) == Counter()
        and get_file_mtimes(lake.root) == mtimes_before
    )

    new_messages = [
        make_message(20, make_payload("TIE")),
        make_message(21, make_payload("NEW")),
    ]
    assert load(spark, lake, MESSAGES + new_messages) == Counter(stored=1, loaded=1)
    assert read_lineage(spark, lake).count() == 12


def test_lineage_is_not_published_when_row_counts_do_not_reconcile(
    spark, lake, monkeypatch
):
    original_land = lineage.landed_ticks
    original_append = lineage.append_cleaned
    monkeypatch.setattr(
        lineage, "landed_ticks", lambda df: original_land(df.filter("msg_offset != 1"))
    )
    monkeypatch.setattr(
        lineage,
        "append_cleaned",
        lambda df, *args, **kwargs: original_append(
            df.filter("price != 5"), *args, **kwargs
        ),
    )
    with pytest.raises(
        LineageMismatchError,
        match="9 messages in bronze .* 6 ticks in silver .* 1 facts appended",
    ):
        load(spark, lake, MESSAGES)
    assert read_lineage(spark, lake).isEmpty()


def test_batch_with_many_symbols_is_read_back_in_few_tasks(spark, lake, monkeypatch):
    file_counts = {}
    original_materialize = lineage.materialize

    def spy_materialize(df, path=None):
        materialized_df = original_materialize(df, path)
        file_counts[(path or "").rpartition("/")[2]] = len(materialized_df.inputFiles())
        return materialized_df

    monkeypatch.setattr(lineage, "materialize", spy_materialize)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.minPartitionNum": 4,
        },
    ):
        assert load(
            spark, lake, [make_message(n, make_payload(f"S{n}")) for n in range(100)]
        ) == Counter(loaded=100)
    assert file_counts["bronze"] <= 5
