"""Tests that the SCD Type 2 coin dimension is the same regardless of how the feed is batched."""

from itertools import takewhile

import pytest

from tests.comparing import assert_rows_equal
from tests.restarts import stop, crash_before_each_rename
from tests.rows import at, get_file_mtimes, make_df, make_quote, make_response
from ticklake.jobs.versioned_load import VersionedLoadReport, load_versioned
from ticklake.schemas import RESPONSE_SCHEMA
from ticklake.sources.versioned_star import VersionedStar

FEED = [
    make_response(
        1,
        [
            make_quote("a", "x-ß", 1, "t1"),
            make_quote("b", "XSS", 2, "t1"),
            make_quote("b", "zero", 0, "t2"),
        ],
    ),
    # A ticker change on a duplicate quote creates a dimension version but no fact row.
    make_response(2, [make_quote("a", "y", 3, "t1")]),
    make_response(
        3,
        [make_quote("a", "xss", 4, None), make_quote("a", "xss", 5, "", name="Beta")],
        fetched_at=at(hours=2),
    ),
    make_response(
        4,
        [make_quote("a", "xss", 6, None, name="Beta"), make_quote("b", "xss", 7, "t2")],
        fetched_at=at(hours=2),
    ),
]
EXPECTED_VERSIONS = [
    ("a", 1, "Alpha", "XSS", at(10), at(20)),
    ("a", 2, "Alpha", "Y", at(20), at(hours=2)),
    ("a", 3, "Alpha", "XSS", at(hours=2), at(hours=2)),
    ("a", 4, "Beta", "XSS", at(hours=2), None),
    ("b", 1, "Alpha", "XSS", at(10), None),
]
EXPECTED_FACTS = [
    ("a", "t1", 1.0, 1),
    ("a", None, 4.0, 3),
    ("a", "", 5.0, 4),
    ("b", "t1", 2.0, 1),
    ("b", "t2", 7.0, 1),
]


@pytest.fixture
def star(spark, tmp_path):
    return VersionedStar(spark, str(tmp_path))


def load(star, responses):
    return load_versioned(make_df(star.spark, responses, RESPONSE_SCHEMA), star)


def assert_loaded(star, expected_facts=EXPECTED_FACTS):
    assert_rows_equal(
        star.versions().select(
            "api_id", "version", "coin_name", "symbol", "valid_from", "valid_to"
        ),
        EXPECTED_VERSIONS,
    )
    assert_rows_equal(
        star.joined().select("api_id", "timestamp", "price", "version"), expected_facts
    )


def test_single_batch_loads_expected_versions_and_facts_and_replay_is_idempotent(star):
    assert load(star, []) == VersionedLoadReport()
    assert load(star, FEED) == VersionedLoadReport(5, 3, 5)
    assert_loaded(star)
    mtimes_after_load = get_file_mtimes(star.root)
    assert (
        load(star, FEED[1:]) == VersionedLoadReport()
        and get_file_mtimes(star.root) == mtimes_after_load
    )

    late_response = make_response(
        9, [make_quote("a", "other", 8, "t9")], fetched_at=at(30)
    )
    assert load(star, [late_response]) == VersionedLoadReport(0, 0, 1)
    assert_loaded(star, [*EXPECTED_FACTS, ("a", "t9", 8.0, 2)])


def test_incremental_batch_closes_versions_before_adding_facts_and_recovers_from_crashes(
    star, monkeypatch
):
    assert load(star, FEED[:2]) == VersionedLoadReport(3, 1, 2)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedStar, "facts", stop)
        attempts = crash_before_each_rename(lambda: load(star, FEED[2:]), "/status=")
        assert len(list(takewhile(bool, attempts))) == 3
    assert (star.versions().count(), star.facts().count()) == (5, 2)
    assert load(star, FEED[2:]) == VersionedLoadReport(0, 0, 3)
    assert_loaded(star)
