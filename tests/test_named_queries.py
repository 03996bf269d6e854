"""Compare each named query with its reference SQL."""

import json
import re

import pytest

from tests.comparing import assert_matches_table, to_sorted_rows, run_reference_sql
from ticklake.plans import loads, statements
from ticklake.plans.catalog import get_named_queries
from ticklake.sources.tables import FACTS, read_table

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_reference_sql(name, data_dir)
    assert expected.num_rows, "the data does not exercise this query"
    assert_matches_table(QUERIES[name](spark, data_dir), expected)


def test_incremental_cleaning_matches_single_batch(spark, awkward_dir):
    silver_df = loads.silver_on_arrival(spark, awkward_dir)
    assert_matches_table(
        silver_df.drop("processed_at"),
        run_reference_sql("bronze_to_silver", awkward_dir).drop_columns("processed_at"),
    )
    timestamps = to_sorted_rows(silver_df.select("processed_at").distinct())
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z", timestamp)
        for timestamp, in timestamps
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_end_to_end_pipeline_keeps_first_tick_per_quote(spark, request, data):
    data_dir = request.getfixturevalue(data)
    facts_df = loads.responses_to_warehouse(spark, data_dir)
    assert_matches_table(
        facts_df.drop("processed_at"),
        run_reference_sql("named_facts_of_responses", data_dir),
    )


def test_preview_returns_five_stored_facts(spark, awkward_dir):
    preview_df = loads.warehouse_preview(spark, awkward_dir)
    assert preview_df.distinct().count() == 5
    assert preview_df.exceptAll(read_table(spark, awkward_dir, FACTS)).isEmpty()


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_inferred_fields_match_source_messages(spark, request, data):
    data_dir = request.getfixturevalue(data)
    silver_df = loads.silver_inferred_fields(spark, data_dir)
    expected = run_reference_sql("usable_messages_with_further_fields", data_dir)
    assert_matches_table(
        silver_df.drop("further_values"), expected.drop_columns("message")
    )
    source_messages = {
        (row["msg_partition"], row["msg_offset"]): json.loads(row["message"])
        for row in expected.to_pylist()
    }
    rows = silver_df.collect()
    assert {"venue", "trace"} <= {
        name for row in rows for name in row.further_fields.split(",")
    }
    for row in rows:
        message = source_messages[row.msg_partition, row.msg_offset]
        assert json.loads(row.further_values) == {
            name: message[name] for name in row.further_fields.split(",") if name
        }
