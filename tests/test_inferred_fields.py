"""Test schema inference for undeclared fields loaded into silver from the topic or from plain tick files."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import struct, to_json

from tests.comparing import assert_rows_equal
from tests.rows import make_df, make_message, make_payload
from ticklake.functions.names import named
from ticklake.jobs.cleaning import bronze_to_silver
from ticklake.jobs.maintenance import compact_silver
from ticklake.operators.fields import MOST_SHAPES, discover_fields
from ticklake.operators.ingest import landed_ticks
from ticklake.plans import loads
from ticklake.schemas import MESSAGE_SCHEMA, TEXT, schema
from ticklake.sources.bronze import bronze_sink
from ticklake.sources.lake import Lake
from ticklake.sources.silver import read_silver, discover_extra_fields
from ticklake.sources.topic import FolderTopic
from ticklake.streaming.ingest import bronze_stream

EXTRA_FIELD_VALUES = [
    {},
    {"once": True, "depth": {"bids": 3}, "lots": 2, "tags": ["a"]},
    {"depth": {"asks": [{"at": 1.5}]}, "lots": 2.5, "tags": []},
    {"mixed": 7, "inner": {"v": 1}, "serial": 2**60 + 1, "huge": 10**30},
    {"mixed": "7", "inner": {"v": [2]}, "serial": 0.5},
    {
        "meta.url": "u",
        "a`b c": 1,
        "blank": {},
        "twins": {"k": 1, "K": 2},
        "undeclared": "own",
        "state": 1,
    },
]
EXPECTED_TYPES = {
    "once": "boolean",
    "depth": "struct<asks:array<struct<at:double>>,bids:bigint>",
    "lots": "double",
    "tags": "array<string>",
    "mixed": "variant",
    "inner": "struct<v:variant>",
    "serial": "variant",
    "huge": "variant",
    "meta.url": "string",
    "a`b c": "bigint",
    "blank": "variant",
    "twins": "variant",
    "undeclared": "string",
    "state": "bigint",
}


def make_messages_df(spark, extras, start_offset=0):
    payloads = [
        extra if isinstance(extra, bytes) else make_payload(**extra) for extra in extras
    ]
    return make_df(
        spark,
        [
            make_message(offset, payload)
            for offset, payload in enumerate(payloads, start_offset)
        ],
        MESSAGE_SCHEMA,
    )


def further_values(spark, silver_path: str) -> list[dict]:
    extra_fields = discover_extra_fields(spark, silver_path)
    silver_df = read_silver(spark, silver_path, extra_fields).orderBy("ingest_seq")
    return [
        json.loads(row_json)
        for row_json, in silver_df.select(
            to_json(struct(*map(named, extra_fields.names)))
        ).collect()
    ]


@pytest.mark.parametrize("through_topic", [True, False])
def test_infers_typed_column_per_field_and_preserves_values(
    spark, tmp_path, through_topic
):
    lake = Lake(str(tmp_path))
    extras = [*EXTRA_FIELD_VALUES, EXTRA_FIELD_VALUES[-1]]
    if through_topic:
        make_messages_df(spark, extras).write.parquet(lake.topic)
        bronze_stream(
            spark, FolderTopic(lake.topic), lake.bronze, lake.checkpoint("land"), None
        ).awaitTermination()
    else:
        Path(lake.bronze).mkdir()
        Path(lake.bronze, "ticks.json").write_text(
            "\n".join(json.dumps(make_payload(**extra)) for extra in extras)
        )
    report = bronze_to_silver(spark, lake.bronze, lake.silver, infer_fields=True)
    assert {
        field.column: field.data_type.simpleString() for field in report.fields
    } == EXPECTED_TYPES
    assert {field.name: field.ticks for field in report.fields}.items() >= {
        "once": 1,
        "depth": 2,
        "blank": 2,
    }.items()
    assert (report.loaded, report.skipped) == (7, 0) and further_values(
        spark, lake.silver
    ) == extras


def test_field_names_are_case_insensitive_and_never_overwrite_existing_columns(
    spark, tmp_path
):
    lake = Lake(str(tmp_path))
    # The last two payloads are deliberately malformed: one has duplicate JSON keys and the other is truncated.
    extras = [
        {"venue": "a", "Price": 9, "CURRENCY": "EUR", "ingest_seq": 99, "ſymbol": "x"},
        {"Venue": "b", "": 1},
        {"venue": "c", "VENUE": "other", "never": None},
        {"price": None, "of_a_skipped_tick": 1},
        json.dumps(make_payload())[:-1].encode()
        + b', "venue": "x", "venue": "d", "pair": {"k": 1, "k": 2}}',
        b'{"cut": 1, "off',
    ]
    bronze_sink(landed_ticks(make_messages_df(spark, extras)), lake.bronze)
    report = bronze_to_silver(spark, lake.bronze, lake.silver, infer_fields=True)
    assert [field.column for field in report.fields] == [
        "_1",
        "never",
        "of_a_skipped_tick",
        "pair",
        "venue",
    ]
    assert further_values(spark, lake.silver) == [
        {"venue": "a"},
        {"venue": "b", "_1": 1},
        {"venue": "c"},
        {"venue": "d", "pair": {"k": 2}},
    ]
    assert_rows_equal(
        read_silver(spark, lake.silver).select("price", "currency").distinct(),
        [(1.0, "USD")],
    )


def test_silver_stays_readable_and_compactable_after_schema_drift(spark, tmp_path):
    silver_path = f"{tmp_path}/silver"
    extras_by_run = [
        [
            {"lots": 1, "fee": 0.5, "depth": {"bids": 1}, "Venue": "a", "any": 1},
            {"any": "x"},
        ],
        [{"lots": "many", "fee": 2, "depth": {"asks": 2}, "venue": "b", "any": [1]}],
    ]
    for run_index, extras in enumerate(extras_by_run):
        bronze_sink(
            landed_ticks(make_messages_df(spark, extras, 10 * run_index)),
            f"{tmp_path}/bronze-{run_index}",
        )
        bronze_to_silver(
            spark, f"{tmp_path}/bronze-{run_index}", silver_path, infer_fields=True
        )
    expected = [
        *extras_by_run[0],
        {"lots_2": "many", "fee": 2, "depth": {"asks": 2}, "Venue": "b", "any": [1]},
    ]
    assert further_values(spark, silver_path) == expected
    compact_silver(spark, silver_path)
    assert (
        further_values(spark, silver_path) == expected
        and len(list(Path(silver_path).glob("symbol_key=*/*.parquet"))) == 1
    )


def test_extra_field_is_excluded_by_default_and_can_be_declared_after_ingestion(
    spark, tmp_path
):
    lake = Lake(str(tmp_path))
    venue_schema = schema(venue=TEXT)
    bronze_sink(
        landed_ticks(make_messages_df(spark, [{"venue": "a", "other": 1}, {}])),
        lake.bronze,
    )
    assert bronze_to_silver(spark, lake.bronze, lake.path("plain")).fields == ()
    assert not discover_extra_fields(spark, lake.path("plain")).names
    bronze_to_silver(spark, lake.bronze, lake.silver, extra_fields=venue_schema)
    assert further_values(spark, lake.silver) == [{"venue": "a"}, {}]


def test_schema_growth_is_bounded_for_high_cardinality_field_names(spark):
    extras = [
        {"book": {f"level{i}": 1}, f"flag{i % 3}": True} for i in range(MOST_SHAPES + 1)
    ]
    ticks_df = landed_ticks(make_messages_df(spark, extras))
    assert discover_fields(ticks_df, [])[0].data_type.simpleString() == "variant"
    with pytest.raises(ValueError, match="more than 3 undeclared fields"):
        discover_fields(ticks_df, [], most_fields=3)


def test_empty_topic_produces_empty_silver(spark, empty_dir):
    assert loads.silver_inferred_fields(spark, empty_dir).collect() == []
