"""Data quality checks for the tick topic: payload profiling and missing offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, struct

from ticklake.functions.clock import floor_div
from ticklake.functions.strict_json import json_field_types, decode_utf8
from ticklake.operators.balancing import spread
from ticklake.operators.windows import with_lag_lead
from ticklake.schemas import TICK_SCHEMA

OFFSETS_PER_SLICE = 100_000


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Report the count and first and last occurrence of each top-level field and JSON type, to reveal schema drift."""
    field_types = inline(json_field_types(decode_utf8("msg_value")))
    fields = spread(messages, "msg_partition", "msg_offset").select(
        "broker_ts", field_types
    )
    profile = fields.groupBy("field", "json_type").agg(
        count(lit(1)).alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    return profile.withColumn("is_expected", col("field").isin(TICK_SCHEMA.names))


def find_offset_gaps(
    messages: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Find missing offset ranges in each partition, with the broker timestamps before and after each gap."""
    offset = col("msg_offset")
    previous_offset = col("previous.msg_offset")
    with_previous = with_lag_lead(
        messages.select("msg_partition", "msg_offset", "broker_ts"),
        ["msg_partition"],
        ["msg_offset"],
        floor_div(offset, offsets_per_slice),
        struct("msg_offset", "broker_ts"),
        previous=-1,
    )
    return with_previous.filter(offset - 1 > previous_offset).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        col("previous.broker_ts").alias("before_ts"),
        col("broker_ts").alias("after_ts"),
    )
