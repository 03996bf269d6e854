"""Identify and deduplicate topic messages by partition and offset, and by producer-assigned id.

A retried send reaches the topic twice, at two offsets, while a separate poll may have an identical payload.
Only the producer can distinguish the two, so each tick is sent with a ``msg_id`` that identifies its poll
and its position in the response. The id starts with the poll timestamp, so however late a retry arrives,
deduplication only needs to search the ids from that hour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    split_part,
    timestamp_micros,
    unix_micros,
)

from ticklake.functions.clock import HOUR, iso_stamp, period
from ticklake.operators.dedupe import first_per
from ticklake.operators.sieve import sift

OFFSET_KEY_COLUMNS = ["msg_partition", "msg_offset"]
ID_PERIOD = HOUR


def build_message_id() -> Column:
    """Build the id ``<fetched_at>/<response_id>/<position>``; the position is empty for a corrupt response."""
    parts = iso_stamp("fetched_at"), col("response_id"), col("position")
    return concat_ws("/", *[coalesce(part.cast("string"), lit("")) for part in parts])


def parse_message_id() -> list[Column]:
    """Extract ``response_id`` and ``position`` from ``msg_id``; null for ids from other producers."""
    response_id, position = (
        split_part("msg_id", lit("/"), lit(part_number)) for part_number in (2, 3)
    )
    return [
        response_id.try_cast("long").alias("response_id"),
        position.try_cast("int").alias("position"),
    ]


def select_message_ids(messages: DataFrame) -> DataFrame:
    """Select each non-null ``msg_id`` and its ``period``. Ids without a timestamp prefix share period 0."""
    poll_ts = regexp_extract("msg_id", r"\A(\d{4}-[^/]*Z)/", 1).try_cast("timestamp")
    poll_period = coalesce(period(poll_ts, ID_PERIOD), lit(0)).alias("period")
    return messages.filter(col("msg_id").isNotNull()).select("msg_id", poll_period)


def deduplicate_messages(
    messages: DataFrame, seen_ids: DataFrame, message_count: int
) -> DataFrame:
    """Keep the earliest message for each ``msg_id`` not in ``seen_ids``, plus all messages without an id."""
    is_missing_id = col("msg_id").isNull()
    earliest = first_per(
        messages.filter(~is_missing_id), ["msg_id"], ["broker_ts", *OFFSET_KEY_COLUMNS]
    )
    filtered_seen_ids = sift(
        seen_ids.select("msg_id"),
        messages.filter(~is_missing_id),
        "msg_id",
        message_count,
    )
    return messages.filter(is_missing_id).unionByName(
        earliest.join(filtered_seen_ids, "msg_id", "left_anti")
    )


def find_unprocessed_messages(messages: DataFrame, processed: DataFrame) -> DataFrame:
    """Anti-join messages to ``processed`` on partition and offset, skipping rows before the earliest message."""
    return messages.join(
        _filter_since_earliest(messages, processed).select(*OFFSET_KEY_COLUMNS),
        OFFSET_KEY_COLUMNS,
        "left_anti",
    )


def get_messages_at_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return one message per requested partition and offset, skipping messages older than all of ``offsets``."""
    return (
        _filter_since_earliest(offsets, messages)
        .join(offsets.select(*OFFSET_KEY_COLUMNS), OFFSET_KEY_COLUMNS, "left_semi")
        .dropDuplicates(OFFSET_KEY_COLUMNS)
    )


def _filter_since_earliest(reference: DataFrame, rows: DataFrame) -> DataFrame:
    start_micros = reference.agg(F.min(unix_micros("broker_ts"))).first()[0]
    return rows.filter(
        col("broker_ts").isNull()
        | (col("broker_ts") >= timestamp_micros(lit(start_micros or 0)))
    )
