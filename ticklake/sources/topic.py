"""The tick topic, backed by Kafka or, when no broker is available, by a directory of message records."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, nullif, struct, try_element_at, when
from pyspark.sql.streaming import DataStreamWriter

from ticklake.functions.strict_json import decode_utf8
from ticklake.schemas import SENT_MESSAGE_SCHEMA
from ticklake.session import get_parallelism
from ticklake.sources.access import create_file_stream_reader

# Topic name shared by tick producers and consumers.
TOPIC_NAME = "crypto_prices"
# The record header that carries a message's ``msg_id``.
ID_HEADER = "tick-id"
# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
BATCH_MESSAGES = 50_000_000
BATCH_BYTES = 2 * 1024**3


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector.

    ``start`` applies only to a stream's first run. Later runs resume from the checkpoint, so they also
    receive messages sent between runs. Spark's Kafka sink is at-least-once: a retried batch can produce
    duplicates, which ``bronze_stream_once`` drops using the id header. Each micro-batch reads at most
    ``max_messages`` messages.
    """

    servers: str
    name: str = TOPIC_NAME
    start: str = "latest"
    max_messages: int = BATCH_MESSAGES

    def from_start(self) -> "KafkaTopic":
        """Return a copy whose first run starts from the earliest retained offsets."""
        return replace(self, start="earliest")

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": str(self.max_messages),
            "includeHeaders": "true",
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def source(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, splitting large Kafka partitions across multiple tasks."""
        reader = spark.readStream.format("kafka").options(
            **self.source_options(), minPartitions=get_parallelism(spark)
        )
        return from_kafka_records(reader.load())

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``messages`` to the topic."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet message records. Spark's file sink publishes each message exactly once.

    Each micro-batch reads at most ``max_files`` files or, if that is unset, ``max_bytes`` bytes.
    """

    path: str
    max_files: int | None = None
    max_bytes: int | None = BATCH_BYTES

    def from_start(self) -> "FolderTopic":
        """Return this topic unchanged, since a file-backed topic is always read from the beginning."""
        return self

    def source(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the first message."""
        return create_file_stream_reader(
            spark, SENT_MESSAGE_SCHEMA, self.max_files, self.max_bytes
        ).parquet(self.path)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``messages`` to the topic."""
        return (
            messages.to(SENT_MESSAGE_SCHEMA)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def log(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return spark.read.schema(SENT_MESSAGE_SCHEMA).parquet(self.path)


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, including ``msg_id`` if the headers were read."""
    columns = {
        "msg_offset": col("offset"),
        "msg_partition": col("partition").cast("long"),
        "broker_ts": col("timestamp"),
        "msg_value": col("value"),
    }
    if "headers" in records.columns:
        id_headers = F.filter("headers", lambda header: header["key"] == ID_HEADER)
        columns["msg_id"] = nullif(
            decode_utf8(try_element_at(id_headers, lit(-1))["value"]), lit("")
        )
    return records.select(*columns.values()).toDF(*columns)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, omitting the key so a high-volume coin spreads over all partitions."""
    columns = {"value": col("msg_value")}
    if "msg_id" in messages.columns:
        header = struct(
            lit(ID_HEADER).alias("key"), col("msg_id").cast("binary").alias("value")
        )
        columns["headers"] = when(col("msg_id").isNotNull(), array(header))
    return messages.select(*columns.values()).toDF(*columns)
