"""Test the file layout that ingestion writes to bronze. All messages are synthetic."""

from tests.rows import make_df, make_message, make_payload
from ticklake.schemas import MESSAGE_SCHEMA
from ticklake.sources.bronze import read_bronze
from ticklake.sources.topic import FolderTopic
from ticklake.streaming.ingest import bronze_stream


def test_batch_writes_exactly_one_file_per_symbol_partition(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    bronze_path = tmp_path / "bronze"
    make_df(
        spark,
        [make_message(n, make_payload(f"S{n % 20}")) for n in range(60)],
        MESSAGE_SCHEMA,
    ).write.parquet(topic_path)
    bronze_stream(
        spark,
        FolderTopic(topic_path),
        str(bronze_path),
        str(tmp_path / "checkpoint"),
        None,
    ).awaitTermination()
    assert [
        len(list(partition_dir.iterdir()))
        for partition_dir in bronze_path.glob("symbol_key=*")
    ] == [1] * 20
    assert read_bronze(spark, str(bronze_path)).count() == 60
