"""Read and write a tokenized corpus as ORC files sorted by ascending ``doc_id``.

``<path>/shards`` has one row per document. ORC stores the token ids as run-length encoded integers, in stripes
that Spark reads in parallel. Row indexes and Bloom filters on ``doc_id`` let lookups skip files, stripes
and row groups. ``<path>/manifest`` has one row per shard with its global token offset. It is written
last, so a missing manifest means the corpus is incomplete.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
)

from ticklake.llm.tasks import map_text_batches, select_texts
from ticklake.llm.token_ids import get_encoder, broadcast_tokenizer
from ticklake.session import get_parallelism

SHARD_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"
# Target and minimum text size per shard. Small corpora get smaller shards, down to the minimum, to use all cores.
SHARD_TEXT_BYTES = 128 * 1024 * 1024
LEAST_SHARD_TEXT_BYTES = 1024 * 1024


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = 16 * 1024 * 1024,
    row_index_stride: int = 1000,
) -> None:
    """Write each document's token ids, followed by ``end_id``, under ``path``, which must be a new location.

    ``shards`` sets the number of files and defaults to ``compute_shard_count`` for the total text size. Empty or
    null text is stored as just ``end_id``. Null ``doc_id`` values sort first, rows with a duplicate ``doc_id``
    are all kept and ordered by text, and empty input produces an empty corpus.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer_broadcast.value)
        tokens_written = 0
        for batch in batches:
            offsets, ids = encoder.encode(batch["text"], end_id)
            columns = {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                ),
            }
            yield pa.record_batch(columns)
            tokens_written += len(ids)

    if shards is None:
        text_bytes = documents.agg(
            F.sum(octet_length(col("text").cast("string")))
        ).first()[0]
        shards = compute_shard_count(text_bytes or 0, get_parallelism(spark))
    sorted_df = select_texts(documents).repartitionByRange(shards, "doc_id")
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", spark_partition_id()
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": "true",
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_text_batches(sorted_df, encode_batches, SHARD_SCHEMA).write.options(
        **options
    ).orc(f"{path}/shards")

    shard_stats = (
        _read_shards(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count(lit(1)).alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    shard_stats.withColumn("start", cumulative_tokens - col("n_tokens")).write.orc(
        f"{path}/manifest"
    )


def compute_shard_count(text_bytes: int, cores: int) -> int:
    """Return a shard count that keeps shard size, and therefore task size, bounded as the corpus grows."""
    return max(
        -(-text_bytes // SHARD_TEXT_BYTES),
        min(cores, text_bytes // LEAST_SHARD_TEXT_BYTES),
        1,
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per shard with its ``doc_id`` range, size and global token offset (``start``)."""
    return spark.read.schema(MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ``doc_ids`` filter, like any ``doc_id`` filter on the result, is pushed down to the ORC indexes.
    """
    shards_df = _read_shards(spark, path)
    if doc_ids is not None:
        shards_df = shards_df.filter(col("doc_id").isin(list(doc_ids)))
    shard_starts = read_manifest(spark, path).select(
        "shard", col("start").alias("shard_start")
    )
    return shards_df.join(broadcast(shard_starts), "shard").select(
        "doc_id",
        (col("shard_start") + col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards")
