"""Word shingle sets, filtered to the shingles that also occur in another document.

Each block of documents sends its distinct shingles and their counts to hash buckets, and gets back each
shingle's corpus-wide document frequency. A shingle that occurs in a third of all documents therefore costs
one entry per block. Each (block, bucket) pair is shuffled as a single row of packed arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from ticklake.llm.tasks import (
    BATCH_BYTES,
    to_binary_array,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    offsets_to_run_indices,
    concat_ranges,
    releasing,
    sum_runs,
    ship_library,
    select_texts,
)
from ticklake.llm.words import WHITESPACE_LOWERCASE_TRANSLATION, split_words
from ticklake.session import get_parallelism

SHINGLE_SETS_SCHEMA = "doc_id long, size long, shared binary, rarest array<long>"
# Per-row overhead added to the text size, so that blocks of empty documents are also bounded.
ROW_BYTES = 64
BLOCKS_PER_BUCKET, BLOCKS_PER_TASK = 3, 16
HALF_HASH_BITS = np.uint64(32)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the 64-bit hashes of each text's distinct shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width`` words
    yields one shingle, and a text without words yields none.
    """
    words = split_words(texts, WHITESPACE_LOWERCASE_TRANSLATION)
    lengths = np.diff(words.offsets)
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.offsets[1:], width - 1), 0
    )
    windows = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for step in range(width):
        windows = (
            windows * np.uint64(0x9E3779B97F4A7C15) + padded[step : step + len(windows)]
        )
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    hashes = splitmix64(
        windows[
            concat_ranges(
                words.offsets[:-1] + (width - 1) * np.arange(len(lengths)), counts
            )
        ]
    )

    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    is_distinct = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    is_distinct[offsets[:-1][counts > 0]] = True
    return lengths_to_offsets(sum_runs(is_distinct, offsets)), hashes[is_distinct]


def find_shared_shingles(
    documents: DataFrame,
    width: int,
    threshold_percent: int,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's shingle set ``size``, plus two lists if it could be ``threshold_percent`` similar to another.

    ``shared`` packs the shingles that may occur in other rows; together with the size, it is enough to compute
    distances. ``rarest`` is the subset used for prefix filtering: similar rows must overlap in it. Both are
    null if the row has too many unique shingles, no shingles, or a null id.
    """
    if width < 1 or not 0 < threshold_percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    ship_library(documents.sparkSession)
    texts = select_texts(documents)
    num_blocks = (
        texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // block_bytes + 1
    num_buckets = num_blocks // BLOCKS_PER_BUCKET + 1

    def to_bucket_keys(hashes: np.ndarray) -> np.ndarray:
        """Pack the bucket id and the low 32 hash bits into a key. Collisions only overestimate frequencies."""
        return (
            (hashes >> HALF_HASH_BITS) * np.uint64(num_buckets)
            >> HALF_HASH_BITS
            << HALF_HASH_BITS
        ) | (hashes << HALF_HASH_BITS >> HALF_HASH_BITS)

    @releasing
    def count_block_shingles(rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_bucket_keys(build_shingle_sets(rows["text"], width)[1]),
            return_counts=True,
        )
        bucket_ids, starts = np.unique(keys >> HALF_HASH_BITS, return_index=True)
        bounds = np.append(starts, len(keys))
        columns = {
            "bucket": bucket_ids.astype(np.int64),
            "block": pa.repeat(rows["block"][0], len(bucket_ids)),
            "keys": to_binary_array(bounds, keys.astype(np.uint32)),
            "counts": to_binary_array(
                bounds, np.minimum(counts, 2**16 - 1).astype(np.uint16)
            ),
        }
        return pa.table(columns)

    @releasing
    def compute_frequency_levels(partial_counts: pa.Table) -> pa.Table:
        bounds, keys = flatten_bytes(partial_counts["keys"])
        _, codes = np.unique(keys.view(np.uint32), return_inverse=True)
        totals = np.bincount(
            codes, flatten_bytes(partial_counts["counts"])[1].view(np.uint16)
        )
        levels = np.ceil(4 * np.log2(totals)).astype(np.uint8)
        return partial_counts.select(["bucket", "block"]).append_column(
            "levels", to_binary_array(bounds // 4, levels[codes])
        )

    @releasing
    def prune_shingle_sets(rows: pa.Table, block_levels: pa.Table) -> pa.Table:
        offsets, hashes = build_shingle_sets(rows["text"], width)
        _, codes = np.unique(to_bucket_keys(hashes), return_inverse=True)
        levels = flatten_bytes(block_levels.sort_by("bucket")["levels"])[1][codes]
        sizes = np.diff(offsets)
        shared_counts = sum_runs(levels > 0, offsets)
        min_overlap = -(-threshold_percent * sizes // 100)
        is_pruned = (
            (shared_counts < min_overlap)
            | (sizes == 0)
            | rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
        )

        row_indices = offsets_to_run_indices(offsets)
        shared_indices = np.flatnonzero((levels > 0) & ~is_pruned[row_indices])
        # Each set's hashes are already sorted, so a stable sort orders them by frequency level and then by hash.
        hashes = hashes[
            shared_indices[
                np.argsort(
                    row_indices[shared_indices] * 256 + levels[shared_indices],
                    kind="stable",
                )
            ]
        ]
        bounds = lengths_to_offsets(np.where(is_pruned, 0, shared_counts))
        prefix_lengths = np.where(is_pruned, 0, shared_counts - min_overlap + 1)
        prefixes = pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths),
            hashes[concat_ranges(bounds[:-1], prefix_lengths)].view(np.int64),
        )
        masked_indices = pa.array(np.arange(len(sizes)), mask=is_pruned)
        columns = {
            "doc_id": rows["doc_id"],
            "size": sizes,
            "shared": to_binary_array(bounds, hashes).take(masked_indices),
            "rarest": prefixes.take(masked_indices),
        }
        return pa.table(columns)

    num_partitions = max(
        get_parallelism(documents.sparkSession), num_blocks // BLOCKS_PER_TASK
    )
    # Both the counting step and the final cogroup reuse this shuffle.
    texts_by_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    ).repartition(num_partitions, "block")
    block_counts = texts_by_block.groupBy("block").applyInArrow(
        count_block_shingles, "bucket long, block long, keys binary, counts binary"
    )
    counts_by_bucket = block_counts.repartition(num_partitions, "bucket")
    frequency_levels = counts_by_bucket.groupBy("bucket").applyInArrow(
        compute_frequency_levels, "bucket long, block long, levels binary"
    )
    return (
        texts_by_block.groupBy("block")
        .cogroup(frequency_levels.groupBy("block"))
        .applyInArrow(prune_shingle_sets, SHINGLE_SETS_SCHEMA)
    )
