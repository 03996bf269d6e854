"""Align the output of two tokenizers on the same text using pointer jumping.

Tokens from the two sides are connected if their byte ranges overlap. The connected components are the
smallest groups that cover the same bytes on both sides. Every token points to the rightmost overlapping
token on the other side. Two tokens that end at the same offset would point at each other, so the A token
becomes the group's root and points to itself. Replacing each pointer with its target's pointer doubles the
distance covered, so a group of ``n`` tokens is labelled after ``log n`` vectorized steps over the batch.

A link is the pair of tokens that ends a group. Link counts over a corpus show which ids of the two
vocabularies correspond, which is needed to transfer embeddings or logits between models.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.types import StructType

from ticklake.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    map_text_batches,
    lengths_to_offsets,
    sum_runs,
    select_texts,
    get_worker_resource,
)
from ticklake.llm.token_pairs import TokenizerFiles, TokenizerPair, TokenBatch

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, ends array<int>, links binary"
SCORE_SCHEMA = "n_links long, n_best long, count_sum long"
# Alignment needs about 50 bytes of array memory per byte of text.
BATCH_BYTES = 2 * 1024 * 1024
# Delimiters after an id in ``groups``: between ids, between sides, between groups, and at the end of the text.
SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class LinkCounts:
    """Sorted id pairs packed as ``a << 32 | b``, with each pair's count and whether it is the highest for its B id."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def collect(cls, link_counts: DataFrame) -> "LinkCounts":
        """Collect the output of ``count_links`` to the driver.

        When two tokens end at the same offset, one is a suffix of the other. A token can therefore be the longer
        one in at most one pair per suffix, so the vocabularies bound the table size regardless of corpus size.
        """
        table = link_counts.toArrow().sort_by(
            [("a_id", "ascending"), ("b_id", "ascending")]
        )
        a_ids, b_ids, counts = (
            table[name].to_numpy().astype(np.int64)
            for name in ("a_id", "b_id", "links")
        )
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, counts)
        return cls(a_ids << 32 | b_ids, counts, counts == max_counts[b_ids])


def align_documents(
    documents: DataFrame, byte_level_file: str, sentencepiece_file: str
) -> DataFrame:
    """Tokenize each row's full text with a byte-level BPE (A) and a SentencePiece model (B) and align the tokens.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, and three views of the groups:
    ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``, ``ends`` holds their UTF-8 end offsets in the text,
    and ``links`` packs the last id of each side for ``count_links`` and ``score_links``. A text that is null,
    empty, or not reproduced exactly by both tokenizers has no tokens and no groups. Rows are processed
    independently, so duplicate rows and null ids are preserved.
    """
    files_broadcast = documents.sparkSession.sparkContext.broadcast(
        TokenizerFiles.read(byte_level_file, sentencepiece_file)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = get_worker_resource(TokenizerPair, files_broadcast.value)
        vocab_size = max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
        labels = _build_id_labels(vocab_size)
        id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
        for batch in batches:
            a, b = tokenizers.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_build_aligned_columns(a, b, labels, id_dtype),
                }
            )

    return map_text_batches(
        select_texts(documents), align_batches, ALIGNED_SCHEMA, BATCH_BYTES
    )


def label_groups(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index of each A and B token. Sizes must be positive and both sides must cover the same bytes."""
    a_count = len(a_sizes)
    nodes = np.arange(len(a_sizes) + len(b_sizes), dtype=np.int32)
    a_last = np.cumsum(a_sizes) - 1
    b_last = np.cumsum(b_sizes) - 1
    # A token's rightmost overlapping token is the one that covers its last byte.
    a_targets = np.repeat(nodes[a_count:], b_sizes)[a_last]
    b_targets = np.repeat(nodes[:a_count], a_sizes)[b_last]
    is_root = b_targets[a_targets - a_count] == nodes[:a_count]
    successors = np.concatenate(
        [np.where(is_root, nodes[:a_count], a_targets), b_targets]
    )
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    groups = (np.cumsum(is_root) - 1).take(successors)
    return groups[:a_count], groups[a_count:]


def explode_groups(aligned: DataFrame) -> DataFrame:
    """Return one row per group: ``doc_id``, 0-based ``group``, ``start`` and ``end`` in bytes, ``a_ids`` and ``b_ids``.

    The first group includes the space prepended to the text, so it starts at -1.
    """

    def parse_ids(side: Column) -> Column:
        return split(side, ",").cast("array<int>")

    def parse_group(group: Column, index: Column) -> Column:
        return struct(
            index.alias("group"),
            coalesce(get("ends", index - 1), lit(-1)).alias("start"),
            get("ends", index).alias("end"),
            parse_ids(substring_index(group, "|", 1)).alias("a_ids"),
            parse_ids(substring_index(group, "|", -1)).alias("b_ids"),
        )

    groups = transform(split("groups", ";"), parse_group)
    return aligned.filter(col("n_groups") > 0).select("doc_id", inline(groups))


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``links`` per ``a_id`` and ``b_id``. Tasks pre-aggregate, so each emits a pair only once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            _, codes, batch_pairs = _index_link_pairs(batch)
            pairs, inverse = np.unique(
                np.append(pairs, batch_pairs), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, np.bincount(codes))).astype(
                np.int64
            )
        yield pa.record_batch(
            {
                "a_id": (pairs >> 32).astype(np.int32),
                "b_id": pairs.astype(np.int32),
                "links": counts,
            }
        )

    partial_counts = map_batches(
        aligned.select("n_groups", "links"),
        "links",
        count_partition,
        "a_id int, b_id int, links long",
    )
    return partial_counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def score_links(aligned: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Replace the ``links`` column of ``aligned`` with frequency scores based on the output of ``count_links``.

    ``n_links`` counts a row's links, ``n_best`` counts those with the highest count for their B id (including ties),
    and ``count_sum`` sums their counts. A pair missing from ``link_counts`` has count 0 and is never the best.
    """
    counts_broadcast = aligned.sparkSession.sparkContext.broadcast(
        LinkCounts.collect(link_counts)
    )
    score_schema = StructType.fromDDL(SCORE_SCHEMA)
    input_df = aligned.drop(*score_schema.names)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts_broadcast.value
        pairs = np.append(known.pairs, -1)
        counts = np.append(known.counts, 0)
        is_best = np.append(known.is_best, False)
        for batch in batches:
            offsets, codes, batch_pairs = _index_link_pairs(batch)
            indices = np.searchsorted(known.pairs, batch_pairs)
            indices[pairs[indices] != batch_pairs] = -1
            scores = [
                np.diff(offsets),
                *(
                    sum_runs(values[indices][codes], offsets)
                    for values in (is_best, counts)
                ),
            ]
            passthrough = batch.drop_columns("links")
            yield pa.record_batch(
                [*passthrough.columns, *scores],
                [*passthrough.column_names, *score_schema.names],
            )

    return map_batches(
        input_df,
        "links",
        score_batches,
        StructType([*input_df.drop("links").schema, *score_schema]),
    )


def _build_aligned_columns(
    a: TokenBatch, b: TokenBatch, labels: pa.Array, id_dtype: np.dtype
) -> dict[str, np.ndarray | pa.Array]:
    a_groups, b_groups = label_groups(a.sizes, b.sizes)
    a_starts = lengths_to_offsets(np.bincount(a_groups))
    b_starts = lengths_to_offsets(np.bincount(b_groups))
    a_lasts = a_starts[1:] - 1
    b_lasts = b_starts[1:] - 1
    group_offsets = np.searchsorted(a_starts, a.offsets)

    # In ``groups``, tokens are ordered by group, with each group's A tokens before its B tokens.
    a_positions = np.arange(len(a.ids)) + b_starts[a_groups]
    b_positions = np.arange(len(b.ids)) + a_starts[1:][b_groups]
    label_indices = np.zeros(len(a.ids) + len(b.ids), np.int32)
    text_starts = a.offsets + b.offsets
    label_indices[a_positions], label_indices[b_positions] = a.ids * len(
        SEPARATORS
    ), b.ids * len(SEPARATORS)
    label_indices[a_positions[a_lasts]] += SEPARATORS.index("|")
    label_indices[b_positions[b_lasts]] += SEPARATORS.index(";")
    label_indices[text_starts[1:][np.diff(text_starts) > 0] - 1] += SEPARATORS.index(
        ""
    ) - SEPARATORS.index(";")
    label_offsets, label_bytes = flatten_bytes(labels.take(label_indices))

    byte_offsets = lengths_to_offsets(a.sizes)
    ends = byte_offsets[a_lasts + 1] - np.repeat(
        byte_offsets[a.offsets[:-1]] + 1, np.diff(group_offsets)
    )
    links = np.column_stack([a.ids[a_lasts], b.ids[b_lasts]]).astype(id_dtype)
    return {
        "n_a": np.diff(a.offsets),
        "n_b": np.diff(b.offsets),
        "n_groups": np.diff(group_offsets),
        "groups": to_binary_array(label_offsets[text_starts], label_bytes).view(
            pa.string()
        ),
        "ends": pa.ListArray.from_arrays(
            group_offsets.astype(np.int32), ends.astype(np.int32)
        ),
        "links": to_binary_array(2 * group_offsets, links.ravel()),
    }


def _index_link_pairs(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode links, returning row offsets, each link's index, and the distinct pairs as ``a << 32 | b``."""
    offsets, (_, data) = lengths_to_offsets(
        batch["n_groups"].to_numpy()
    ), flatten_bytes(batch["links"])
    # Ids use the narrowest type that fits the vocabularies, so infer the width from the buffer size.
    ids = data.view(f"<u{len(data) // (2 * offsets[-1]) if len(data) else 1}")
    encoded = pc.dictionary_encode(ids[::2].astype(np.int64) << 32 | ids[1::2])
    return offsets, encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _build_id_labels(vocab_size: int) -> pa.Array:
    """Build a lookup table of every id as a decimal string, once per trailing separator."""
    digits = pa.array(np.repeat(np.arange(vocab_size), len(SEPARATORS))).cast(
        pa.string()
    )
    separators = pa.array(SEPARATORS).take(
        np.tile(np.arange(len(SEPARATORS)), vocab_size)
    )
    return pc.binary_join_element_wise(digits, separators, "").cast(pa.large_string())
