"""Best-fit packing of documents into training sequences, planned from a histogram of chunk lengths.

The planner never reads documents. It runs best-fit decreasing on the chunk count per length, updating groups
of sequences with identical layouts at once, so its cost depends only on the sequence length. Each chunk is
then assigned to a slot by its length and its rank among the chunks of that length.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ticklake.llm.tasks import (
    to_binary_array,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_run_indices,
    select_texts,
)
from ticklake.llm.token_ids import get_encoder, broadcast_tokenizer
from ticklake.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
# Chunks of each length are ranked in this many independent partitions to avoid skew, as most may be full length.
RANK_PARTITIONS = 4096
SLOT_COLUMNS = [
    "length",
    "first_rank",
    "stop_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


@dataclass(frozen=True)
class SequenceLayout:
    """A layout shared by ``count`` sequences. ``contents`` lists their chunks in order as ``(length, copies)``."""

    count: int
    contents: tuple[tuple[int, int], ...] = ()


def chunk_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). An empty or null text yields one chunk containing only
    ``end_id``. Duplicate rows yield duplicate chunks, and a null ``doc_id`` is passed through.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer_broadcast.value)
        for batch in batches:
            offsets, token_ids = encoder.encode(batch["text"], end_id)
            chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_run_indices(chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            token_bounds = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(token_bounds),
                "ids": to_binary_array(token_bounds, token_ids),
            }
            yield pa.record_batch(columns)

    return map_text_batches(
        select_texts(documents),
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Run best-fit decreasing on a length histogram, using as many sequences as packing chunk by chunk would.

    Each length splits at most two new layouts from the existing ones, so there are at most ``3 * capacity``.
    """
    layouts_by_free_space: dict[int, list[SequenceLayout]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_layout(layout: SequenceLayout, free_space: int) -> None:
        if layout.count:
            if not layouts_by_free_space[free_space]:
                insort(free_spaces, free_space)
            layouts_by_free_space[free_space].append(layout)

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect_left(free_spaces, length)
            if best_fit_idx == len(free_spaces):
                free_space, layout = capacity, SequenceLayout(
                    -(-remaining // (capacity // length))
                )
            else:
                free_space = free_spaces[best_fit_idx]
                layout = layouts_by_free_space[free_space].pop()
                if not layouts_by_free_space[free_space]:
                    del free_spaces[best_fit_idx]
            # A sequence that receives a chunk remains the best fit for that length until it runs out of space.
            copies = min(free_space // length, remaining)
            num_filled = min(layout.count, remaining // copies)
            add_layout(
                SequenceLayout(num_filled, (*layout.contents, (length, copies))),
                free_space - copies * length,
            )
            remaining -= num_filled * copies
            if layout.contents:
                add_layout(
                    SequenceLayout(layout.count - num_filled, layout.contents),
                    free_space,
                )
    return [
        layout
        for free_space in free_spaces
        for layout in layouts_by_free_space[free_space]
    ]


def pack_best_fit(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (0-based) and an ``offset``, with no gaps within a sequence.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed
    through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each get
    their own slot, and empty input returns an empty result.
    """
    spark = chunks.sparkSession
    passthrough_columns = [
        name for name in chunks.columns if name not in ("sequence_id", "offset")
    ]
    salt = pmod(xxhash64("doc_id", "piece"), lit(RANK_PARTITIONS))
    salted_chunks = materialize(
        chunks.select(
            "length", salt.alias("part"), struct(*passthrough_columns).alias("row")
        )
    )

    histogram = dict(
        salted_chunks.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    # The table size is bounded by capacity alone: each layout has fewer than sqrt(2 * capacity) distinct lengths.
    slots = spark.createDataFrame(
        _build_slot_ranges(plan_layouts(histogram, capacity)),
        ", ".join(f"{name} long" for name in SLOT_COLUMNS),
    )

    preceding_window = (
        Window.partitionBy("length")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base_ranks = salted_chunks.groupBy("length", "part").count()
    base_ranks = base_ranks.select(
        "length",
        "part",
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias("base"),
    )
    rank_window = Window.partitionBy("length", "part").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked_chunks = salted_chunks.join(
        base_ranks.hint("merge"), ["length", "part"]
    ).select(
        "length",
        "row",
        (col("base") + row_number().over(rank_window) - 1).alias("rank"),
    )
    in_slot_range = (col("rank") >= col("first_rank")) & (
        col("rank") < col("stop_rank")
    )
    slot_index = col("rank") - col("first_rank")
    return (
        ranked_chunks.join(broadcast(slots), "length")
        .where(in_slot_range)
        .select(
            "row.*",
            (
                col("first_sequence") + call_function("div", slot_index, col("copies"))
            ).alias("sequence_id"),
            (col("first_offset") + slot_index % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its chunks' ordered ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_ranges(layouts: list[SequenceLayout]) -> pd.DataFrame:
    """Return the rank range and the first slot's sequence id and offset for each length in each layout."""
    slot_ranges = []
    next_rank = defaultdict(int)
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * layout.count
            slot_ranges.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += layout.count
    return pd.DataFrame(slot_ranges, columns=SLOT_COLUMNS, dtype=np.int64)
