"""Exact BM25 top-k search over an inverted index, using MaxScore pruning with term-pair upper bounds.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes of text
(see ``segments``). Frequent terms therefore cause no task skew, and postings are never shuffled. Only term
statistics are global.

Segments are randomly assigned to waves of geometrically increasing size, and each query block searches the
waves from smallest to largest. A query's hits so far set its score threshold for the next wave. Most of a large
index is thus searched with a near-final threshold, and few hits are emitted regardless of the number of tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    log,
    pmod,
    row_number,
    xxhash64,
)

from ticklake.llm.segments import (
    NO_HITS,
    SEGMENT_SCHEMA,
    Hits,
    BM25Scorer,
    SegmentSearcher,
    Segment,
    build_postings,
)
from ticklake.llm.tasks import (
    map_text_batches,
    release_memory,
    ship_library,
    limit_arrow_batch_bytes,
    select_texts,
    sanitize_text,
)
from ticklake.llm.words import split_words
from ticklake.operators.balancing import lookup
from ticklake.session import settings
from ticklake.sources.scratch import materialize, create_temp_dir

# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to a space, the term delimiter.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
SEGMENT_BYTES = 8 * 1024 * 1024
# Each wave has about 2**WAVE_BITS times as many segments as the wave searched before it.
WAVE_BITS = 3
HIT_SCHEMA = "query long, doc_id long, score long"
RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"
# Multi-megabyte rows need row groups split by size alone, and do not benefit from dictionary encoding.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
SINGLE_ROW_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
}


@dataclass(frozen=True)
class SearchIndex:
    """The term and segment tables stored under ``path``. Both are query-independent and reusable across searches."""

    spark: SparkSession
    path: str

    def terms(self) -> DataFrame:
        """Read each ``term`` with its document frequency (``documents``) and IDF ``weight``."""
        return self.spark.read.schema(
            "term string, documents long, weight long"
        ).parquet(f"{self.path}/terms")

    def segments(self) -> DataFrame:
        """Read one row per segment, with its ``wave``. The highest-numbered wave is the smallest."""
        return self.spark.read.schema(f"{SEGMENT_SCHEMA}, wave long").parquet(
            f"{self.path}/segments"
        )


@dataclass(frozen=True)
class _QueryBlock:
    """Queries encoded as arrays of indices into a shared ``vocabulary``, with per-term ``weights``."""

    vocabulary: pa.Array
    weights: np.ndarray
    queries: list[np.ndarray]


def build_index(
    documents: DataFrame,
    path: str | None = None,
    saturation: int = 20,
    length_percent: int = 50,
    paired_terms: int = 1024,
    segment_bytes: int = SEGMENT_BYTES,
) -> SearchIndex:
    """Build a full-text index under ``path``, which must be a new location and defaults to a temporary directory.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A term found in ``df``
    of ``N`` documents has weight ``floor(1000 * ln((2N + 2) / (2 df + 1)))``. See ``BM25Scorer`` for
    ``saturation`` and ``length_percent``. The ``paired_terms`` most frequent terms get pairwise upper bounds,
    which speeds up searches without changing results. Rows with a null id, null text or no terms are skipped.
    Duplicate rows are indexed as separate documents.
    """
    if saturation < 0 or not 0 <= length_percent <= 100:
        raise ValueError(
            "saturation must not be negative, and length_percent must be from 0 to 100"
        )
    spark = documents.sparkSession
    index = SearchIndex(spark, path or create_temp_dir(spark, "index"))
    texts = select_texts(documents).filter(col("doc_id").isNotNull())

    with limit_arrow_batch_bytes(spark, segment_bytes):
        batch_stats = map_text_batches(
            texts,
            _count_document_frequencies,
            "term string, documents long, length long",
            segment_bytes,
        )
        term_stats = materialize(
            batch_stats.groupBy("term").sum().toDF(*batch_stats.columns)
        )
        num_docs, total_length = term_stats.filter(col("term").isNull()).select(
            "documents", "length"
        ).first() or (0, 0)
        idf = floor(1000 * log((2.0 * num_docs + 2) / (2.0 * col("documents") + 1)))
        terms = term_stats.filter(col("term").isNotNull()).select(
            "term", "documents", idf.alias("weight")
        )
        terms.write.parquet(f"{index.path}/terms")

        scorer = BM25Scorer(num_docs, total_length, saturation, length_percent)
        frequent_terms = (
            index.terms()
            .orderBy(desc("documents"), "term")
            .limit(paired_terms)
            .toArrow()
        )

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                words = split_words(batch["text"], TERM_TRANSLATION_TABLE)
                if len(words.codes):
                    wave = (
                        64 - xxhash.xxh3_64_intdigest(doc_ids.tobytes()).bit_length()
                    ) // WAVE_BITS
                    yield Segment.build(
                        doc_ids, words, scorer, frequent_terms
                    ).to_row().append_column("wave", pa.array([wave]))

        segments = map_text_batches(
            texts, build_segments, f"{SEGMENT_SCHEMA}, wave long", segment_bytes
        )
        segments.write.options(**LARGE_ROW_WRITE_OPTIONS).partitionBy("wave").parquet(
            f"{index.path}/segments"
        )
    return index


def search(
    index: SearchIndex, items: DataFrame, k: int = 50, block_size: int = 500_000
) -> DataFrame:
    """Return ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score`` for the top ``k`` documents per item.

    ``items`` has an integer ``item_id`` and a ``text``, whose terms are deduplicated. Only documents with a
    positive score are returned, and ties are broken by the smaller id. Rows sharing an id are merged into one
    item with the union of their terms. Rows with a null id are skipped, and items with no indexed terms return
    no results. Items are broadcast in blocks of about ``block_size`` terms and results, so there is no limit on
    the number of items.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = index.spark
    texts = items.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text().alias("text")
    ).dropna()
    item_terms = materialize(
        map_text_batches(
            texts, _extract_item_terms, "item_id long, term string"
        ).distinct()
    )
    matched_terms = lookup(
        index.terms().filter(col("weight") > 0),
        item_terms.select("term").distinct(),
        "term",
        "semi",
        ["term"],
    )
    weighted_terms = materialize(
        lookup(
            item_terms,
            materialize(matched_terms.drop("documents")),
            "term",
            "inner",
            ["item_id"],
        )
    )

    num_blocks = (
        weighted_terms.agg(count("term") + k * count_distinct("item_id")).first()[0]
        // block_size
        + 1
    )
    waves = sorted(
        (wave for wave, in index.segments().select("wave").distinct().collect()),
        reverse=True,
    )
    results_dir = create_temp_dir(spark, "hits")
    for block_id in range(num_blocks):
        block_terms = weighted_terms.filter(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block_id
        ).toArrow()
        if block_terms.num_rows:
            ranked_hits = _search_block(
                index, waves, block_terms.sort_by("item_id").combine_chunks(), k
            )
            spark.createDataFrame(ranked_hits, RESULT_SCHEMA).write.parquet(
                f"{results_dir}/{block_id}"
            )
    return (
        spark.read.schema(RESULT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(results_dir)
    )


def _search_block(
    index: SearchIndex, waves: list[int], terms: pa.Table, k: int
) -> pa.Table:
    """Return the ranked results for one block of items. ``terms`` must be sorted by ``item_id``."""
    sc = index.spark.sparkContext
    item_ids, item_starts = np.unique(terms["item_id"].to_numpy(), return_index=True)
    encoded_terms = pc.dictionary_encode(terms["term"].chunk(0))
    codes = encoded_terms.indices.to_numpy()
    weights = np.zeros(len(encoded_terms.dictionary), np.int64)
    weights[codes] = terms["weight"].to_numpy()
    block = _QueryBlock(
        encoded_terms.dictionary, weights, np.split(codes, item_starts[1:])
    )

    top_hits = [NO_HITS] * len(item_ids)
    for wave in waves:
        query_broadcast = sc.broadcast(
            (block, [_get_kth_hit(hits, k) for hits in top_hits])
        )
        wave_hits = _search_wave(
            index.segments().filter(col("wave") == wave), query_broadcast, k
        )
        query_broadcast.destroy()
        query_indices, scores, doc_ids = (
            wave_hits[name].to_numpy() for name in ("query", "score", "doc_id")
        )
        offsets = np.searchsorted(query_indices, np.arange(len(top_hits) + 1))
        top_hits = [
            hits.merged(Hits(scores[start:end], doc_ids[start:end]), k)
            for hits, start, end in zip(top_hits, offsets, offsets[1:])
        ]

    hit_table = pa.Table.from_batches([_build_hit_batch(top_hits)])
    ranks = np.concatenate(
        [np.arange(1, len(hits.ids) + 1, dtype=np.int32) for hits in top_hits]
    )
    key_columns = {"item_id": item_ids[hit_table["query"].to_numpy()], "rank": ranks}
    return pa.table(
        key_columns | {"doc_id": hit_table["doc_id"], "score": hit_table["score"]}
    )


def _search_wave(segments: DataFrame, query_broadcast: Broadcast, k: int) -> pa.Table:
    """Search one wave of segments and return at most ``k`` hits per query, sorted by query."""
    ship_library(segments.sparkSession)
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    with settings(segments.sparkSession, SINGLE_ROW_BATCH_CONF):
        hits = materialize(
            segments.mapInArrow(
                lambda batches: _search_segments(batches, *query_broadcast.value, k),
                HIT_SCHEMA,
            )
        )
    return (
        hits.withColumn("place", rank)
        .filter(col("place") <= k)
        .toArrow()
        .sort_by("query")
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch],
    block: _QueryBlock,
    thresholds: list[tuple[int, int]],
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits in a task's segments, keeping only those that outrank its current k-th hit."""
    top_hits = [NO_HITS] * len(block.queries)
    for row in (row for batch in batches for row in batch.to_pylist()):
        searcher = SegmentSearcher(
            Segment.from_row(row), block.vocabulary, block.weights
        )
        for query_idx, (terms, (kth_score, kth_id)) in enumerate(
            zip(block.queries, thresholds)
        ):
            hits = searcher.search(
                terms, k, max(kth_score, _get_kth_hit(top_hits[query_idx], k)[0])
            )
            if (is_better := (hits.scores > kth_score) | (hits.ids < kth_id)).any():
                top_hits[query_idx] = top_hits[query_idx].merged(
                    Hits(hits.scores[is_better], hits.ids[is_better]), k
                )
    yield _build_hit_batch(top_hits)
    release_memory()


def _get_kth_hit(hits: Hits, k: int) -> tuple[int, int]:
    """Return the score and id of the k-th hit, or ``(0, 0)`` if there are fewer than ``k`` hits."""
    return (int(hits.scores[-1]), int(hits.ids[-1])) if len(hits.ids) == k else (0, 0)


def _build_hit_batch(top_hits: list[Hits]) -> pa.RecordBatch:
    columns = {
        "query": np.repeat(
            np.arange(len(top_hits)), [len(hits.ids) for hits in top_hits]
        ),
        "doc_id": np.concatenate([hits.ids for hits in top_hits]),
        "score": np.concatenate([hits.scores for hits in top_hits]),
    }
    return pa.record_batch(columns)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies per batch, plus a null-term row with the document count and total length."""
    for batch in batches:
        words = split_words(batch["text"], TERM_TRANSLATION_TABLE)
        terms, doc_freqs, _, _ = build_postings(words)
        columns = {
            "term": pa.concat_arrays([terms, pa.nulls(1, pa.string())]),
            "documents": np.append(doc_freqs, np.count_nonzero(np.diff(words.offsets))),
            "length": np.append(np.zeros_like(doc_freqs), len(words.codes)),
        }
        yield pa.record_batch(columns)


def _extract_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, doc_freqs, row_indices, _ = build_postings(
            split_words(batch["text"], TERM_TRANSLATION_TABLE)
        )
        posting_terms = terms.take(np.repeat(np.arange(len(terms)), doc_freqs))
        yield pa.record_batch(
            {"item_id": batch["item_id"].take(row_indices), "term": posting_terms}
        )
