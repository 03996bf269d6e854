"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, so duplicates and clusters are spread evenly and every shard
fits in a task. The index is a table with one row of flat arrays per shard, which can be persisted and reused.
Each search task loads one shard and streams its queries against it, and the per-shard top results are merged.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from ticklake.llm.small_world import NO_NODE, HnswGraph, build_graph
from ticklake.llm.tasks import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    ship_library,
)
from ticklake.session import get_parallelism
from ticklake.sources.scratch import materialize, temporary_folder

INDEX_SCHEMA = (
    "dimensions int, shard long, degree int, layer_sizes array<long>, neighbours binary, vectors binary,"
    " member_offsets binary, members binary"
)
RESULT_SCHEMA = "query_id long, vec_id long, score double"
# Replicating a shard for fewer queries than this is not worth the cost, even if cores are idle.
MIN_BLOCK_SIZE = 1024


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimensions`` for valid rows.

    A valid row has an id and a non-null, non-empty, non-zero vector with only finite components. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", size("embedding"))


def build_index(
    embeddings: DataFrame,
    shard_size: int = 16_384,
    degree: int = 24,
    candidates: int = 96,
) -> DataFrame:
    """Build an index of all valid vectors, in shards of about ``shard_size`` vectors.

    A node has ``degree`` edges on the upper layers and twice as many on the base layer, selected from the
    ``candidates`` nearest nodes found by searching the partially built graph. Identical vectors in a shard share
    a node. Vectors of different dimensions go to separate shards and are never compared. The index is empty if
    there are no valid vectors. It is a temporary table scoped to this application; write it as Parquet to
    search it later.
    """
    ship_library(embeddings.sparkSession)

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids, vectors = _to_numpy_arrays(rows.sort_by("vec_id"))
        _, first_indices, node_ids = np.unique(
            vectors + 0.0, axis=0, return_index=True, return_inverse=True
        )
        permutation = np.argsort(splitmix64(ids[first_indices].view(np.uint64)))
        vectors = vectors[first_indices[permutation]]
        node_ids = np.argsort(permutation)[node_ids.ravel()]
        graph = build_graph(_scale_to_float32(vectors), degree, candidates)
        row = {
            "dimensions": pa.array([key[0].as_py()], pa.int32()),
            "shard": [key[1].as_py()],
            "degree": pa.array([degree], pa.int32()),
            "layer_sizes": [graph.layer_sizes],
            "neighbours": [graph.neighbours.tobytes()],
            "vectors": [vectors.tobytes()],
            "member_offsets": [lengths_to_offsets(np.bincount(node_ids)).tobytes()],
            "members": [ids[np.argsort(node_ids, kind="stable")].tobytes()],
        }
        return pa.table(row)

    with temporary_folder(embeddings.sparkSession, "vectors") as temp_dir:
        vectors = materialize(filter_valid_vectors(embeddings), f"{temp_dir}/usable")
        num_shards = _count_partitions(vectors.count(), shard_size)
        partitioned = vectors.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).repartitionById(num_shards, "shard")
        return materialize(
            partitioned.groupBy("dimensions", "shard").applyInArrow(
                build_shard, INDEX_SCHEMA
            )
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    block_size: int = 262_144,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each valid query.

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A query's own id is excluded.
    The score is the double-precision inner product of the original vectors, and ties are broken by the smaller
    id. A wider ``beam`` improves recall at a higher cost, and a query with fewer than ``k`` candidates returns
    all of them. A shard is replicated across tasks only if there are more than ``block_size`` queries, or fewer
    shards than cores.
    """
    spark = index.sparkSession
    ship_library(spark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for rows in _split_by_dimensions(batches):
            if rows["graph"][0].is_valid:
                shard = _Shard(rows["graph"][0].as_py())
                rows = rows.slice(1)
            if (
                shard
                and rows.num_rows
                and rows["dimensions"][0].as_py() == shard.dimensions
            ):
                yield shard.search(
                    *_to_numpy_arrays(pa.table(rows)), k, max(beam, k + 1)
                )

    queries = materialize(filter_valid_vectors(queries))
    num_queries = queries.count()
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(
        _count_partitions(num_queries, block_size),
        min(get_parallelism(spark) // num_shards, num_queries // MIN_BLOCK_SIZE),
    )
    graphs = index.select(
        "dimensions",
        "shard",
        struct(*index.columns).alias("graph"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    shard_queries = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))
    partition_id = (col("shard") * num_blocks + col("block")).cast("int")
    partitioned = graphs.unionByName(
        shard_queries, allowMissingColumns=True
    ).repartitionById(num_shards * num_blocks, partition_id)
    # Graph rows have a null ``vec_id``, so each sorts before the queries with the same dimensions.
    hits = partitioned.sortWithinPartitions("dimensions", "vec_id").mapInArrow(
        search_partition, RESULT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _Shard:
    """An index row, deserialized once and reused for all queries in a task."""

    def __init__(self, row: dict):
        self.offsets = np.frombuffer(row["member_offsets"], np.int64)
        self.members = np.frombuffer(row["members"], np.int64)
        num_nodes = len(self.offsets) - 1
        self.dimensions = row["dimensions"]
        dtype = f"f{len(row['vectors']) // (num_nodes * self.dimensions)}"
        self.vectors = np.frombuffer(row["vectors"], dtype).reshape(
            num_nodes, self.dimensions
        )
        self.scaled = _scale_to_float32(self.vectors)
        self.graph = HnswGraph(
            row["layer_sizes"],
            row["degree"],
            np.frombuffer(row["neighbours"], np.int32),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
    ) -> pa.RecordBatch:
        """Search the graph in single precision, then rescore the top nodes exactly and expand them to vector ids."""
        candidate_nodes = self.graph.search(
            self.scaled, _scale_to_float32(queries, axis=1), beam
        )
        results = []
        for query_id, query, nodes in zip(
            query_ids, queries.astype(np.float64), candidate_nodes
        ):
            nodes = nodes[nodes != NO_NODE]
            member_counts = np.minimum(
                self.offsets[nodes + 1] - self.offsets[nodes], k + 1
            )
            ids = self.members[concat_ranges(self.offsets[nodes], member_counts)]
            scores = np.repeat((self.vectors[nodes] * query).sum(axis=1), member_counts)
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_id][:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        return pa.record_batch(
            dict(
                zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*results)))
            )
        )


def _split_by_dimensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever ``dimensions`` changes, preserving row order."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["dimensions"].to_numpy(), prepend=0))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the embedding matrix, preserving float32 and casting other types to float64."""
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    values = values if values.dtype == np.float32 else values.astype(np.float64)
    return rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, -1)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Apply max-abs scaling so that float32 products cannot overflow. Scaling preserves the similarity ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _count_partitions(num_rows: int, partition_size: int) -> int:
    return max(-(-num_rows // partition_size), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
