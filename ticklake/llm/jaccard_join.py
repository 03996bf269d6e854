"""Group near-duplicate documents with an exact similarity join in the metric space of shingle sets.

Unrelated documents are all at Jaccard distance 1 from each other, so pivots cannot separate them. The join
therefore first partitions documents into regions that no link (similar pair) can cross: the connected components
of documents that share one of their rarest shingles. Within a region, all links are found using pivots,
Voronoi cells and windows (see ``voronoi``).

A region that fits in one task is split recursively within that task. A larger one is split across the cluster:
its blocks are compared with the same pivots, each cell is joined with its window in tiles (pairs of blocks),
and the unassigned sets are split again.

Shared passages can chain unrelated documents into a region that pivots barely shrink. Such a stalled region is
replaced by small overlapping ones: each rare shingle has a leader, and a document is replicated to the region of
each of its leaders. Only if one of those also stalls does the join fall back to comparing all pairs of its blocks.

Grouping only emits the document pairs needed for connectivity. Listing all links is a separate call, since
near duplicates produce a very large number of them.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    row_number,
    sequence,
    stack,
    when,
    xxhash64,
)

from ticklake.llm import voronoi
from ticklake.llm.shingles import find_shared_shingles
from ticklake.llm.tasks import releasing
from ticklake.llm.voronoi import UNASSIGNED_CELL, Sets
from ticklake.operators.balancing import lookup
from ticklake.operators.components import connected_components
from ticklake.session import settings
from ticklake.sources.scratch import materialize, temporary_folder

# Target bytes of shingle sets per task. The fixed overhead per set also caps the number of sets in a task.
TASK_BYTES = 8 * 1024 * 1024
SET_OVERHEAD = 8 * 1024
EDGES_PER_TASK = 500_000
# Stop splitting a region if more than this fraction of its weight remains unassigned after a pass.
STALL_RATIO = 0.8
SET_COLUMNS = ["doc_id", "size", "shared"]
EDGE_SCHEMA = "one long, other long"
SPLIT_SCHEMA = (
    "role string, region long, before long, cell long, origin long, distance double, doc_id long, size long,"
    " shared binary"
)
# Every step materializes a table, so its shuffle files can be deleted as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JoinResult:
    """The output of ``similarity_join``.

    ``members``: each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with an identical set.
    ``pairs``: ``class_id``, a greater ``other_class_id`` and the ``similarity`` of each link between classes.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows each links to, including exact duplicates."""
        class_sizes = self.members.groupBy("class_id").agg(
            F.count("doc_id").alias("rows")
        )
        both_directions = stack(
            lit(2), "class_id", "other_class_id", "other_class_id", "class_id"
        ).alias("own", "class_id")
        neighbors = lookup(
            self.pairs.select(both_directions),
            class_sizes,
            "class_id",
            "inner",
            spread_by=["own"],
        )
        counts = neighbors.select("own", "rows").union(
            class_sizes.withColumn("rows", col("rows") - 1)
        )
        totals = counts.groupBy(col("own").alias("class_id")).agg(
            F.sum("rows").alias("n_links")
        )
        return lookup(
            self.members, totals, "class_id", "left", spread_by=["doc_id"]
        ).fillna(0, ["n_links"])


@dataclass(frozen=True)
class _RegionStats:
    """Region sizes. ``table`` has each region's ``weight``, number of ``blocks`` and ``wide`` flag (split by pivots).

    Other regions are small (one block) or stalled. ``pairwise_bytes`` is the total tile size of the stalled ones.
    """

    table: DataFrame
    wide: int
    stalled: int
    small_bytes: int
    pairwise_bytes: int


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at least
    ``threshold_pct`` / 100. Shingles are compared by 64-bit hash. A text that is null or has no words has no
    links. Rows with the same id are treated as one document with the union of their links. A row with a null id
    is excluded from matching and has no component.
    """
    with _temp_tables(documents.sparkSession) as write_temp:
        sets = write_temp(find_shared_shingles(documents, shingle_size, threshold_pct))
        members, leaders = _assign_initial_regions(sets, write_temp)
        links = _join_regions(members, threshold_pct, task_bytes, write_temp, leaders)
        shingle_counts = sets.select("doc_id", col("size").alias("n_shingles"))
        return connected_components(
            shingle_counts, _contract_edges(links)
        ).withColumnRenamed("group_id", "component_id")


def similarity_join(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    task_bytes: int = TASK_BYTES,
) -> JoinResult:
    """Return every link, as defined by ``find_near_duplicate_groups``, with its similarity.

    Documents with identical shingle sets form one equivalence class and produce no pairs with each other.
    A text with no words forms its own class, and a row with a null id has no class.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        indexed_sets = replace(Sets.of(tile), ids=np.arange(tile.num_rows))
        left, right, similarity = voronoi.find_all_links(indexed_sets, threshold_pct)
        ids, blocks, partners = (
            tile[name].to_numpy() for name in ("doc_id", "block", "partner")
        )
        is_valid = (blocks[left] == partners[right]) & (ids[left] != ids[right])
        endpoints = np.sort([ids[left][is_valid], ids[right][is_valid]], axis=0)
        return pa.table(
            {
                "class_id": endpoints[0],
                "other_class_id": endpoints[1],
                "similarity": similarity[is_valid],
            }
        )

    with _temp_tables(documents.sparkSession) as write_temp:
        sets = write_temp(find_shared_shingles(documents, shingle_size, threshold_pct))
        # If a set has an exact duplicate, all its shingles are shared, so a hash of ``shared`` identifies it.
        with_digest = sets.withColumn(
            "digest", when(octet_length("shared") == 8 * col("size"), md5("shared"))
        )
        classes = write_temp(
            with_digest.groupBy("digest")
            .agg(F.min("doc_id").alias("class_id"))
            .dropna()
        )
        with_class = lookup(
            with_digest, classes, "digest", "left", spread_by=["doc_id"]
        )
        with_class = with_class.withColumn("class_id", coalesce("class_id", "doc_id"))
        members = materialize(
            with_class.select("doc_id", col("size").alias("n_shingles"), "class_id")
        )

        distinct_sets, leaders = _assign_initial_regions(
            write_temp(with_class.filter(col("doc_id") == col("class_id"))), write_temp
        )
        region_stats = _compute_region_stats(
            distinct_sets, task_bytes, lit(False), write_temp
        )
        if region_stats.stalled:
            with_blocks = _assign_blocks(distinct_sets, region_stats.table)
            replicated = _replicate_by_leader(
                with_blocks.filter(col("blocks") > 1), leaders, write_temp
            )
            distinct_sets = replicated.unionByName(
                _to_region_members(with_blocks.filter(col("blocks") == 1))
            )
            region_stats = _compute_region_stats(
                distinct_sets, task_bytes, lit(False), write_temp
            )
        pair_schema = "class_id long, other_class_id long, similarity double"
        tile_bytes = region_stats.small_bytes + region_stats.pairwise_bytes
        tile_pairs = _map_tiles(
            _assign_blocks(distinct_sets, region_stats.table),
            tile_bytes // task_bytes + 1,
            find_tile_pairs,
            pair_schema,
        )
        pairs = tile_pairs.groupBy("class_id", "other_class_id").agg(
            F.max("similarity").alias("similarity")
        )
        return JoinResult(members, materialize(pairs))


@contextmanager
def _temp_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, which are deleted on exit."""
    with temporary_folder(spark, "jaccard") as temp_dir, settings(
        spark, SHUFFLE_CLEANUP_CONF
    ):
        table_ids = count()
        yield lambda rows: materialize(rows, f"{temp_dir}/{next(table_ids)}")


def _assign_initial_regions(
    sets: DataFrame, write_temp: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate sets with their ``region``, and the leaders of each set's rarest shingles.

    A shingle's leader (``first``) is the smallest id that has it among its rarest, so linked sets share a leader.
    """
    candidates = sets.filter(col("shared").isNotNull())
    rare_shingles = candidates.select("doc_id", explode("rarest").alias("shingle"))
    shingle_leaders = rare_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shingle_leaders = write_temp(
        shingle_leaders.filter(col("first") != col("last")).drop("last")
    )
    leader_edges = lookup(
        rare_shingles, shingle_leaders, "shingle", "inner", spread_by=["doc_id"]
    ).select("doc_id", "first")
    leaders = write_temp(leader_edges.distinct())
    regions = connected_components(
        candidates.select("doc_id").distinct(), _contract_edges(leaders)
    ).toDF("doc_id", "region")
    return (
        _to_region_members(
            lookup(
                candidates.select(*SET_COLUMNS),
                regions,
                "doc_id",
                "inner",
                spread_by=["size"],
            )
        ),
        leaders,
    )


def _replicate_by_leader(
    members: DataFrame, leaders: DataFrame, write_temp: Materializer
) -> DataFrame:
    """Replicate each set once per leader it shares with another member, using the leader as its ``region``."""
    sets = write_temp(members.select(*SET_COLUMNS))
    assignments = write_temp(
        leaders.join(sets.select("doc_id"), "doc_id", "left_semi").withColumnRenamed(
            "first", "region"
        )
    )
    shared_regions = write_temp(
        assignments.groupBy("region").count().filter(col("count") > 1).select("region")
    )
    shared_assignments = lookup(
        assignments, shared_regions, "region", "semi", spread_by=["doc_id"]
    )
    return _to_region_members(sets.join(shared_assignments, "doc_id"))


def _to_region_members(sets: DataFrame) -> DataFrame:
    return sets.select("region", lit(None).cast("long").alias("before"), *SET_COLUMNS)


def _join_regions(
    members: DataFrame,
    threshold_pct: int,
    task_bytes: int,
    write_temp: Materializer,
    leaders: DataFrame | None = None,
) -> DataFrame:
    """Return links that span each region's connected components. ``before`` is its weight in the previous pass.

    Stalled regions are regrouped by ``leaders`` and joined again. Without leaders, all pairs of blocks are compared.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _build_edge_table(
            voronoi.find_spanning_links(Sets.of(tile), threshold_pct)
        )

    edge_dfs = []
    stalled_dfs = []
    has_shrunk = coalesce(col("weight") <= STALL_RATIO * col("before"), lit(True))
    while True:
        region_stats = _compute_region_stats(
            members, task_bytes, has_shrunk, write_temp
        )
        with_blocks = _assign_blocks(members, region_stats.table)
        tile_members = with_blocks.filter(~col("wide"))
        tile_bytes = region_stats.small_bytes + region_stats.pairwise_bytes
        if region_stats.stalled and leaders is not None:
            stalled_dfs.append(tile_members.filter(col("blocks") > 1))
            tile_members = tile_members.filter(col("blocks") == 1)
            tile_bytes = region_stats.small_bytes
        edge_dfs.append(
            _map_tiles(
                tile_members, tile_bytes // task_bytes + 1, find_tile_edges, EDGE_SCHEMA
            )
        )
        if not region_stats.wide:
            break
        split_df = write_temp(_split_regions(with_blocks.filter("wide"), threshold_pct))
        edge_dfs.append(
            split_df.filter(col("role") == "link")
            .select("origin", "cell")
            .toDF("one", "other")
        )
        edge_dfs.append(
            _join_windows(
                split_df.filter(col("role").isin("home", "guest")),
                threshold_pct,
                task_bytes,
                write_temp,
            )
        )
        members = split_df.filter(col("role") == "rest").select(
            "region", "before", *SET_COLUMNS
        )
    if stalled_dfs:
        edge_dfs.append(
            _join_regions(
                _replicate_by_leader(_union_all(stalled_dfs), leaders, write_temp),
                threshold_pct,
                task_bytes,
                write_temp,
            )
        )
    return write_temp(_union_all(edge_dfs))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda rows, other: rows.unionByName(other), dfs)


def _compute_region_stats(
    members: DataFrame, task_bytes: int, can_split: Column, write_temp: Materializer
) -> _RegionStats:
    regions = members.groupBy("region").agg(
        F.sum(_estimate_set_bytes()).alias("weight"), F.max("before").alias("before")
    )
    num_blocks = ceil(col("weight") / task_bytes)
    table = write_temp(
        regions.select(
            "region",
            "weight",
            num_blocks.alias("blocks"),
            (can_split & (num_blocks > 1)).alias("wide"),
        )
    )
    is_small = col("blocks") == 1
    is_stalled = ~col("wide") & (col("blocks") > 1)
    byte_sums = [
        F.sum(when(condition, col("weight") * col("blocks")))
        for condition in (is_small, is_stalled)
    ]
    totals = table.agg(count_if("wide"), count_if(is_stalled), *byte_sums).first()
    return _RegionStats(table, *(total or 0 for total in totals))


def _assign_blocks(members: DataFrame, regions: DataFrame) -> DataFrame:
    with_stats = lookup(
        members.drop("before"), regions, "region", "inner", spread_by=["doc_id"]
    )
    return with_stats.withColumn("block", pmod(xxhash64("doc_id"), col("blocks")))


def _map_tiles(
    members: DataFrame, groups: int, join: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``join`` to each pair of a region's blocks. Most regions are one small block, so many share a task."""

    @releasing
    def join_tiles(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("region", "ascending"), ("tile", "ascending")]
        ).combine_chunks()
        is_boundary = (np.diff(rows["region"].to_numpy()) != 0) | (
            np.diff(rows["tile"].to_numpy()) != 0
        )
        offsets = [0, *(np.flatnonzero(is_boundary) + 1), rows.num_rows]
        tiles = [
            rows.slice(start, stop - start)
            for start, stop in zip(offsets, offsets[1:])
            if stop - start > 1
        ]
        return pa.concat_tables(map(join, tiles or [rows.slice(0, 1)])).combine_chunks()

    tile_id = least("block", "partner") * col("blocks") + greatest("block", "partner")
    replicated = members.withColumn("partner", _explode_block_ids(col("blocks")))
    tiled = replicated.select(
        "region", tile_id.alias("tile"), "block", "partner", *SET_COLUMNS
    )
    grouped = tiled.withColumn(
        "group", pmod(xxhash64("region", "tile"), lit(groups))
    ).groupBy("group")
    return grouped.applyInArrow(join_tiles, schema)


def _split_regions(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Partition every block of a region by the region's pivots, labelling each output row with a ``role``.

    The roles are ``home`` (in a cell), ``guest`` (in a cell's window), ``rest`` (unassigned) and ``link`` (an edge).
    Half the pivots are sets with few unique shingles, which lie near the center of their group. The others are
    sampled by hash, so the largest group gets a pivot even if some outlying duplicates appear central.
    """
    sample_flag = pmod(F.hash("doc_id"), lit(2))
    unique_fraction = 1 - octet_length("shared") / 8 / col("size")
    rank_window = Window.partitionBy("region", "drawn").orderBy(
        (1 - sample_flag) * unique_fraction, xxhash64("doc_id"), "shared"
    )
    ranked = members.withColumn("drawn", sample_flag).withColumn(
        "rank", row_number().over(rank_window)
    )
    pivot_order = col("rank") + voronoi.NUM_PIVOTS * sample_flag
    pivots = ranked.filter(col("rank") <= voronoi.NUM_PIVOTS // 2).withColumn(
        "place", pivot_order
    )
    replicated_pivots = pivots.select(
        "region",
        _explode_block_ids(col("blocks")).alias("block"),
        "weight",
        "place",
        *SET_COLUMNS,
    )
    blocks = members.select(
        "region", "block", "weight", lit(None).cast("int").alias("place"), *SET_COLUMNS
    )
    return (
        blocks.unionByName(replicated_pivots)
        .groupBy("region", "block")
        .applyInArrow(_make_block_splitter(threshold_pct), SPLIT_SCHEMA)
    )


def _make_block_splitter(threshold_pct: int) -> Callable[[pa.Table], pa.Table]:
    @releasing
    def split_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        num_pivots = rows.num_rows - rows["place"].null_count
        all_sets = Sets.of(rows)
        members = rows.slice(num_pivots).select(SET_COLUMNS)
        sets = all_sets.take(np.arange(num_pivots, len(all_sets)))
        cells = voronoi.split(sets, all_sets.take(np.arange(num_pivots)), threshold_pct)
        origins = np.where(
            cells.home == UNASSIGNED_CELL, sets.ids, cells.pivot_ids[cells.home]
        )

        def build_rows(
            role: str,
            cell: np.ndarray,
            origin: np.ndarray,
            distance: np.ndarray,
            indices: pa.Array,
        ) -> pa.Table:
            columns = {
                "role": pa.repeat(role, len(cell)),
                "region": pa.repeat(rows["region"][0], len(cell)),
                "before": pa.repeat(rows["weight"][0], len(cell)),
                "cell": cell,
                "origin": origin,
                "distance": distance,
            }
            return pa.table(
                columns | dict(zip(SET_COLUMNS, members.take(indices).columns))
            )

        def build_cell_rows(
            role: str, indices: np.ndarray, cell_indices: np.ndarray
        ) -> pa.Table:
            return build_rows(
                role,
                cells.pivot_ids[cell_indices],
                origins[indices],
                cells.distances[indices, cell_indices],
                indices,
            )

        assigned = np.flatnonzero(cells.home != UNASSIGNED_CELL)
        unassigned = np.flatnonzero(cells.home == UNASSIGNED_CELL)
        src, dst = _build_edge_table(cells.links).columns
        return pa.concat_tables(
            [
                build_cell_rows("home", assigned, cells.home[assigned]),
                build_cell_rows("guest", *np.nonzero(cells.in_window)),
                build_cell_rows("rest", unassigned, cells.home[unassigned]),
                build_rows(
                    "link", dst, src, np.zeros(len(src)), pa.nulls(len(src), pa.int64())
                ),
            ]
        )

    return split_block


def _join_windows(
    rows: DataFrame, threshold_pct: int, task_bytes: int, write_temp: Materializer
) -> DataFrame:
    """Join every block of a cell (``home`` rows) with every block of its window (``guest`` rows)."""

    @releasing
    def join_tile(tile: pa.Table) -> pa.Table:
        sets = Sets.of(tile)
        distances = tile["distance"].to_numpy()
        is_home = tile["at_home"].to_numpy()
        home_indices = np.flatnonzero(is_home)
        guest_indices = np.flatnonzero(~is_home)
        origins = tile["origin"].to_numpy()[guest_indices]
        linked_origins = voronoi.find_linked_origins(
            sets.take(home_indices),
            distances[home_indices],
            sets.take(guest_indices),
            distances[guest_indices],
            origins,
            threshold_pct,
        )
        return _build_edge_table(
            [(origin, tile["cell"][0].as_py()) for origin in linked_origins]
        )

    is_home = col("role") == "home"
    cell_stats = rows.groupBy("cell").agg(
        ceil(F.sum(when(is_home, _estimate_set_bytes())) / task_bytes).alias(
            "home_blocks"
        ),
        ceil(F.sum(when(~is_home, _estimate_set_bytes())) / task_bytes).alias(
            "guest_blocks"
        ),
        F.max(when(is_home, col("distance"))).alias("radius"),
        F.min(when(is_home, col("size"))).alias("least_size"),
    )
    with_stats = lookup(
        rows, write_temp(cell_stats.dropna()), "cell", "inner", spread_by=["doc_id"]
    )
    # Upper bound on a guest's similarity: assume the cell's smallest set contains all the guest's shared shingles.
    max_intersection = octet_length("shared") / 8
    min_union = col("size") + greatest(col("least_size") - max_intersection, lit(0))
    is_near = (
        col("distance")
        <= col("radius") + (1 - threshold_pct / 100) + voronoi.DISTANCE_TOLERANCE
    )
    is_candidate = is_home | is_near & (
        100 * max_intersection >= threshold_pct * min_union
    )
    block_id = pmod(
        xxhash64("doc_id"),
        when(is_home, col("home_blocks")).otherwise(col("guest_blocks")),
    )
    num_partner_blocks = when(is_home, col("guest_blocks")).otherwise(
        col("home_blocks")
    )
    tiled = (
        with_stats.filter(is_candidate)
        .withColumn("partner", _explode_block_ids(num_partner_blocks))
        .select(
            "cell",
            when(is_home, block_id).otherwise(col("partner")).alias("home_block"),
            when(is_home, col("partner")).otherwise(block_id).alias("guest_block"),
            is_home.alias("at_home"),
            "origin",
            "distance",
            *SET_COLUMNS,
        )
    )
    return tiled.groupBy("cell", "home_block", "guest_block").applyInArrow(
        join_tile, EDGE_SCHEMA
    )


def _contract_edges(links: DataFrame) -> DataFrame:
    """Contract materialized edges into stars within bounded partitions, to reduce connected-components iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if edge_arrays:
            nodes, codes = np.unique(
                np.concatenate(edge_arrays).ravel(), return_inverse=True
            )
            roots = voronoi.label_components(len(nodes), codes[::2], codes[1::2])
            yield pa.record_batch({"one": nodes, "other": nodes[roots]})

    return links.repartition(links.count() // EDGES_PER_TASK + 1).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _build_edge_table(links: voronoi.Links) -> pa.Table:
    edges = np.array(links, np.int64).reshape(-1, 2)
    edges = edges[edges[:, 0] != edges[:, 1]]
    return pa.table({"one": edges[:, 0], "other": edges[:, 1]})


def _estimate_set_bytes() -> Column:
    return octet_length("shared").cast("long") + SET_OVERHEAD


def _explode_block_ids(num_blocks: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), num_blocks - 1))
