"""Sharding by hierarchical weighted rendezvous hashing.

A key is routed from the root to a region, a rack and a shard. At each level, every child derives an exponential
waiting time from the key's hash, with the child's weight as the rate, and the child with the shortest is selected
("straw2" selection; Weil et al., "CRUSH", 2006). A child's draw is independent of its siblings, so when weights
change, keys only move into or out of the subtrees that changed.

Weights alone cannot add a shard with minimal data movement: raising a rack's weight also moves keys to its other
shards. So the topology reserves placements, and each accepts only the fraction ``fill`` of the keys routed to it.
A rejected key is retried, with its region's arrival time advanced by a new draw. Filling a placement or adding a
region then moves keys only into the new shard, and draining a shard moves only its own keys.
"""

import math
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from ticklake.functions.names import named
from ticklake.llm.tasks import splitmix64, ship_library
from ticklake.operators.windows import with_preceding_aggregates

PLACEMENT_COLUMNS = ("region", "rack", "shard")
# Limits retries: placing a key takes about 1 / (the topology's fill ratio) attempts.
MIN_FILL_RATIO = 1e-3
# Target rows per slice when numbering a shard's rows, and log2 of the minimum number of slices.
ROWS_PER_SLICE, LEAST_SLICE_BITS = 250_000, 6
ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class ShardPlacement:
    """A shard's location in the topology. A ``fill`` of 0 means reserved; between 0 and 1, filling or draining."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0
    fill: float = 1.0


@dataclass(frozen=True)
class Topology:
    """All shard placements. A shard's expected fraction of the keys is proportional to ``weight * fill``."""

    places: tuple[ShardPlacement, ...]

    def __post_init__(self) -> None:
        if len({placement.shard for placement in self.places}) < len(self.places):
            raise ValueError("Every shard must have exactly one place")
        if not all(
            0 < placement.weight < math.inf and 0 <= placement.fill <= 1
            for placement in self.places
        ):
            raise ValueError(
                "Weights must be positive and finite, and fills from 0 to 1"
            )
        filled_weight = sum(
            placement.weight * placement.fill for placement in self.places
        )
        if filled_weight <= MIN_FILL_RATIO * sum(
            placement.weight for placement in self.places
        ):
            raise ValueError(
                f"More than {MIN_FILL_RATIO} of the tree's weight must be filled"
            )

    @classmethod
    def uniform(
        cls, shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> "Topology":
        """Build equally weighted shards from id 0 in fixed-size racks and regions, reserving the rest of the last region."""
        shards_per_region = shards_per_rack * racks_per_region

        def make_placement(shard: int) -> ShardPlacement:
            region, rack = divmod(shard // shards_per_rack, racks_per_region)
            return ShardPlacement(
                shard, f"region-{region}", f"rack-{rack}", fill=float(shard < shards)
            )

        return cls(
            tuple(
                map(
                    make_placement,
                    range(-(-shards // shards_per_region) * shards_per_region),
                )
            )
        )

    def changed(self, shard: int, **values: float) -> "Topology":
        """Return a copy of the topology with one shard's ``weight`` or ``fill`` updated."""
        return Topology(
            tuple(
                replace(placement, **values) if placement.shard == shard else placement
                for placement in self.places
            )
        )

    def locate(self, hashes: np.ndarray) -> np.ndarray:
        """Return the placement index for each 64-bit key hash."""
        tree = defaultdict(lambda: defaultdict(list))
        for index, placement in enumerate(self.places):
            tree[placement.region][placement.rack].append(
                _Node(f"shard/{placement.shard}", placement.weight, place=index)
            )
        regions = [
            _Node.above(
                f"region/{region}",
                [_Node.above(f"rack/{rack}", leaves) for rack, leaves in racks.items()],
            )
            for region, racks in tree.items()
        ]
        fill_ratios = np.array([placement.fill for placement in self.places])

        seeds = np.array([region.scrambled(hashes) for region in regions])
        arrival_times = np.array(
            [region.wait(seed) for region, seed in zip(regions, seeds)]
        )
        placement_indices = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        while len(pending):
            selected_regions = arrival_times[:, pending].argmin(axis=0)
            rejected = []
            for region_index in np.unique(selected_regions):
                region, keys = (
                    regions[region_index],
                    pending[selected_regions == region_index],
                )
                placement_indices[keys] = region.descend(seeds[region_index, keys])
                keys = keys[
                    _hash_to_unit_interval(splitmix64(~seeds[region_index, keys]))
                    >= fill_ratios[placement_indices[keys]]
                ]
                seeds[region_index, keys] = splitmix64(
                    seeds[region_index, keys] + np.uint64(1)
                )
                arrival_times[region_index, keys] += region.wait(
                    seeds[region_index, keys]
                )
                rejected.append(keys)
            pending = np.concatenate(rejected)
        return placement_indices


def assign_shards(
    documents: DataFrame, topology: Topology, key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns based on ``key``, and each row's ``slot`` within its shard.

    Equal keys share a shard, so ``key="text"`` co-locates duplicate texts; null is treated as an ordinary key.
    Slots are contiguous from 0 and ordered by a hash of ``doc_id``, which randomizes row order within the shard.
    Rows with a duplicate or null ``doc_id`` get distinct, adjacent slots. Existing placement and slot columns are
    replaced, all other columns pass through unchanged, and empty input yields empty output.
    """
    ship_library(documents.sparkSession)
    passthrough_cols = [
        named(name)
        for name in documents.columns
        if name.lower() not in (*PLACEMENT_COLUMNS, "slot")
    ]
    with_placement = documents.select(
        struct(*passthrough_cols).alias("row"),
        _placement_for_key(key, topology).alias("place"),
        xxhash64("doc_id").alias("turn"),
    )
    # Slices are hash ranges, so their count does not affect slots. Size for the worst skew: all rows in one shard.
    slice_bits = max(
        LEAST_SLICE_BITS, (documents.count() // ROWS_PER_SLICE).bit_length()
    )
    with_slots = with_preceding_aggregates(
        with_placement.select("row", "place.*", "turn"),
        ["shard"],
        ["turn", "row.doc_id"],
        shiftright("turn", 64 - slice_bits),
        slot=(F.sum, lit(1)),
    )
    return with_slots.select(
        "row.*", *PLACEMENT_COLUMNS, coalesce("slot", lit(0)).alias("slot")
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``region=/rack=/shard=``.

    Each file holds at most ``rows_per_file`` rows sorted by slot, so a large shard is written by
    many tasks in parallel.
    """
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions(
        *PLACEMENT_COLUMNS, "slot"
    ).write.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy(*PLACEMENT_COLUMNS).parquet(path)


def plan_shard_moves(
    documents: DataFrame, before: Topology, after: Topology, key: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``from_shard`` and ``to_shard`` for rows moved by a topology change, without a shuffle."""
    ship_library(documents.sparkSession)
    shard_cols = shard_for_key(key, before).alias("from_shard"), shard_for_key(
        key, after
    ).alias("to_shard")
    return documents.select("doc_id", *shard_cols).filter(
        col("from_shard") != col("to_shard")
    )


def shard_for_key(key: str, topology: Topology) -> Column:
    """Return the shard id for column ``key``. Keys are hashed as strings, so integer width does not matter."""
    return _placement_for_key(key, topology)["shard"]


def _placement_for_key(key: str, topology: Topology) -> Column:
    @arrow_udf("region string, rack string, shard int")
    def locate(hashes: pa.Array) -> pa.Array:
        placement_type = pa.struct(
            {"region": pa.string(), "rack": pa.string(), "shard": pa.int32()}
        )
        placements = pa.array(
            [
                (placement.region, placement.rack, placement.shard)
                for placement in topology.places
            ],
            placement_type,
        )
        return placements.take(topology.locate(hashes.to_numpy().view(np.uint64)))

    return locate(xxhash64(named(key).cast("string")))


@dataclass(frozen=True)
class _Node:
    """A region, rack or shard node. ``place`` is a shard's placement index. Hashes are salted by node name only."""

    name: str
    weight: float
    children: tuple["_Node", ...] = ()
    place: int = -1

    @classmethod
    def above(cls, name: str, children: list["_Node"]) -> "_Node":
        return cls(name, math.fsum(child.weight for child in children), tuple(children))

    def scrambled(self, seeds: np.ndarray) -> np.ndarray:
        return splitmix64(
            seeds ^ np.uint64(xxhash.xxh3_64_intdigest(self.name.encode()))
        )

    def wait(self, seeds: np.ndarray) -> np.ndarray:
        return -np.log(_hash_to_unit_interval(self.scrambled(seeds))) / self.weight

    def descend(self, seeds: np.ndarray) -> np.ndarray:
        """Route each seed to a leaf of this subtree and return the leaf's placement index."""
        placement_indices = np.full(len(seeds), self.place)
        if self.children:
            selected = np.argmin([child.wait(seeds) for child in self.children], axis=0)
            for child_index in np.unique(selected):
                placement_indices[selected == child_index] = self.children[
                    child_index
                ].descend(seeds[selected == child_index])
        return placement_indices


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to floats in the open interval (0, 1)."""
    return ((hashes >> np.uint64(12)) + 0.5) / 2**52
