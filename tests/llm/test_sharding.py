"""Test hierarchical rendezvous hashing against a per-key reference, and its rebalancing guarantees."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from ticklake.llm import queries, sharding
from ticklake.llm.sharding import ShardPlacement, Topology

KEYS = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
UNEVEN_TOPOLOGY = Topology(
    (
        ShardPlacement(0, "east", "a", 1.0),
        ShardPlacement(1, "east", "a", 3.0),
        ShardPlacement(2, "east", "b", 2.0, fill=0.5),
        ShardPlacement(3, "west", "a", 0.5),
        ShardPlacement(4, "west", "a", 4.0, fill=0.0),
        ShardPlacement(5, "west", "b", 2.5),
        ShardPlacement(6, "north", "a", 2.0),
    )
)


def assign_shards(topology: Topology) -> np.ndarray:
    return np.array([placement.shard for placement in topology.places])[
        topology.locate(KEYS)
    ]


def reference_shard(key: int, topology: Topology) -> int:
    """Return the shard for a key using a scalar reference implementation.

    Each region resamples until one of its shards accepts the key. The region with the lowest
    total exponential waiting time is selected.
    """

    def mix64(value: int) -> int:
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> shift) * factor % 2**64
        return value ^ value >> 31

    def hash_to_uniform(value: int) -> float:
        return ((mix64(value) >> 12) + 0.5) / 2**52

    def sample_wait_time(
        seed: int, name: str, placements: list[ShardPlacement]
    ) -> float:
        return -math.log(
            hash_to_uniform(seed ^ xxhash.xxh3_64_intdigest(name.encode()))
        ) / sum(p.weight for p in placements)

    def sample_region(region: str) -> tuple[float, int]:
        placements = [
            placement for placement in topology.places if placement.region == region
        ]
        racks = {
            placement.rack: [
                other for other in placements if other.rack == placement.rack
            ]
            for placement in placements
        }
        seed, total_wait = (
            mix64(key ^ xxhash.xxh3_64_intdigest(f"region/{region}".encode())),
            0.0,
        )
        while True:
            total_wait += sample_wait_time(seed, f"region/{region}", placements)
            rack = min(
                racks,
                key=lambda name: sample_wait_time(seed, f"rack/{name}", racks[name]),
            )
            placement = min(
                racks[rack],
                key=lambda p: sample_wait_time(seed, f"shard/{p.shard}", [p]),
            )
            if hash_to_uniform(seed ^ (2**64 - 1)) < placement.fill:
                return total_wait, placement.shard
            seed = mix64((seed + 1) % 2**64)

    return min(
        sample_region(region)
        for region in {placement.region for placement in topology.places}
    )[1]


@pytest.mark.parametrize("topology", [UNEVEN_TOPOLOGY, Topology.uniform(17)])
def test_shard_assignment_matches_per_key_reference(topology):
    assert assign_shards(topology)[:500].tolist() == [
        reference_shard(int(key), topology) for key in KEYS[:500]
    ]


@pytest.mark.parametrize(
    "topology", [UNEVEN_TOPOLOGY, Topology.uniform(40), Topology.uniform(1)]
)
def test_shard_sizes_are_proportional_to_weight_times_fill(topology):
    weights = np.array(
        [placement.weight * placement.fill for placement in topology.places]
    )
    expected = len(KEYS) * weights / weights.sum()
    assert (
        abs(np.bincount(topology.locate(KEYS), minlength=len(weights)) - expected)
        <= 4 * expected**0.5
    ).all()


@pytest.mark.parametrize("count", [1, 3, 4, 11, 12, 13, 24, 40])
def test_adding_a_shard_moves_only_its_share_of_keys(count):
    before = assign_shards(Topology.uniform(count))
    after = assign_shards(Topology.uniform(count + 1))
    assert set(after[before != after]) == {count}
    assert (before != after).mean() == pytest.approx(1 / (count + 1), rel=0.1)


def test_draining_a_shard_moves_only_its_own_keys():
    before = assign_shards(UNEVEN_TOPOLOGY)
    after = assign_shards(UNEVEN_TOPOLOGY.changed(1, fill=0.0))
    assert set(before[before != after]) == {1} and 1 not in after


def test_rebalancing_is_limited_to_reweighted_subtrees():
    uniform_topology = Topology.uniform(36)
    before = assign_shards(uniform_topology)
    for other_shard, subtree in [(1, range(4)), (5, range(12))]:
        after = assign_shards(
            uniform_topology.changed(0, weight=1.5).changed(other_shard, weight=0.5)
        )
        assert (
            {0, other_shard}
            <= {*before[before != after], *after[before != after]}
            <= set(subtree)
        )
    after_increase = assign_shards(uniform_topology.changed(0, weight=3.0))
    assert set(after_increase[before != after_increase]) <= set(range(12))


def test_assignment_is_independent_of_placement_order():
    assert np.array_equal(
        assign_shards(UNEVEN_TOPOLOGY),
        assign_shards(Topology(UNEVEN_TOPOLOGY.places[::-1])),
    )


@pytest.mark.parametrize(
    "places",
    [
        [],
        [ShardPlacement(0, "r", "a")] * 2,
        *(
            [ShardPlacement(0, "r", "a", *weight_and_fill)]
            for weight_and_fill in [(0, 1), (math.nan, 1), (1, 0)]
        ),
    ],
)
def test_rejects_invalid_topology(places):
    with pytest.raises(ValueError):
        Topology(tuple(places))


def test_assigns_contiguous_slots_regardless_of_input_columns_and_slicing(
    spark, monkeypatch
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 10),
        (None, "no id"),
        (None, "no id"),
        (3, "word"),
        (-(2**63), "x" * 500_000),
    ]
    df = documents(
        spark, rows, "SHARD", "slot", "row", "turn", "_slice", "meta.url"
    ).withColumn("tags", create_map(lit("k"), "doc_id"))
    sharded_df = sharding.assign_shards(df, UNEVEN_TOPOLOGY)
    assert sharded_df.columns == [
        *df.drop("shard", "slot").columns,
        "region",
        "rack",
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    slots_by_shard = defaultdict(list)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
        assert (row.region, row.rack) == (
            UNEVEN_TOPOLOGY.places[row.shard].region,
            UNEVEN_TOPOLOGY.places[row.shard].rack,
        )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {doc_id for doc_id, _ in rows}
    )

    monkeypatch.setattr(sharding, "LEAST_SLICE_BITS", 1)
    repartitioned_rows = (
        sharding.assign_shards(df.repartition(5), UNEVEN_TOPOLOGY)
        .select("doc_id", "shard", "slot")
        .collect()
    )
    assert Counter(repartitioned_rows) == Counter(
        (row.doc_id, row.shard, row.slot) for row in actual
    )
    assert sharding.assign_shards(documents(spark, []), UNEVEN_TOPOLOGY).isEmpty()


def test_sharding_by_text_colocates_duplicates_and_write_limits_rows_per_file(
    spark, tmp_path
):
    df = documents(
        spark,
        [
            (doc_id, "copied" if doc_id % 3 else f"text {doc_id}")
            for doc_id in range(90)
        ],
    )
    sharding.write_shards(
        sharding.assign_shards(df, UNEVEN_TOPOLOGY, key="text"),
        f"{tmp_path}/shards",
        rows_per_file=20,
    )
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards")
        .select("*", "_metadata.file_path")
        .collect()
    )
    assert sorted(row.doc_id for row in written_rows) == list(range(90))
    assert len({row.shard for row in written_rows if row.text == "copied"}) == 1
    assert max(Counter(row.file_path for row in written_rows).values()) == 20


def test_sharded_documents_query_satisfies_key_sharding_invariants(spark, sample_dir):
    corpus_df = queries.read(spark, sample_dir, "documents")
    texts = {row.doc_id: (row.text or "").encode() for row in corpus_df.collect()}
    actual = queries.sharded_documents(spark, sample_dir).collect()
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law) for row in actual
    ) == [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    shard_sizes = Counter(row.shard for row in actual)
    contiguous_slots = [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in actual) == contiguous_slots
    planned_moves = sharding.plan_shard_moves(
        corpus_df, Topology.uniform(40), Topology.uniform(41)
    ).collect()
    actual_moves = [
        (row.doc_id, row.shard, row.grown_shard)
        for row in actual
        if row.grown_shard != row.shard
    ]
    assert sorted(planned_moves) == sorted(actual_moves) and {
        target for _, _, target in actual_moves
    } == {40}
