"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from ticklake.llm import jaccard_join, queries, voronoi
from ticklake.llm.jaccard_join import (
    SET_OVERHEAD,
    find_near_duplicate_groups,
    similarity_join,
)
from ticklake.llm.shingles import find_shared_shingles, build_shingle_sets


def reference_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(ids, edges) -> dict[int, int]:
    roots = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_edges(
    sets: list[tuple[int, set]], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def build_corpus() -> list[tuple[int, str | None]]:
    """Build a corpus with exact duplicates, variants near the threshold, a chain of overlapping texts and a shared passage."""
    rng = random.Random(1)
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "WORD",
        "one two three four",
        "one two three four five",
        *[generate_text(0, 80)] * 25,
        *(
            apply_random_edits(generate_text(1, 120), rng.randrange(1, 7), rng)
            for _ in range(110)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(f"{passage} {generate_text(100 + i, i)}" for i in range(40)),
        *(generate_text(200 + i, 50) for i in range(20)),
    ]
    rng.shuffle(texts)
    return [(3 * i - 50, text) for i, text in enumerate(texts)]


def test_shingle_set_sizes_and_overlaps_match_reference():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "a b a b a b a b",
            "A  B\ta b\na",
            "É",
            "é",
            generate_text(1, 50),
        ]
    ]
    offsets, hashes = build_shingle_sets(pa.array(texts), 5)
    for (a, hashes_a), (b, hashes_b) in combinations(
        zip(texts, map(set, np.split(hashes, offsets[1:-1]))), 2
    ):
        assert (len(hashes_b), len(hashes_a & hashes_b)) == (
            len(reference_shingles(b)),
            len(reference_shingles(a) & reference_shingles(b)),
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 13), min_size=1), max_size=45),
    st.sampled_from([50, 75, 90, 100]),
)
def test_pivot_and_window_pruning_misses_no_edges(sets, threshold_pct):
    counts = Counter(element for elements in sets for element in elements)
    shared = [
        np.array(
            [element for element in elements if counts[element] > 1], np.uint64
        ).tobytes()
        for elements in sets
    ]
    sizes = np.array([len(elements) for elements in sets], int)
    columns = {
        "doc_id": np.arange(len(sets)),
        "size": sizes,
        "shared": pa.array(shared, pa.binary()),
    }
    space = voronoi.Sets.of(pa.table(columns))
    expected = brute_force_edges([*enumerate(sets)], threshold_pct)
    spanning_edges = voronoi.find_spanning_links(space, threshold_pct)
    assert reference_components(
        range(len(sets)), spanning_edges
    ) == reference_components(range(len(sets)), expected)
    assert (
        sorted(
            (min(endpoints), max(endpoints))
            for *endpoints, _ in zip(*voronoi.find_all_links(space, threshold_pct))
        )
        == expected
    )


def test_similar_documents_share_one_of_their_rarest_shingles(spark):
    rows = build_corpus()
    rows_by_id = {
        row.doc_id: row
        for row in find_shared_shingles(
            documents(spark, rows), 5, 75, block_bytes=8000
        ).collect()
    }
    for src, dst in brute_force_edges(
        [(doc_id, reference_shingles(text)) for doc_id, text in rows]
    ):
        assert set(rows_by_id[src].rarest) & set(rows_by_id[dst].rarest)
    assert all(
        rows_by_id[doc_id].shared is None
        for doc_id, text in rows
        if text == generate_text(200, 50)
    )


@pytest.mark.parametrize("sets_per_task", [1000, 12])
def test_groups_match_brute_force_regardless_of_partitioning(spark, sets_per_task):
    rows = build_corpus()
    rows += [rows[0], (rows[1][0], generate_text(0, 80))]
    roots = reference_components(
        [doc_id for doc_id, _ in rows],
        brute_force_edges(
            [(doc_id, reference_shingles(text)) for doc_id, text in rows]
        ),
    )
    df = documents(
        spark, [*rows, (None, generate_text(0, 80))], "size", "block", "component_id"
    )
    actual = find_near_duplicate_groups(
        df, task_bytes=sets_per_task * SET_OVERHEAD
    ).collect()
    expected = [
        (doc_id, len(reference_shingles(text)), roots[doc_id]) for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*expected, (None, len(reference_shingles(generate_text(0, 80))), None)]
    )


def test_window_finds_set_similar_to_cell_member_but_not_to_pivot(spark):
    words = generate_text(5, 200).split()
    rows = [
        *enumerate([" ".join(words[:104])] * 40),
        (40, " ".join(words[12:116])),
        (41, " ".join(words[24:128])),
    ]
    rows.append((42, " ".join(words[:84] + words[150:170])))
    actual = find_near_duplicate_groups(
        documents(spark, rows), task_bytes=12 * SET_OVERHEAD
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == dict.fromkeys(
        range(42), 0
    ) | {42: 42}


def test_join_returns_all_class_pairs_and_link_counts_include_duplicates(spark):
    sets = {doc_id: reference_shingles(text) for doc_id, text in build_corpus()}
    class_ids = {
        doc_id: (
            min(other_id for other_id in sets if sets[other_id] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in sets.items()
    }
    edges = brute_force_edges(list(sets.items()))
    result = similarity_join(
        documents(spark, [*build_corpus(), (None, "no id")], "digest"),
        task_bytes=40 * SET_OVERHEAD,
    )
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in edges
    }
    class_similarities = {
        (a, b): similarity
        for (a, b), similarity in similarities.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    }
    assert {
        (src, dst): similarity for src, dst, similarity in result.pairs.collect()
    } == pytest.approx(class_similarities)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    expected = {doc_id: (class_ids[doc_id], degrees[doc_id]) for doc_id in sets} | {
        None: (None, 0)
    }
    assert {
        row.doc_id: (row.class_id, row.n_links)
        for row in result.link_counts().collect()
    } == expected


def test_empty_input_returns_no_groups_or_links(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert similarity_join(documents(spark, [])).link_counts().isEmpty()


def test_near_duplicate_components_query_matches_brute_force(spark, sample_dir):
    rows = queries.read(spark, sample_dir, "documents").collect()
    sets = [
        (row.doc_id, set(map(" ".join, reference_shingles(row.text)))) for row in rows
    ]
    overlapping_pairs = (
        pair for pair in combinations(sets, 2) if not pair[0][1].isdisjoint(pair[1][1])
    )
    roots = reference_components(
        [doc_id for doc_id, _ in sets],
        [edge for pair in overlapping_pairs for edge in brute_force_edges(pair)],
    )
    actual = queries.near_duplicate_components(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in sets
    )


def test_task_count_scales_linearly_despite_shared_passages(spark, monkeypatch):
    task_counts = Counter()
    original_map_tiles = jaccard_join._map_tiles

    def map_tiles_spy(members, num_groups, *args):
        task_counts[corpus_size] += num_groups
        return original_map_tiles(members, num_groups, *args)

    monkeypatch.setattr(jaccard_join, "_map_tiles", map_tiles_spy)
    for corpus_size in (600, 1200):
        rng, passages = random.Random(corpus_size), [
            generate_text(seed, 20) for seed in range(corpus_size // 2)
        ]
        texts = [" ".join(rng.sample(passages, 8)) for _ in range(corpus_size)]
        rows = [
            *enumerate(texts),
            *(
                (corpus_size + doc_id, f"{texts[doc_id]} again")
                for doc_id in range(0, corpus_size, 50)
            ),
        ]
        actual = find_near_duplicate_groups(
            documents(spark, rows), task_bytes=150 * SET_OVERHEAD
        ).collect()
        assert {row.doc_id: row.component_id for row in actual} == {
            doc_id: doc_id % corpus_size for doc_id, _ in rows
        }
    assert task_counts[1200] < 2.3 * task_counts[600]
