"""Pivot-based Voronoi partitioning for set similarity joins within a single task.

The Jaccard distance ``1 - similarity`` satisfies the triangle inequality. Two sets are linked if their distance
is at most ``r``. A set within ``r`` of a pivot is assigned to the nearest pivot's cell; all others are
unassigned. Members of a cell are connected through its pivot and need no pairwise comparison. An outside set
can link to a member only if it is within ``2r`` of the pivot, so only those sets are replicated to the cell's
window. Unassigned sets are partitioned again with new pivots.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticklake.llm.tasks import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)

NUM_PIVOTS = 16
UNASSIGNED_CELL = -1
# Widens windows to absorb floating-point error. The link test itself uses integer arithmetic.
DISTANCE_TOLERANCE = 1e-9
Links = list[tuple[int, int]]


@dataclass(frozen=True)
class Sets:
    """Set ``i`` has ``sizes[i]`` elements; the potentially shared ones are ``codes[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Sets":
        offsets, data = flatten_bytes(table["shared"])
        elements, codes = np.unique(data.view(np.uint64), return_inverse=True)
        ids = table["doc_id"].to_numpy()
        sizes = table["size"].to_numpy()
        return cls(
            ids,
            sizes,
            offsets // 8,
            codes.astype(np.int32),
            np.zeros(len(elements), bool),
        )

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, indices: np.ndarray) -> "Sets":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        codes = self.codes[concat_ranges(self.offsets[indices], lengths)]
        return Sets(
            self.ids[indices],
            self.sizes[indices],
            lengths_to_offsets(lengths),
            codes,
            self.marks,
        )

    def compare(
        self, row: int, others: "Sets", threshold_pct: int, start_row: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances and a link mask for set ``row`` against ``others`` from ``start_row`` onwards."""
        query_codes = self.codes[self.offsets[row] : self.offsets[row + 1]]
        self.marks[query_codes] = True
        start_offset = others.offsets[start_row]
        intersection = sum_runs(
            self.marks[others.codes[start_offset:]],
            others.offsets[start_row:] - start_offset,
        )
        self.marks[query_codes] = False
        # A set's intersection with itself also includes its unique elements, which are not stored in codes.
        has_same_codes = (intersection == len(query_codes)) & (
            np.diff(others.offsets[start_row:]) == len(query_codes)
        )
        is_self = (
            has_same_codes
            & (others.ids[start_row:] == self.ids[row])
            & (others.sizes[start_row:] == self.sizes[row])
        )
        intersection[is_self] = self.sizes[row]
        union = self.sizes[row] + others.sizes[start_row:] - intersection
        return 1 - intersection / union, 100 * intersection >= threshold_pct * union


@dataclass(frozen=True)
class VoronoiCells:
    """Each set's cell (``home``: a pivot index or ``UNASSIGNED_CELL``), pivot distances and window membership."""

    pivot_ids: np.ndarray
    home: np.ndarray
    distances: np.ndarray
    in_window: np.ndarray
    links: Links


def split(sets: Sets, candidates: Sets, threshold_pct: int) -> VoronoiCells:
    """Partition ``sets`` deterministically, using as pivots the ``candidates`` not linked to an earlier pivot."""
    pivot_rows = []
    is_covered = np.zeros(len(candidates), bool)
    for row in range(len(candidates)):
        if not is_covered[row]:
            pivot_rows.append(row)
            is_covered |= candidates.compare(row, candidates, threshold_pct)[1]
    comparisons = [candidates.compare(row, sets, threshold_pct) for row in pivot_rows]
    distances, is_linked = (np.column_stack(columns) for columns in zip(*comparisons))
    assignments = np.where(
        is_linked.any(axis=1),
        np.where(is_linked, distances, np.inf).argmin(axis=1),
        UNASSIGNED_CELL,
    )

    rows, cells = np.nonzero(is_linked)
    components = label_components(len(pivot_rows), assignments[rows], cells)
    # Replicate only from later cells to earlier ones, skipping cells already connected by a set linked to both pivots.
    can_replicate = (np.arange(len(pivot_rows)) < assignments[:, None]) & (
        components != components[assignments, None]
    )
    in_window = (
        ~is_linked
        & (distances <= 2 * _distance_threshold(threshold_pct) + DISTANCE_TOLERANCE)
        & (can_replicate | (assignments == UNASSIGNED_CELL)[:, None])
    )
    pivot_ids = candidates.ids[pivot_rows]
    links = [
        *zip(
            sets.ids[assignments != UNASSIGNED_CELL],
            pivot_ids[assignments[assignments != UNASSIGNED_CELL]],
        ),
        *zip(pivot_ids, pivot_ids[components]),
    ]
    return VoronoiCells(pivot_ids, assignments, distances, in_window, links)


def find_linked_origins(
    members: Sets,
    member_distances: np.ndarray,
    replicas: Sets,
    replica_distances: np.ndarray,
    origins: np.ndarray,
    threshold_pct: int,
) -> set[int]:
    """Return the ``origins`` with at least one replica linked to a member of this cell.

    Members too close to the pivot to match a replica are pruned using the triangle inequality.
    """
    order = np.argsort(member_distances)
    members = members.take(order)
    start_rows = np.searchsorted(
        member_distances[order],
        replica_distances - _distance_threshold(threshold_pct) - DISTANCE_TOLERANCE,
    )
    linked_origins = set()
    for row in np.flatnonzero(start_rows < len(members)):
        if (
            origins[row] not in linked_origins
            and replicas.compare(row, members, threshold_pct, start_rows[row])[1].any()
        ):
            linked_origins.add(origins[row])
    return linked_origins


def find_spanning_links(all_sets: Sets, threshold_pct: int) -> Links:
    """Return id pairs that form the same connected components as the full similarity graph."""
    links = []
    for sets, cells in _iter_partitions(all_sets, threshold_pct):
        links += cells.links
        origins = np.where(
            cells.home == UNASSIGNED_CELL, sets.ids, cells.pivot_ids[cells.home]
        )
        for cell in np.flatnonzero(cells.in_window.any(axis=0)):
            member_rows = np.flatnonzero(cells.home == cell)
            replica_rows = np.flatnonzero(cells.in_window[:, cell])
            distances = cells.distances[:, cell]
            linked_origins = find_linked_origins(
                sets.take(member_rows),
                distances[member_rows],
                sets.take(replica_rows),
                distances[replica_rows],
                origins[replica_rows],
                threshold_pct,
            )
            links += [(origin, cells.pivot_ids[cell]) for origin in linked_origins]
    return links


def find_all_links(
    all_sets: Sets, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both ids and the similarity of each link exactly once. This also requires comparisons within cells."""
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for sets, cells in _iter_partitions(all_sets, threshold_pct):
        for cell, pivot_distances in enumerate(cells.distances.T):
            member_rows = np.flatnonzero(cells.home == cell)
            member_rows = member_rows[np.argsort(pivot_distances[member_rows])]
            members = sets.take(member_rows)
            start_rows = np.searchsorted(
                pivot_distances[member_rows],
                pivot_distances
                - _distance_threshold(threshold_pct)
                - DISTANCE_TOLERANCE,
            )
            start_rows[(cells.home != UNASSIGNED_CELL) & (cells.home < cell)] = len(
                member_rows
            )
            start_rows[member_rows] = np.arange(len(member_rows)) + 1
            for row in np.flatnonzero(start_rows < len(member_rows)):
                distances, is_linked = sets.compare(
                    row, members, threshold_pct, start_rows[row]
                )
                neighbor_ids = members.ids[start_rows[row] :][is_linked]
                matches.append(
                    (
                        np.full(len(neighbor_ids), sets.ids[row]),
                        neighbor_ids,
                        1 - distances[is_linked],
                    )
                )
    return tuple(map(np.concatenate, zip(*matches)))


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _iter_partitions(
    sets: Sets, threshold_pct: int
) -> Iterator[tuple[Sets, VoronoiCells]]:
    """Yield the sets and their cells for each round, carrying unassigned sets into the next round."""
    # Sets with a low fraction of unique elements are central to their cluster and make the best pivots.
    sets = sets.take(np.argsort(1 - np.diff(sets.offsets) / sets.sizes, kind="stable"))
    while len(sets) > 1:
        cells = split(
            sets, sets.take(np.arange(min(NUM_PIVOTS, len(sets) // 2))), threshold_pct
        )
        yield sets, cells
        sets = sets.take(np.flatnonzero(cells.home == UNASSIGNED_CELL))


def _distance_threshold(threshold_pct: int) -> float:
    return 1 - threshold_pct / 100
