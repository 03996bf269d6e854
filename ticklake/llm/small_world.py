"""A hierarchical navigable small-world (HNSW) graph over one shard's vectors, stored in flat arrays.

Follows Malkov and Yashunin (2018), using inner product similarity. Nodes are numbered from the top layer
down, so each layer is a prefix of the nodes and its links form one rectangular array.
Construction and search are both vectorised over batches of nodes or queries.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
NODES_AT_ONCE = 256
QUERIES_AT_ONCE = 128
EXPANDED_AT_ONCE = 4
UPPER_LAYER_BEAM_WIDTH = 8
# Extra link capacity per node while a layer is being built, so that pruning is rarely needed.
SPARE_LINKS = 16


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. ``neighbours`` stores layers bottom-up: ``2 * degree`` links per node, then ``degree``."""

    layer_sizes: list[int]
    degree: int
    neighbours: np.ndarray

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's links, with one row per node."""
        widths = [2 * self.degree, *[self.degree] * (len(self.layer_sizes) - 1)]
        parts = np.split(
            self.neighbours, np.cumsum(np.multiply(self.layer_sizes, widths))[:-1]
        )
        return [part.reshape(-1, width) for part, width in zip(parts, widths)]

    def search(self, vectors: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_NODE``."""
        results, (base_layer, *upper_layers) = [], self.layers()
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            batch = queries[start : start + QUERIES_AT_ONCE]
            results.append(
                _search_layer(
                    vectors,
                    base_layer,
                    batch,
                    _find_entry_points(vectors, upper_layers, batch),
                    beam,
                )
            )
        return np.concatenate(results)


def build_graph(vectors: np.ndarray, degree: int, candidates: int) -> HnswGraph:
    """Build an HNSW graph. ``vectors`` must be shuffled, as the first ``1 / degree`` of each layer form the next."""
    sizes = [len(vectors)]
    while sizes[-1] > degree:
        sizes.append(sizes[-1] // degree)
    layers = []
    for level, size in reversed(list(enumerate(sizes))):
        layers.insert(
            0,
            _build_layer(
                vectors[:size],
                layers,
                degree,
                degree if level else 2 * degree,
                candidates,
            ),
        )
    return HnswGraph(
        sizes,
        degree,
        np.concatenate([links.ravel() for links in layers]).astype(np.int32),
    )


def _build_layer(
    vectors: np.ndarray,
    upper_layers: list[np.ndarray],
    degree: int,
    width: int,
    candidates: int,
) -> np.ndarray:
    """Insert nodes in order, linking each bidirectionally to neighbours found in the partially built graph."""
    num_nodes, max_links = len(vectors), width - 1
    links = np.full((num_nodes, max_links + SPARE_LINKS), NO_NODE, np.int32)
    for nodes in _split_into_batches(np.arange(num_nodes)):
        neighbours = _select_diverse_neighbours(
            vectors,
            nodes,
            _find_candidate_neighbours(
                vectors, upper_layers, links[: nodes[0]], nodes, candidates
            ),
            degree - 1,
        )
        links[nodes, : neighbours.shape[1]] = neighbours
        _add_reverse_links(vectors, links, nodes, neighbours, max_links)
    for nodes in _split_into_batches(np.flatnonzero(links[:, max_links] != NO_NODE)):
        links[nodes, :max_links] = _select_diverse_neighbours(
            vectors, nodes, links[nodes], max_links
        )
    # Each node's last link points to the next node, forming a ring so that pruning cannot disconnect the graph.
    return np.column_stack(
        [links[:, :max_links], (np.arange(num_nodes) + 1) % num_nodes]
    )


def _find_candidate_neighbours(
    vectors: np.ndarray,
    upper_layers: list[np.ndarray],
    existing_links: np.ndarray,
    nodes: np.ndarray,
    max_candidates: int,
) -> np.ndarray:
    """Find the nearest candidates for new ``nodes`` in the existing graph and among earlier nodes of their batch."""
    new_vectors = vectors[nodes]
    candidate_ids = np.where(nodes < nodes[:, None], nodes, NO_NODE)
    similarities = new_vectors @ new_vectors.T
    if len(existing_links):
        entry_points = _find_entry_points(vectors, upper_layers, new_vectors)
        nearest_ids = _search_layer(
            vectors,
            existing_links,
            new_vectors,
            np.where(entry_points < len(existing_links), entry_points, 0),
            max_candidates,
        )
        candidate_ids = np.hstack([nearest_ids, candidate_ids])
        similarities = np.hstack(
            [np.einsum("ncd,nd->nc", vectors[nearest_ids], new_vectors), similarities]
        )
    order = np.argsort(
        np.where(candidate_ids == NO_NODE, np.inf, -similarities), axis=1
    )
    return np.take_along_axis(candidate_ids, order[:, :max_candidates], 1)


def _add_reverse_links(
    vectors: np.ndarray,
    links: np.ndarray,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    max_links: int,
) -> None:
    """Link ``neighbours`` back to their new nodes, pruning any adjacency list that overflows to ``max_links``."""
    rows, columns = np.nonzero(neighbours != NO_NODE)
    order = np.argsort(neighbours[rows, columns], kind="stable")
    sources = nodes[rows[order]]
    targets = neighbours[rows, columns][order]
    capacity = links.shape[1]
    slots = (
        (links[targets] != NO_NODE).sum(axis=1)
        + np.arange(len(targets))
        - np.searchsorted(targets, targets)
    )
    fits = slots < capacity
    links[targets[fits], slots[fits]] = sources[fits]
    # Merge overflowing links in small chunks, so that hub nodes do not require wider arrays.
    for start in range(capacity, slots.max(initial=0) + 1, SPARE_LINKS):
        in_chunk = (slots >= start) & (slots < start + SPARE_LINKS)
        overflow_nodes, overflow_indices = np.unique(
            targets[in_chunk], return_inverse=True
        )
        incoming = np.full((len(overflow_nodes), SPARE_LINKS), NO_NODE)
        incoming[overflow_indices, slots[in_chunk] - start] = sources[in_chunk]
        for node_batch, incoming_batch in zip(
            _split_into_batches(overflow_nodes), _split_into_batches(incoming)
        ):
            links[node_batch, :max_links] = _select_diverse_neighbours(
                vectors,
                node_batch,
                np.hstack([links[node_batch], incoming_batch]),
                max_links,
            )
        links[overflow_nodes, max_links:] = NO_NODE


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + NODES_AT_ONCE]
        for start in range(0, len(rows), NODES_AT_ONCE)
    ]


def _find_entry_points(
    vectors: np.ndarray, upper_layers: list[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    """Search ``upper_layers`` top-down and return each query's entry points into the layer below them."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for links in reversed(upper_layers):
        entry_points = _search_layer(
            vectors, links, queries, entry_points, UPPER_LAYER_BEAM_WIDTH
        )
    return entry_points


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidate_ids: np.ndarray, max_links: int
) -> np.ndarray:
    """Select candidates closer to their node than to any already selected, then fill up with the nearest others."""
    similarities = np.where(
        candidate_ids == NO_NODE,
        -np.inf,
        np.einsum("ncd,nd->nc", vectors[candidate_ids], vectors[nodes]),
    )
    order = np.argsort(-similarities, axis=1)
    candidate_ids = np.take_along_axis(candidate_ids, order, 1)
    similarities = np.take_along_axis(similarities, order, 1)
    candidate_vectors = vectors[candidate_ids]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > similarities[:, None, :]
    )
    is_pruned = candidate_ids == NO_NODE
    for rank in range(candidate_ids.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    return np.take_along_axis(
        candidate_ids, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_links], 1
    )


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search from ``entry_points`` until each query has expanded all of its ``beam`` best nodes."""
    num_queries = len(queries)
    rows = np.arange(num_queries)[:, None]
    nodes = np.full((num_queries, beam), NO_NODE)
    similarities = np.full((num_queries, beam), -np.inf, np.float32)
    unexpanded = np.zeros((num_queries, beam), bool)
    # The last column is a sentinel for NO_NODE and is marked as visited.
    visited = np.zeros((num_queries, len(links) + 1), np.int16)
    visited[:, NO_NODE] = 1
    candidate_ids = entry_points
    while True:
        # Marking each newly visited node with its column number also deduplicates the candidates.
        row, column = np.nonzero(visited[rows, candidate_ids] == 0)
        visited[row, candidate_ids[row, column]] = column + 1
        is_distinct = visited[row, candidate_ids[row, column]] == column + 1
        row = row[is_distinct]
        column = column[is_distinct]
        new_similarities = np.full(candidate_ids.shape, -np.inf, np.float32)
        new_similarities[row, column] = np.einsum(
            "nd,nd->n", vectors[candidate_ids[row, column]], queries[row]
        )

        similarities = np.hstack([similarities, new_similarities])
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :beam]
        nodes = np.hstack([nodes, candidate_ids])[rows, top_indices]
        similarities = similarities[rows, top_indices]
        unexpanded = np.hstack([unexpanded, new_similarities > -np.inf])[
            rows, top_indices
        ]
        if not unexpanded.any():
            return nodes
        expand_indices = np.argsort(~unexpanded, axis=1, kind="stable")[
            :, :EXPANDED_AT_ONCE
        ]
        candidate_ids = np.where(
            unexpanded[rows, expand_indices, None],
            links[nodes[rows, expand_indices]],
            NO_NODE,
        ).reshape(num_queries, -1)
        unexpanded[rows, expand_indices] = False
