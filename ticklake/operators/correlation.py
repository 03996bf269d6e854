"""Exact pairwise correlation search over many time series with missing values.

Each pair overlaps on a different set of days, so candidates cannot be pruned with an index. To avoid
materializing a row for every pair, series are hash-partitioned into blocks, as large as memory and
parallelism allow, and each block pair is processed by one task. The task computes fixed-size tiles with a
few matrix multiplications each, skipping tiles with too few overlapping days. Each tile is reduced to the
top peers per series or a spanning forest of its edges.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from ticklake.session import get_parallelism
from ticklake.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of series per tile side, and maximum cells (series x days) per shuffled block.
BLOCK_SIZE, BLOCK_CELLS = 2048, 4_000_000
MATMUL_BATCH_ROWS = 256
RANK_DECIMALS = 9

# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4


def find_top_correlated_peers(
    points: DataFrame, peers: int, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``peers`` matches per series by correlation, requiring at least ``min_days`` overlapping days.

    ``points`` has the columns ``id``, ``day`` and ``value``. Correlations are rounded to nine decimals
    for ranking, with ties broken by ascending peer ID. Pairs in which either series is constant are skipped.
    """

    def select_top_peers(tile: _CorrelationTile) -> pd.DataFrame:
        results = [
            _top_peers_per_row(
                tile.left, tile.right, tile.correlation, tile.shared, peers
            )
        ]
        if not tile.is_diagonal:
            results.append(
                _top_peers_per_row(
                    tile.right, tile.left, tile.correlation.T, tile.shared.T, peers
                )
            )
        return pd.concat(results)

    schema = (
        "id string, peer_id string, shared_days int, correlation double, score double"
    )
    candidates = _map_tiles(points, min_days, block_size, select_top_peers, schema)
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("score"), "peer_id"))
    top_peers = candidates.withColumn("position", rank).where(col("position") <= peers)
    return top_peers.select("id", "position", "peer_id", "shared_days", "correlation")


def find_correlation_links(
    points: DataFrame, threshold: float, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a reduced edge list with the same connected components as all pairs with correlation >= ``threshold``."""

    def build_spanning_forest(tile: _CorrelationTile) -> pd.DataFrame:
        left, right = np.nonzero(tile.correlation >= threshold)
        ids = tile.left if tile.is_diagonal else np.concatenate([tile.left, tile.right])
        roots = _find_component_roots(
            len(ids), left, right if tile.is_diagonal else right + len(tile.left)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[non_roots], "peer_id": ids[roots[non_roots]]})

    return _map_tiles(
        points, min_days, block_size, build_spanning_forest, "id string, peer_id string"
    )


@dataclass(frozen=True)
class _CorrelationTile:
    """The correlation matrix between two groups of series, each sorted by ID; NaN where a pair is not comparable."""

    left: np.ndarray
    right: np.ndarray
    correlation: np.ndarray
    shared: np.ndarray
    is_diagonal: bool


def _map_tiles(
    points: DataFrame,
    min_days: int,
    block_size: int,
    reduce_tile: Callable[[_CorrelationTile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    sorted_points = array_sort(
        collect_list(struct(unix_date("day").alias("day"), "value"))
    )
    series = (
        points.groupBy("id")
        .agg(sorted_points.alias("points"))
        .where(size("points") >= min_days)
    )
    series = materialize(
        series.select(
            "id", col("points.day").alias("days"), col("points.value").alias("values")
        )
    )
    num_series, num_days = series.agg(
        count(lit(1)), F.max(array_max("days")) - F.min(array_min("days")) + 1
    ).first()
    num_blocks = _choose_block_count(
        num_series, num_days or 0, block_size, get_parallelism(points.sparkSession)
    )

    def process_block_pair(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # Group series with similar start dates into the same tile so that more tiles can be skipped.
        pdf = pdf.assign(first_day=pdf["days"].map(min)).sort_values(
            ["first_day", "id"]
        )
        ids = pdf["id"].to_numpy()
        block_ids = pdf["block"].to_numpy()
        values = _to_dense_matrix(pdf["days"], pdf["values"])

        def split_block(block_id: int) -> list[np.ndarray]:
            indices = np.flatnonzero(block_ids == block_id)
            chunks = np.split(indices, range(block_size, len(indices), block_size))
            return [chunk[np.argsort(ids[chunk])] for chunk in chunks]

        is_same_block = key[0] == key[1]
        pairs = (
            combinations_with_replacement(split_block(key[0]), 2)
            if is_same_block
            else product(*map(split_block, key))
        )
        results = []
        for left, right in pairs:
            common_days = ~np.isnan(values[left]).all(axis=0) & ~np.isnan(
                values[right]
            ).all(axis=0)
            if common_days.sum() >= min_days:
                correlation, shared_days = _pairwise_correlations(
                    *(values[side][:, common_days] for side in (left, right)), min_days
                )
                if left is right:
                    np.fill_diagonal(correlation, np.nan)
                results.append(
                    reduce_tile(
                        _CorrelationTile(
                            ids[left],
                            ids[right],
                            correlation,
                            shared_days,
                            left is right,
                        )
                    )
                )
        return pd.concat(results) if results else pd.DataFrame()

    replicated_df = series.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks))
    ).withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
    block_pairs = replicated_df.withColumns(
        {"lesser": least("block", "partner"), "greater": greatest("block", "partner")}
    )
    # Block pairs are small but CPU-intensive, so set the partition count explicitly rather than by data size.
    num_partitions = min(
        num_blocks * (num_blocks + 1) // 2, 16 * get_parallelism(points.sparkSession)
    )
    return (
        block_pairs.repartition(num_partitions, "lesser", "greater")
        .groupBy("lesser", "greater")
        .applyInPandas(process_block_pair, schema)
    )


def _choose_block_count(
    num_series: int, num_days: int, tile_size: int, num_cores: int
) -> int:
    """Return the fewest blocks needed for memory and parallelism, since each series is shuffled once per block."""
    blocks_for_parallelism = min(
        math.ceil(num_series / tile_size), math.ceil(math.sqrt(4 * num_cores))
    )
    return max(
        1, blocks_for_parallelism, math.ceil(num_series * num_days / BLOCK_CELLS)
    )


def _to_dense_matrix(days: pd.Series, values: pd.Series) -> np.ndarray:
    """Build a series-by-day matrix with NaN for missing values and each row centered on its median."""
    unique_days, col_indices = np.unique(
        np.concatenate(days.to_list()), return_inverse=True
    )
    matrix = np.full((len(days), len(unique_days)), np.nan)
    matrix[np.repeat(np.arange(len(days)), days.map(len)), col_indices] = (
        np.concatenate(values.to_list())
    )
    return matrix - np.nanmedian(matrix, axis=1, keepdims=True)


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Pearson correlation over overlapping days, and the overlap count, for every left/right row pair."""
    correlation = np.full((len(left), len(right)), np.nan)
    shared_days = np.zeros(correlation.shape, dtype=np.int32)
    has_y = (~np.isnan(right)).T.astype(float)
    y = np.nan_to_num(right).T
    for start in range(0, len(left), MATMUL_BATCH_ROWS):
        batch = slice(start, start + MATMUL_BATCH_ROWS)
        has_x = (~np.isnan(left[batch])).astype(float)
        x = np.nan_to_num(left[batch])
        n = has_x @ has_y
        sum_x = x @ has_y
        sum_y = has_x @ y
        sum_xx, sum_yy = (x * x) @ has_y, has_x @ (y * y)
        with np.errstate(divide="ignore", invalid="ignore"):
            centered_ss_x, centered_ss_y = sum_xx - sum_x**2 / n, sum_yy - sum_y**2 / n
            batch_corr = (x @ y - sum_x * sum_y / n) / np.sqrt(
                centered_ss_x * centered_ss_y
            )
        is_comparable = (n >= min_days) & (sum_xx > 0) & (sum_yy > 0)
        is_stable = (centered_ss_x > CANCELLATION_THRESHOLD * sum_xx) & (
            centered_ss_y > CANCELLATION_THRESHOLD * sum_yy
        )
        batch_corr[~is_comparable] = np.nan
        needs_two_pass = is_comparable & ~is_stable
        for row in np.flatnonzero(needs_two_pass.any(axis=1)):
            batch_corr[row, needs_two_pass[row]] = _two_pass_correlations(
                left[start + row], right[needs_two_pass[row]]
            )
        correlation[batch], shared_days[batch] = np.clip(batch_corr, -1, 1), n
    return correlation, shared_days


def _two_pass_correlations(series: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Correlate one series with a few candidates, mean-centering each pair. Return NaN where either is constant."""
    common_days = ~np.isnan(series) & ~np.isnan(candidates)
    x = np.where(common_days, series, np.nan)
    y = np.where(common_days, candidates, np.nan)
    has_variance = (np.nanmax(x, axis=1) > np.nanmin(x, axis=1)) & (
        np.nanmax(y, axis=1) > np.nanmin(y, axis=1)
    )
    x = x - np.nanmean(x, axis=1, keepdims=True)
    y = y - np.nanmean(y, axis=1, keepdims=True)
    denominator = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.nansum(x * y, axis=1) / np.where(has_variance, denominator, np.nan)


def _top_peers_per_row(
    ids: np.ndarray,
    peer_ids: np.ndarray,
    correlation: np.ndarray,
    shared_days: np.ndarray,
    peers: int,
) -> pd.DataFrame:
    """Select the top ``peers`` per row. ``peer_ids`` is sorted, so ``argmax`` breaks ties by lowest ID."""
    scores = np.where(
        np.isnan(correlation), -np.inf, correlation.round(RANK_DECIMALS)
    ).copy(order="C")
    row_indices = [np.empty(0, int)]
    col_indices = [np.empty(0, int)]
    for _ in range(min(peers, len(peer_ids))):
        best_cols = scores.argmax(axis=1)
        valid_rows = np.flatnonzero(scores[np.arange(len(ids)), best_cols] > -np.inf)
        row_indices.append(valid_rows)
        col_indices.append(best_cols[valid_rows])
        scores[valid_rows, best_cols[valid_rows]] = -np.inf
    pairs = np.concatenate(row_indices), np.concatenate(col_indices)
    return pd.DataFrame(
        {
            "id": ids[pairs[0]],
            "peer_id": peer_ids[pairs[1]],
            "shared_days": shared_days[pairs],
            "correlation": correlation[pairs],
            "score": correlation[pairs].round(RANK_DECIMALS),
        }
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's connected component, given edge endpoints ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
