"""Correlation and principal component analysis of the coins' daily log returns."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    transform,
    unix_date,
)

from ticklake.market.quotes import compute_log_returns
from ticklake.operators.balancing import lookup
from ticklake.operators.components import connected_components
from ticklake.operators.correlation import (
    BLOCK_SIZE,
    find_correlation_links,
    find_top_correlated_peers,
)
from ticklake.operators.dedupe import collect_distinct_days
from ticklake.sources.scratch import materialize

MIN_DAYS = 20
DEFAULT_PEER_COUNT = 3
MIN_LINK_CORRELATION = 0.8
# Eigensolver block size, and the basis size that triggers a restart.
VECTORS_PER_PASS, MOST_VECTORS = 32, 256
RESIDUAL, MOST_PASSES = 1e-11, 500


def correlated_peers(
    facts: DataFrame,
    peer_count: int = DEFAULT_PEER_COUNT,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each coin's top ``peer_count`` peers by return correlation across the whole market."""
    returns = compute_log_returns(facts).toDF("id", "day", "value")
    return find_top_correlated_peers(
        returns, peer_count, min_days, block_size
    ).withColumnRenamed("id", "coin_id")


def comovement_groups(
    facts: DataFrame,
    threshold: float = MIN_LINK_CORRELATION,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the connected components of strongly correlated coins; an isolated coin forms its own group."""
    returns = materialize(compute_log_returns(facts).toDF("id", "day", "value"))
    edges = find_correlation_links(returns, threshold, min_days, block_size)
    members = connected_components(
        returns.select(col("id").alias("coin_id")).distinct(), edges
    )
    group_sizes = members.groupBy("group_id").agg(count(lit(1)).alias("group_coins"))
    return lookup(members, group_sizes, "group_id", "inner", spread_by=["coin_id"])


def compute_market_factor(facts: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compute coin loadings and explained variance ratio for the first principal component of standardised returns.

    For the coins-by-days matrix ``Z``, ``Z Z'`` has a row per coin but shares its nonzero eigenvalues with
    ``Z' Z``, which has a row per day. This Gram matrix is never materialized: tasks multiply it by a block
    of vectors on each pass, and its leading eigenvector is then projected back onto the coins.
    """
    standardised = materialize(_standardise_returns(facts, min_days))
    calendar = np.array(collect_distinct_days(standardised, explode("days")))
    if not len(calendar):
        return standardised.select(
            "coin_id", lit(0.0).alias("loading"), lit(0.0).alias("explained_share")
        )

    eigenvalue, eigenvector = compute_leading_eigenpair(
        lambda vectors: _multiply_gram_matrix(standardised, calendar, vectors),
        len(calendar),
    )
    weights = eigenvector / np.sqrt(eigenvalue)

    # One row per day, so this is small enough to broadcast.
    day_weights = standardised.sparkSession.createDataFrame(
        pa.table({"day": calendar, "weight": weights})
    )
    z_scores = standardised.select(
        "coin_id", inline(arrays_zip("days", "z")).alias("day", "z")
    )
    aggregates = F.sum(col("z") * col("weight")).alias("loading"), F.sum(
        col("z") ** 2
    ).alias("squares")
    loadings = materialize(
        z_scores.join(broadcast(day_weights), "day").groupBy("coin_id").agg(*aggregates)
    )
    loading_sum, sum_of_squares = loadings.agg(
        F.sum("loading"), F.sum("squares")
    ).first()
    loading = -col("loading") if loading_sum < 0 else col("loading")
    return loadings.select(
        "coin_id",
        loading.alias("loading"),
        lit(eigenvalue / sum_of_squares).alias("explained_share"),
    )


def compute_leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Return a symmetric matrix's largest eigenvalue and its unit eigenvector, using only matrix products.

    Uses block Lanczos with restarts: each pass extends the subspace with the leading Ritz vectors' residuals.
    """
    basis = products = np.zeros((size, 0))
    directions = np.random.default_rng(0).normal(size=(size, VECTORS_PER_PASS))
    for _ in range(MOST_PASSES):
        new_vectors = np.linalg.qr(np.hstack([basis, directions]))[0][
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, multiply(new_vectors)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][:VECTORS_PER_PASS]
        rotation = rotation[:, ::-1][:, :VECTORS_PER_PASS]
        directions = products @ rotation - basis @ rotation * eigenvalues
        if np.linalg.norm(directions[:, 0]) <= RESIDUAL * eigenvalues[0]:
            return float(eigenvalues[0]), basis @ rotation[:, 0]
        if basis.shape[1] >= MOST_VECTORS:
            basis = basis @ rotation
            products = products @ rotation
    raise RuntimeError(
        f"The leading eigenvector did not converge in {MOST_PASSES} passes"
    )


def _standardise_returns(facts: DataFrame, min_days: int) -> DataFrame:
    """Build the rows of ``Z`` as arrays of epoch days (``days``) and return z-scores (``z``) per coin.

    Coins with constant returns or fewer than ``min_days`` returns are excluded.
    """
    log_return = col("log_return")
    coin_stats = (
        compute_log_returns(facts)
        .groupBy("coin_id")
        .agg(
            collect_list(struct(unix_date("day").alias("day"), log_return)).alias(
                "points"
            ),
            avg(log_return).alias("mean"),
            stddev_samp(log_return).alias("deviation"),
            (F.max(log_return) > F.min(log_return)).alias("varies"),
        )
    )
    z_scores = transform(
        "points.log_return", lambda x: (x - col("mean")) / col("deviation")
    )
    eligible = coin_stats.where((F.size("points") >= min_days) & col("varies"))
    return eligible.select(
        "coin_id", col("points.day").alias("days"), z_scores.alias("z")
    )


def _multiply_gram_matrix(
    standardised: DataFrame, calendar: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply ``Z' Z`` by ``vectors`` (one row per day). Each task emits a partial product of the same size."""

    def compute_partial_products(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(vectors)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                chunk = batch.iloc[start : start + 1024]
                coin_indices = np.repeat(np.arange(len(chunk)), chunk["days"].map(len))
                day_indices = np.searchsorted(
                    calendar, np.concatenate(chunk["days"].to_list())
                )
                z = np.zeros((len(chunk), len(calendar)))
                z[coin_indices, day_indices] = np.concatenate(chunk["z"].to_list())
                total += z.T @ (z @ vectors)
        yield pd.DataFrame({"place": np.arange(total.size), "cell": total.ravel()})

    partial_products = standardised.select("days", "z").mapInPandas(
        compute_partial_products, "place long, cell double"
    )
    product = (
        partial_products.groupBy("place")
        .agg(F.sum("cell").alias("cell"))
        .toArrow()
        .sort_by("place")
    )
    return product["cell"].to_numpy().reshape(vectors.shape)
