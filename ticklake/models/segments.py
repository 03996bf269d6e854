"""Segments of coins by price range, size and turnover.

This is k-means with fixed starts. MLlib's version draws its start from the partitions, so the same
data could give other segments on another cluster.
"""

import json
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    from_json,
    lit,
    log,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from ticklake.functions.numbers import is_positive
from ticklake.market.quotes import select_quotes
from ticklake.sources.scratch import cached, materialize

FEATURES = ("spread", "size", "turnover")
NUM_SEGMENTS = 4
MIN_QUOTES = 10
MIN_SPREAD = 0.001
MAX_ITERATIONS = 1000
# A start has converged when its squared distances shrink by less than this share in a pass.
TOLERANCE = 1e-5
EPSILON = 1e-9

Centroids = list[list[float]]


def build_coin_features(facts: DataFrame) -> DataFrame:
    """Per coin with enough complete quotes, how widely its price ranged, its size and its turnover, as logarithms."""
    cap = col("market_cap_usd")
    volume = col("volume_24h_usd")
    quotes = select_quotes(facts, "market_cap_usd", "volume_24h_usd").filter(
        is_positive(cap) & is_positive(volume)
    )
    coins = quotes.groupBy("coin_id").agg(
        log(MIN_SPREAD + stddev_pop(log("price"))).alias("spread"),
        avg(log(cap)).alias("size"),
        avg(log(volume) - log(cap)).alias("turnover"),
        count(lit(1)).alias("quotes"),
    )
    return coins.filter(col("quotes") >= MIN_QUOTES).drop("quotes")


def cluster_coins(
    facts: DataFrame, segments: int = NUM_SEGMENTS, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Each coin's features and its segment. Segments are numbered from 0 by the size of their coins.

    There is one start per feature, with the coins cut at that feature's quantiles, and the tightest
    result wins. Features are scaled to unit variance; a constant one is left out. Segments that have not
    converged after ``max_passes`` raise an error.
    """
    coins = materialize(build_coin_features(facts))
    fractions = [index / segments for index in range(1, segments)]
    summaries = [
        struct(avg(name), stddev_pop(name), percentile_approx(name, fractions))
        for name in FEATURES
    ]
    coordinates, cuts = [], []
    for name, (mean, deviation, quantiles) in zip(
        FEATURES, coins.agg(*summaries).first()
    ):
        if mean is None:
            return coins.withColumn("segment", lit(0))
        coordinates.append(
            (col(name) - mean) / deviation if deviation > EPSILON else lit(0.0)
        )
        segment = sum((col(name) > quantile).cast("int") for quantile in quantiles)
        cuts.append(struct(lit(0.0).alias("distance"), segment.alias("segment")))

    points = coins.withColumn("point", array(*coordinates))
    with cached(points) as stored:
        centres = _fit_kmeans(stored, cuts, segments, max_passes)
    by_size = sorted(
        centres, key=lambda centre: (centre[FEATURES.index("size")], centre)
    )
    return points.select(
        "coin_id", *FEATURES, _nearest_centroid(by_size)["segment"].alias("segment")
    )


def _fit_kmeans(
    points: DataFrame, first_assignments: list[Column], segments: int, passes: int
) -> Centroids:
    """Lloyd's iteration from several starts at once, with one aggregate over the points per pass."""
    found, costs = _compute_cluster_stats(points, first_assignments), [math.inf] * len(
        first_assignments
    )
    for _ in range(passes):
        starts = [_update_centroids(clusters, segments) for clusters in found]
        found = _compute_cluster_stats(
            points, [_nearest_centroid(centres) for centres in starts]
        )
        previous, costs = costs, [
            sum(cluster.cost for cluster in clusters) for clusters in found
        ]
        is_improving = any(
            cost < before * (1 - TOLERANCE) - EPSILON
            for cost, before in zip(costs, previous)
        )
        can_split = any(
            len(_update_centroids(clusters, segments)) > len(clusters)
            for clusters in found
        )
        if not (is_improving or can_split):
            best = min(range(len(starts)), key=lambda start: round(costs[start], 6))
            return [starts[best][cluster.segment] for cluster in found[best]]
    raise RuntimeError(f"The segments did not converge in {passes} passes")


def _nearest_centroid(centres: Centroids) -> Column:
    """The squared ``distance`` from ``point`` to its nearest centre, and that centre's number as ``segment``."""

    def candidate(centre: Column, index: Column) -> Column:
        squares = zip_with(
            "point", centre, lambda one, other: (one - other) * (one - other)
        )
        distance = aggregate(squares, lit(0.0), lambda total, square: total + square)
        return struct(distance.alias("distance"), index.alias("segment"))

    # As one constant, the centres leave the generated code the same from pass to pass.
    return array_min(
        transform(
            from_json(lit(json.dumps(centres)), "array<array<double>>"), candidate
        )
    )


def _compute_cluster_stats(
    points: DataFrame, assignments: list[Column]
) -> list[list[Row]]:
    """For each way of assigning the points, its clusters' means, costs and farthest points."""
    assigned = points.select(
        "point", posexplode(array(*assignments)).alias("start", "nearest")
    )
    clusters = assigned.groupBy("start", "nearest.segment").agg(
        array(*[avg(col("point")[index]) for index in range(len(FEATURES))]).alias(
            "mean"
        ),
        F.sum("nearest.distance").alias("cost"),
        F.max(struct("nearest.distance", "point")).alias("farthest"),
    )
    rows = sorted(clusters.collect(), key=lambda cluster: cluster.segment)
    return [
        [cluster for cluster in rows if cluster.start == start]
        for start in range(len(assignments))
    ]


def _update_centroids(clusters: list[Row], segments: int) -> Centroids:
    """The clusters' means. An empty segment starts again from the point that is worst served."""
    outliers = sorted(
        (
            cluster.farthest
            for cluster in clusters
            if cluster.farthest.distance > EPSILON
        ),
        reverse=True,
    )
    return (
        [cluster.mean for cluster in clusters] + [outlier.point for outlier in outliers]
    )[:segments]
