"""Exact ranks and quantiles without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, desc, floor, lit, when

from ticklake.functions.numbers import magnitude_band
from ticklake.operators.windows import with_preceding_aggregates


def rank_descending(rows: DataFrame, value: str, rank_column: str) -> DataFrame:
    """Rank each distinct ``value`` as 1 plus the number of rows that exceed it. Values must be finite."""
    value_counts = rows.groupBy(value).count()
    ranked = with_preceding_aggregates(
        value_counts,
        [],
        [desc(value)],
        -magnitude_band(col(value)),
        _greater=(F.sum, col("count")),
    )
    return ranked.select(
        value, (coalesce("_greater", lit(0)) + 1).cast("int").alias(rank_column)
    )


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, /, **probabilities: float
) -> DataFrame:
    """Compute quantiles of a finite ``value`` per key, interpolating linearly between the two nearest rows.

    Spark's ``percentile`` holds all values of a group in one task's memory. Instead, a histogram over
    magnitude bands locates the bands containing the target ranks, and only their distinct values are
    sorted, separately for each band.
    """
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count(lit(1)).alias("_rows"))
    )
    # A nullable join key would add a null filter to only one side of the join below, preventing shuffle reuse.
    value_counts = value_counts.withColumn(
        "_band", coalesce(magnitude_band(col(value)), lit(0))
    )
    key_window = Window.partitionBy(*keys)
    bands = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_size"))
        .withColumn("_total", F.sum("_size").over(key_window))
        .withColumn(
            "_first", F.sum("_size").over(key_window.orderBy("_band")) - col("_size")
        )
    )
    positions = {
        name: (col("_total") - 1) * probability
        for name, probability in probabilities.items()
    }
    is_target_band = lit(False)
    for position in positions.values():
        is_target_band |= (ceil(position) >= col("_first")) & (
            floor(position) < col("_first") + col("_size")
        )

    band_window = Window.partitionBy(*keys, "_band").orderBy(value)
    ranked = value_counts.join(
        bands.filter(is_target_band), [*keys, "_band"]
    ).withColumn("_end", col("_first") + F.sum("_rows").over(band_window))
    quantiles = []
    for name, position in positions.items():
        lower = F.min(when(col("_end") > floor(position), col(value)))
        upper = F.min(when(col("_end") > ceil(position), col(value)))
        quantiles.append(
            (lower + (upper - lower) * F.max(position - floor(position))).alias(name)
        )
    return ranked.groupBy(*keys).agg(*quantiles)
