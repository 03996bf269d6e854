"""Window functions for skewed keys that are too large for one task.

``Window.partitionBy("coin_id")`` sends the whole history of a hot key to a single task. These
operators split each key's rows into slices, such as hours, and evaluate the window per slice.
Only a few summary rows per slice enter the window over the whole key, so its size grows with the
number of slices, not the number of rows. The results match those of a regular window.

``slice_expr`` must be non-null and non-decreasing when rows are sorted by ``order``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, lit

AggregateFn = Callable[[Column | str], Column]


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_expr: Column,
    /,
    **aggregates: tuple[AggregateFn, Column],
) -> DataFrame:
    """Add running aggregates over all preceding rows of the same key; null for the first row.

    Each keyword names a new column and gives ``F.min``, ``F.max`` or ``F.sum`` and the value to
    aggregate. The aggregate of all earlier slices is added to each slice as a seed row that sorts first.
    """
    sliced = rows.withColumns(
        {
            "_slice": slice_expr,
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggregates.items()
        }

    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice")))
        .withColumn("_is_row", lit(False))
    )
    seeded = sliced.withColumn("_is_row", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order)
    return (
        seeded.withColumns(aggregate_preceding(slice_window))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_expr: Column,
    value: Column,
    /,
    **offsets: int,
) -> DataFrame:
    """Add lag and lead columns of ``value`` per key: ``previous=-1`` is a lag, ``following=1`` a lead.

    Interior rows are resolved within their slice. The few boundary rows are re-evaluated in a second
    window over the boundary rows of all the key's slices. ``order`` must be unique within a key.
    """
    max_lag = max(0, -min(offsets.values()))
    max_lead = max(0, max(offsets.values()))

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(value, offset).over(window) for name, offset in offsets.items()
        }

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)

    def has_neighbours(rows_before: int, rows_after: int) -> Column:
        return (
            lag("_slice", rows_before).over(slice_window).isNotNull()
            & lead("_slice", rows_after).over(slice_window).isNotNull()
        )

    slice_results = rows.withColumn("_slice", slice_expr).withColumns(
        {
            **build_offset_columns(slice_window),
            "_is_settled": has_neighbours(max_lag, max_lead),
            "_is_inner": has_neighbours(max_lag + max_lead, max_lag + max_lead),
        }
    )
    boundary_rows = slice_results.filter(~col("_is_inner")).withColumns(
        build_offset_columns(Window.partitionBy(*keys).orderBy(*order))
    )
    return (
        slice_results.filter("_is_settled")
        .unionByName(boundary_rows.filter(~col("_is_settled")))
        .select(*rows.columns, *offsets)
    )
