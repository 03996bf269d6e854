"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator for use in ``withColumn`` or ``select``.

    Predicate pushdown inlines a projected expression into every filter, which could, for example, parse
    the same document once per condition. Filters on a generator's output are not pushed below it.
    """
    return explode(array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return transform(array(expr), lambda value: func(value))[0]
