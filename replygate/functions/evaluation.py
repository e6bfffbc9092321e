"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once, however many downstream filters and columns reference it. Use once per ``select``.

    Predicate pushdown inlines a projected expression into the filter, so parsing or scoring would be repeated for
    every reference. Spark does not inline generator output, so ``explode`` acts as an optimization barrier.
    """
    return explode(array(expr))
