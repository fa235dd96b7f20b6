"""Prevent an expensive expression from being evaluated multiple times per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated once per row. Use in ``withColumn``.

    When the optimiser pushes a filter below a projection, it inlines each column's expression
    wherever the filter references it. The generator acts as a barrier to this predicate pushdown.
    """
    return F.explode_outer(F.array(expr))
