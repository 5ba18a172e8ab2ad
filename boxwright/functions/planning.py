"""An optimization barrier for Spark's Catalyst optimizer."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use as a top-level column, one per ``select``.

    Predicate pushdown inlines a column's expression into every filter that references it, so a
    line would be reparsed for each of its fields. Wrapping it in a generator prevents the inlining.
    """
    return F.explode_outer(F.array(value))
