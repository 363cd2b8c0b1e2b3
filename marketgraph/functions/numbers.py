"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(value: Column) -> Column:
    """Return an aggregate that sums to six decimal places, independent of row order.

    A floating-point sum depends on partitioning, which would make tie-breaking nondeterministic.
    """
    return F.sum(value.cast("decimal(18, 6)")).cast("double")
