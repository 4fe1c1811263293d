"""Column expressions over factor vectors and discrete distributions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two FLOAT arrays, summed left to right in DOUBLE."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def entropy_bits(counts: Column, total: Column) -> Column:
    """Shannon entropy in bits of an array of counts that sum to ``total``."""
    return -F.aggregate(
        counts,
        F.lit(0.0).cast("double"),
        lambda acc, c: acc + (c / total) * F.log2(c / total),
    )
