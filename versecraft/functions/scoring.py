"""Arithmetic on class scores held in array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda s, v: s + v)


def softmax(z: Column) -> Column:
    """exp(z_k) / sum_j exp(z_j), shifted by max(z) so large scores do not overflow."""
    top = F.array_max(z)
    e = F.transform(z, lambda v: F.exp(v - top))
    total = F.aggregate(e, F.lit(0.0).cast("double"), lambda s, v: s + v)
    return F.transform(e, lambda v: v / total)


def argmax(p: Column) -> Column:
    """0-based index of the largest entry, ties to the smaller index."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def display_pct(p: Column) -> Column:
    """Probability as a percentage with two decimals, halves rounded up."""
    return F.floor(p * 10000 + 0.5) / 100
