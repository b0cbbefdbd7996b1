"""Jaccard distance between sets represented as arrays of distinct elements."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.columns import ColumnOrName, as_column


def similarity_bound(max_distance: float) -> Fraction:
    """Return the similarity threshold a pair must exceed, as an exact fraction: 0.7 gives 3/10."""
    if not 0 < max_distance <= 1:
        raise ValueError(f"max_distance must lie in (0, 1], not {max_distance}")
    return 1 - Fraction(max_distance).limit_denominator(1_000_000)


def jaccard_distance(
    intersection_size: ColumnOrName, union_size: ColumnOrName
) -> Column:
    """Compute the Jaccard distance from intersection and union sizes. Return null for two empty sets."""
    return 1 - F.try_divide(intersection_size, union_size)


def is_within_jaccard_distance(
    set_a: ColumnOrName, set_b: ColumnOrName, max_distance: float
) -> Column:
    """Check whether the Jaccard distance is strictly below ``max_distance``, using integer arithmetic."""
    threshold = similarity_bound(max_distance)
    intersection_size = F.size(F.array_intersect(set_a, set_b)).cast("long")
    total_size = (F.size(set_a) + F.size(set_b)).cast("long")
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        > total_size * threshold.numerator
    )


def min_threshold_tenths(
    intersection_size: ColumnOrName, union_size: ColumnOrName
) -> Column:
    """Return the smallest integer ``n`` for which the Jaccard distance is strictly below ``n / 10``."""
    scaled_difference = (as_column(union_size) - as_column(intersection_size)) * 10
    return (F.call_function("div", scaled_difference, as_column(union_size)) + 1).cast(
        "int"
    )
