"""Spark SQL expressions over MLlib sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.columns import ColumnOrName, as_column


def indices(ml_vector: ColumnOrName) -> Column:
    """Return the indices of a sparse vector in ascending order."""
    return F.unwrap_udt(ml_vector)["indices"]


def values(ml_vector: ColumnOrName) -> Column:
    """Return the stored values of a sparse vector."""
    return F.unwrap_udt(ml_vector)["values"]


def dot_with_array(ml_vector: ColumnOrName, dense: ColumnOrName) -> Column:
    """Compute the dot product of a sparse vector and an array of the same size."""
    terms = F.zip_with(
        indices(ml_vector),
        values(ml_vector),
        lambda index, value: value * as_column(dense)[index],
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def l2_norm(components: ColumnOrName) -> Column:
    """Compute the Euclidean norm of an array of values."""
    return F.sqrt(
        F.aggregate(components, F.lit(0.0), lambda acc, value: acc + value * value)
    )
