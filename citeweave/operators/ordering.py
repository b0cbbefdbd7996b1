"""Top-k, running aggregates and row numbers without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.columns import ColumnOrName
from citeweave.operators.joins import union_all
from citeweave.runtime import task_count

RANGE_BUCKETS_PER_TASK = 8


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``k`` rows before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
    order: Sequence[ColumnOrName],
    slab: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_so_far``, the running sum, minimum or maximum of a column within its ``by`` group.

    ``slab`` splits a group into a bounded number of range buckets and must be non-decreasing along ``order``.
    Each bucket is processed independently, starting from an offset row that aggregates all earlier buckets.
    ``df`` is evaluated twice.
    """
    keys = [*by, "_slab"]
    bucketed = df.withColumn("_slab", slab)
    preceding_buckets = (
        Window.partitionBy(*by)
        .orderBy("_slab")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(keys)
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .select(
            *keys,
            *(
                aggregate(name).over(preceding_buckets).alias(name)
                for name, aggregate in aggregates.items()
            ),
            F.lit(True).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(keys)
        .orderBy(F.desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([bucketed, bucket_offsets])
        .withColumns(
            {
                f"{name}_so_far": aggregate(name).over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_carried IS NULL")
        .drop("_slab", "_carried")
    )


def with_random_positions(df: DataFrame, random_value: Column) -> DataFrame:
    """Add a 0-based ``position`` to distinct rows, in ascending order of the uniform ``random_value``."""
    bucket = F.floor(
        random_value * task_count(df.sparkSession) * RANGE_BUCKETS_PER_TASK
    )
    numbered = with_running_aggregates(
        df.withColumn("_one", F.lit(1)),
        {"_one": F.sum},
        [random_value, *df.columns],
        bucket,
    )
    return numbered.select(*df.columns, (F.col("_one_so_far") - 1).alias("position"))
