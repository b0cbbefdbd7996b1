"""K-means clustering on publication year.

Spark aggregates papers into yearly counts and runs Lloyd's algorithm on that histogram. Optimal 1D
clusters are contiguous ranges, so the centres are initialised from the optimal split of a bounded number
of year bins (Wang and Song, 2011). The result is deterministic and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.columns import ratio_or_zero
from citeweave.functions.pairs import nearest_centre
from citeweave.runtime import materialize

ERA_COUNT = 3
INITIAL_BINS = 1024
CONVERGENCE_TOLERANCE = 1e-4


def year_histogram(papers: DataFrame) -> DataFrame:
    """Count ``papers`` per non-null ``pub_year``."""
    return (
        papers.filter("pub_year IS NOT NULL")
        .groupBy("pub_year")
        .agg(F.count("*").alias("papers"))
    )


def fit_year_centres(papers: DataFrame, k: int = ERA_COUNT) -> list[float]:
    """Return ``k`` year cluster centres in ascending order, or fewer if there are fewer distinct years."""
    return _fit_centres(year_histogram(papers), [k])[k]


def assign_year_clusters(papers: DataFrame, centres: Sequence[float]) -> DataFrame:
    """Add the nearest ``cluster`` and its ``centre`` to each paper, dropping papers without a year."""
    clustered = papers.filter("pub_year IS NOT NULL").withColumn(
        "cluster", nearest_centre("pub_year", centres)
    )
    return clustered.withColumn(
        "centre", F.get(F.lit(sorted(centres)).cast("array<double>"), "cluster")
    )


def compare_cluster_counts(papers: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute each cluster's year range, size, centre, squared error and silhouette for each feasible ``k``."""
    histogram = materialize(year_histogram(papers))
    feasible_centres = {
        k: centres
        for k, centres in _fit_centres(histogram, k_values).items()
        if len(centres) == k
    }
    assignments = _assign_nearest_cluster(histogram, feasible_centres)
    means = assignments.groupBy("k", "cluster").agg(_mean_year().alias("centre"))
    cluster_stats = (
        assignments.join(means, ["k", "cluster"])
        .groupBy("k", "cluster")
        .agg(
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
            F.sum("papers").alias("paper_count"),
            F.first("centre").alias("centre"),
            F.expr("sum(papers * pow(pub_year - centre, 2)) AS squared_error"),
        )
    )
    return cluster_stats.join(
        _silhouettes(assignments, cluster_stats), ["k", "cluster"]
    )


def _silhouettes(assignments: DataFrame, cluster_stats: DataFrame) -> DataFrame:
    """Compute mean silhouette scores, deriving squared distances from each cluster's size, centre and error."""
    squared_distance_sum = F.expr(
        "paper_count * pow(pub_year - centre, 2) + squared_error"
    )
    is_own_cluster = F.col("cluster") == F.col("target")
    distances = (
        assignments.join(cluster_stats.withColumnRenamed("cluster", "target"), "k")
        .groupBy("k", "cluster", "pub_year", "papers")
        .agg(
            F.min(
                F.when(
                    is_own_cluster,
                    F.try_divide(squared_distance_sum, F.col("paper_count") - 1),
                )
            ).alias("inside"),
            F.min(
                F.when(~is_own_cluster, squared_distance_sum / F.col("paper_count"))
            ).alias("outside"),
        )
    )
    score = ratio_or_zero(
        F.col("outside") - F.col("inside"), F.greatest("inside", "outside")
    )
    return distances.groupBy("k", "cluster").agg(
        (F.sum(score * F.col("papers")) / F.sum("papers")).alias("silhouette")
    )


def _mean_year() -> Column:
    return F.expr("sum(double(pub_year) * papers) / sum(papers)")


def _assign_nearest_cluster(
    histogram: DataFrame, centres: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Assign each year to its nearest ``cluster`` for every ``k``."""
    assignments = F.array(
        *(F.struct(F.lit(k), nearest_centre("pub_year", centres[k])) for k in centres)
    )
    return histogram.select(
        "*", F.inline(assignments.cast("array<struct<k: int, cluster: int>>"))
    )


def _fit_centres(
    histogram: DataFrame, k_values: Sequence[int]
) -> dict[int, list[float]]:
    binned = histogram.withColumn(
        "range", F.ntile(INITIAL_BINS).over(Window.orderBy("pub_year"))
    )
    bin_stats = binned.groupBy("range").agg(_mean_year(), F.sum("papers")).collect()
    _, years, counts = np.array(sorted(bin_stats), float).reshape(-1, 3).T
    centres = {k: _find_optimal_centres(years, counts, k) for k in k_values}
    while True:
        means = (
            _assign_nearest_cluster(histogram, centres)
            .groupBy("k", "cluster")
            .agg(_mean_year())
            .collect()
        )
        if all(
            abs(mean - centres[k][cluster]) <= CONVERGENCE_TOLERANCE
            for k, cluster, mean in means
        ):
            return centres
        for k, cluster, mean in means:
            centres[k][cluster] = mean


def _find_optimal_centres(years: np.ndarray, counts: np.ndarray, k: int) -> list[float]:
    """Split ascending ``years`` into ``k`` ranges with minimum total squared error and return their weighted means."""
    if len(years) <= k:
        return years.tolist()
    # Matrix entry [i, j] describes the range of years from index i to index j, inclusive.
    offsets = years[None, :] - years[:, None]
    sizes, sums, sums_of_squares = (
        np.cumsum(np.triu(counts * offsets**power), axis=1) for power in range(3)
    )
    squared_errors = np.where(
        offsets >= 0, sums_of_squares - sums**2 / np.maximum(sizes, 1), np.inf
    )

    min_costs = squared_errors[0]
    backpointers = [np.zeros(len(years), int)]
    for _ in range(k - 1):
        candidate_costs = np.append(np.inf, min_costs[:-1])[:, None] + squared_errors
        min_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))

    centres, end = [], len(years)
    for start_indices in reversed(backpointers):
        start = start_indices[end - 1]
        centres.append(float(np.average(years[start:end], weights=counts[start:end])))
        end = start
    return centres[::-1]
