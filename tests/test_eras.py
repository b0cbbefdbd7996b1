"""Tests for year clustering, checked against exhaustive search and the silhouette score definition."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from citeweave.operators import eras
from citeweave.plans import discovery
from tests.helpers import fetch_sql_rows


def make_years_df(spark, years):
    return spark.createDataFrame([(year,) for year in years], "pub_year int")


def test_year_clusters_converge(spark, catalog):
    papers = discovery.year_clusters(spark, catalog).toPandas()
    assert [(len(papers),)] == fetch_sql_rows(
        "SELECT count(pub_year) FROM papers", catalog
    )
    centres = papers.groupby("cluster").pub_year.mean().to_numpy()
    assert len(centres) == 3 and list(centres) == sorted(centres)
    assert papers.centre.to_numpy() == pytest.approx(centres[papers.cluster], abs=1e-6)
    assert (
        np.abs(papers.pub_year.to_numpy()[:, None] - centres).argmin(axis=1)
        == papers.cluster
    ).all()


def test_centres_minimize_squared_error(spark):
    years = np.sort(
        np.random.default_rng(4).choice(
            [1950, 1990, 1991, 1993, 1997, 1998, 2003, 2010], 60
        )
    )
    splits = (
        np.split(years, boundaries)
        for boundaries in combinations(np.flatnonzero(np.diff(years)) + 1, 3)
    )
    best = min(
        splits,
        key=lambda clusters: sum(cluster.var() * len(cluster) for cluster in clusters),
    )
    assert eras.fit_year_centres(
        make_years_df(spark, years.tolist()), 4
    ) == pytest.approx([cluster.mean() for cluster in best])


@pytest.mark.parametrize(
    ("years", "centres"),
    [([None], []), ([1999, 1999], [1999]), ([2001, None, 1993], [1993, 2001])],
)
def test_fewer_than_k_distinct_years_yield_one_cluster_per_year(spark, years, centres):
    papers = make_years_df(spark, years)
    assert eras.fit_year_centres(papers) == centres
    assert all(
        row.centre == row.pub_year
        for row in eras.assign_year_clusters(papers, centres).collect()
    )
    assert eras.compare_cluster_counts(papers, [2, 3]).count() == (
        2 if len(centres) == 2 else 0
    )


def test_large_histogram_centres_are_refined_beyond_initial_bins(spark):
    years = [start + offset for start in (0, 50_000, 90_000) for offset in range(1001)]
    assert eras.fit_year_centres(make_years_df(spark, years)) == pytest.approx(
        [500, 50_500, 90_500]
    )


def test_cluster_statistics_match_reference_formulas(spark, catalog):
    years = np.array(
        fetch_sql_rows(
            "SELECT pub_year FROM papers WHERE pub_year IS NOT NULL", catalog
        ),
        float,
    ).ravel()
    report = (
        discovery.choose_year_cluster_count(spark, catalog)
        .orderBy("k", "cluster")
        .collect()
    )
    assert [row[:2] for row in report] == [
        (k, cluster) for k in range(2, 7) for cluster in range(k)
    ]
    for row in report:
        same_k_rows = [other for other in report if other.k == row.k]
        clusters = [
            years[(years >= other.first_year) & (years <= other.last_year)]
            for other in same_k_rows
        ]
        assert sum(map(len, clusters)) == len(years)
        members = clusters.pop(row.cluster)
        scores = {}
        for year in set(members):
            intra_dist = ((members - year) ** 2).sum() / max(len(members) - 1, 1)
            inter_dist = min(((other - year) ** 2).mean() for other in clusters)
            scores[year] = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if len(members) > 1
                else 0
            )
        expected = (
            len(members),
            members.mean(),
            members.var() * len(members),
            np.mean([scores[year] for year in members]),
        )
        assert (
            row.paper_count,
            row.centre,
            row.squared_error,
            row.silhouette,
        ) == pytest.approx(expected)
