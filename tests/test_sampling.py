"""Test the size, uniformity and reproducibility of random splits and samples."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citeweave.jobs.challenge import build_challenge_sets
from citeweave.plans import pairs
from citeweave.plans.shared_sql import LINKED_PAIRS, LINKS
from tests.helpers import fetch_sql_rows


def shuffle_rows(df):
    return df.repartition(5).sortWithinPartitions(F.rand(3))


def get_pair_outcomes(rows):
    outcomes_by_pair = defaultdict(set)
    for row in rows:
        outcomes_by_pair[frozenset((row.src, row.dst))].add(row[-1])
    assert all(len(outcomes) == 1 for outcomes in outcomes_by_pair.values())
    return [outcomes.pop() for outcomes in outcomes_by_pair.values()]


def test_link_and_its_reverse_are_held_out_together(spark, catalog):
    links = pairs.hold_out_edges(spark, catalog).collect()
    assert sorted(row[:2] for row in links) == sorted(
        fetch_sql_rows(f"FROM {LINKS}", catalog)
    )
    holdout_flags = get_pair_outcomes(links)
    assert sum(holdout_flags) / len(holdout_flags) == pytest.approx(
        0.05, abs=1 / math.sqrt(len(holdout_flags))
    )


def test_non_edge_sample_matches_link_count_and_is_uniform(spark, catalog):
    linked_pairs = set(fetch_sql_rows(f"FROM {LINKED_PAIRS}", catalog))
    years = dict(fetch_sql_rows("SELECT paper_id, pub_year FROM papers", catalog))
    sampled_pairs = [
        tuple(row) for row in pairs.sample_non_edges(spark, catalog).collect()
    ]
    assert (
        len(set(sampled_pairs) - linked_pairs)
        == len(sampled_pairs)
        == len(linked_pairs)
    )
    assert all(src.encode() < dst.encode() for src, dst in sampled_pairs)

    def count_pairs_with_year(rows, year):
        return sum(year in (years[src], years[dst]) for src, dst in rows)

    total_pairs = math.comb(len(years), 2)
    for year, paper_count in Counter(years.values()).items():
        expected_fraction = (
            total_pairs
            - math.comb(len(years) - paper_count, 2)
            - count_pairs_with_year(linked_pairs, year)
        ) / (total_pairs - len(linked_pairs))
        assert count_pairs_with_year(sampled_pairs, year) / len(
            sampled_pairs
        ) == pytest.approx(expected_fraction, abs=3 / math.sqrt(len(sampled_pairs)))
