"""Tests comparing iterative and approximate graph algorithms with brute force on catalogs and pathological graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from citeweave.operators.graph import influence
from citeweave.plans import network, network_sql, pairs_sql
from citeweave.plans.shared_sql import KNOWN_LINKS, LINKED_PAIRS, LINKS
from citeweave.sources.catalog import PAIR_SCHEMA
from tests.helpers import assert_matches_sql, fetch_sql_rows, write_catalog


def write_graph_catalog(folder, links, isolated_papers=()):
    links = [(str(src), str(dst)) for src, dst in links]
    ids = sorted({paper for link in links for paper in link} | set(isolated_papers))
    return write_catalog(folder, papers=[(paper,) for paper in ids], citations=links)


def read_papers_and_links(folder):
    return [
        row[0] for row in fetch_sql_rows("SELECT paper_id FROM papers", folder)
    ], fetch_sql_rows(f"FROM {LINKS}", folder)


def test_connected_components_of_long_chain_and_star(spark, tmp_path):
    links = [
        *pairwise(range(10_000, 15_000)),
        *((leaf, 29_999) for leaf in range(20_000, 22_000)),
    ]
    result = network.citation_components(
        spark, write_graph_catalog(tmp_path, links, ["alone"])
    )
    sizes = result.groupBy("component", "component_size").count()
    assert sorted(sizes.collect()) == [
        ("10000", 5000, 5000),
        ("20000", 2001, 2001),
        ("alone", 1, 1),
    ]


def test_long_cycle_forms_one_group_excluding_acyclic_tails(spark, tmp_path):
    links = [*pairwise(range(10_000, 13_000)), (12_499, 10_500)]
    groups = (
        network.citation_cycles(spark, write_graph_catalog(tmp_path, links))
        .groupBy("group_id", "group_size")
        .count()
    )
    assert groups.collect() == [("10500", 2000, 2000)]


def test_chained_small_cycles_form_separate_groups(spark, tmp_path):
    folder = write_graph_catalog(
        tmp_path,
        [*pairwise(range(150)), *((start + 2, start) for start in range(0, 150, 3))],
    )
    assert_matches_sql(
        network.citation_cycles(spark, folder), network_sql.CYCLES, folder
    )


def test_highly_cited_papers_count_toward_coupling_without_generating_pairs(
    spark, tmp_path
):
    links = [(paper, hub) for paper in range(60_000) for hub in ("x", "y")] + [
        (1, "z"),
        (2, "z"),
    ]
    coupling_df = network.bibliographic_coupling(
        spark, write_graph_catalog(tmp_path, links)
    )
    assert coupling_df.collect() == [("1", "2", 3, 1.0, False)]


def assert_pagerank_within_tolerance(spark, catalog):
    papers, links = read_papers_and_links(catalog)
    index = {paper: i for i, paper in enumerate(papers)}
    src, dst = np.array([(index[a], index[b]) for a, b in links]).T
    out_degree = np.bincount(src, minlength=len(papers))
    expected = np.full(len(papers), 1 / len(papers))
    for _ in range(300):
        contributions = np.bincount(
            dst, expected[src] / out_degree[src], len(papers)
        ) + expected[out_degree == 0].sum() / len(papers)
        expected = 0.15 / len(papers) + 0.85 * contributions
    scores = dict(network.citation_pagerank(spark, catalog).collect())
    assert scores == pytest.approx(dict(zip(papers, expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_is_within_tolerance(spark, catalog):
    assert_pagerank_within_tolerance(spark, catalog)


def test_pagerank_stays_accurate_as_edges_are_pruned(spark, tmp_path):
    """Rank propagates from a hub along a chain into a two-node cycle with no outgoing edges."""
    links = [*((leaf, 0) for leaf in range(100, 600)), *pairwise(range(20)), (19, 18)]
    assert_pagerank_within_tolerance(
        spark, write_graph_catalog(tmp_path, links, ["alone"])
    )


def test_reach_estimates_are_within_tolerance(spark, catalog):
    papers, links = read_papers_and_links(catalog)
    citing_papers = defaultdict(set)
    for src, dst in links:
        citing_papers[dst].add(src)
    report = network.approx_citation_reach(spark, catalog).collect()
    assert sorted(row.paper_id for row in report) == sorted(papers)
    within_tolerance = []
    for paper, in_degree, estimate in report:
        reachable = {paper}
        for _ in range(3):
            reachable = reachable.union(*(citing_papers[node] for node in reachable))
        exact_reach = len(reachable) - 1
        assert in_degree == len(citing_papers[paper]) <= estimate
        assert abs(estimate - exact_reach) <= (
            max(exact_reach / 2, 2) if in_degree else 0
        )
        within_tolerance += [
            abs(estimate - exact_reach) <= max(exact_reach / 10, 1)
        ] * bool(in_degree)
    assert np.mean(within_tolerance) >= 0.95


def assert_heavy_hitters(report, counts, num_counters):
    error_bound = counts.total() / num_counters
    assert {dst for dst, count in counts.items() if count > 2 * error_bound} <= {
        row.dst for row in report
    }
    for dst, estimate, total in report:
        assert (
            total == counts.total()
            and counts[dst] > error_bound
            and abs(counts[dst] - estimate) <= error_bound / 2
        )


def test_most_cited_papers(spark, catalog):
    rows = fetch_sql_rows(
        "SELECT dst FROM citations WHERE dst IS NOT NULL AND coalesce(src, '') NOT LIKE '#%'",
        catalog,
    )
    assert_heavy_hitters(
        network.approx_most_cited(spark, catalog).collect(),
        Counter(row[0] for row in rows),
        10_000,
    )


def test_heavy_hitters_when_sketch_capacity_is_exceeded(spark):
    rng = random.Random(2)
    cited_ids = [str(int(rng.paretovariate(0.3))) for _ in range(20_000)]
    report = influence.most_cited(
        spark.createDataFrame([("a", dst) for dst in cited_ids], PAIR_SCHEMA), 50
    ).collect()
    assert_heavy_hitters(report, Counter(cited_ids), 50)


def validate_and_compute_modularity(spark, folder):
    rows = network.citation_communities(spark, folder).collect()
    community = {row.paper_id: row.community for row in rows}
    assert sorted(row.paper_id for row in rows) == sorted(
        read_papers_and_links(folder)[0]
    )
    links = fetch_sql_rows(f"FROM {LINKED_PAIRS}", folder)
    degree = Counter(paper for link in links for paper in link)
    internal_degree = Counter(
        paper for a, b in links if community[a] == community[b] for paper in (a, b)
    )
    sizes = Counter(community.values())
    volumes = Counter(community[paper] for paper in degree.elements())
    for paper, community_id, *counts in rows:
        assert counts == [sizes[community_id], degree[paper], internal_degree[paper]]
        assert community[community_id] == community_id <= paper and (
            degree[paper] or sizes[community_id] == 1
        )
    return internal_degree.total() / degree.total() - sum(
        (volume / degree.total()) ** 2 for volume in volumes.values()
    )


def test_communities_have_high_modularity(spark, medium_catalog):
    assert validate_and_compute_modularity(spark, medium_catalog) >= 0.6


def test_communities_recover_planted_cliques(spark, tmp_path):
    cliques = [
        link
        for start in range(0, 60, 10)
        for link in combinations(range(start, start + 10), 2)
    ]
    folder = write_graph_catalog(
        tmp_path, [*cliques, (0, 10), (11, 20), (21, 30)], ["alone"]
    )
    assert validate_and_compute_modularity(spark, folder) == pytest.approx(
        270 / 273 - 1 / 6, abs=1e-3
    )


def test_embeddings_have_high_auc_on_held_out_links(spark, medium_catalog):
    rows = network.paper_embeddings(spark, medium_catalog).collect()
    known_links = {
        frozenset(link)
        for link in fetch_sql_rows(f"FROM {KNOWN_LINKS}", medium_catalog)
    }
    assert {row.paper_id: row.neighbours for row in rows} == Counter(
        paper for link in known_links for paper in link
    )
    embeddings = {row.paper_id: np.array(row.embedding) for row in rows}
    assert all(
        len(vector) == 32 and vector @ vector == pytest.approx(1)
        for vector in embeddings.values()
    )

    test_pairs = [
        row
        for row in fetch_sql_rows(pairs_sql.TRUE_LABELS, medium_catalog)
        if len(embeddings.keys() & row[:2]) == 2
    ]
    ranks = pd.Series(
        [embeddings[src] @ embeddings[dst] for src, dst, *_ in test_pairs]
    ).rank()
    is_linked = np.array([label == 1 for _, _, label, _ in test_pairs])
    assert (ranks[is_linked].mean() - (is_linked.sum() + 1) / 2) / (
        ~is_linked
    ).sum() >= 0.85
