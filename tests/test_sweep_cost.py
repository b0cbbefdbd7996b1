"""Test that the threshold sweep filters out unknown papers as part of the title lookup joins."""

from __future__ import annotations

from citeweave.plans.discovery import discovery_threshold_sweep
from tests.helpers import shuffles, write_catalog


def test_citations_are_shuffled_once_for_deduplication_and_once_per_endpoint(
    spark, tmp_path
):
    papers = [(str(n), 2000, f"title{n}") for n in range(40)]
    edges = [(str(a), str(b)) for a in range(40) for b in range(a)]
    catalog_dir = write_catalog(
        tmp_path,
        papers=papers,
        citations=[*edges, ("0", "1"), ("0", "0"), ("0", "?"), ("0", None)],
    )
    with shuffles(spark) as shuffle_metrics:
        report = discovery_threshold_sweep(spark, catalog_dir).collect()
    assert {row.truth for row in report} == {len(edges)}
    assert sum(count >= len(edges) for count, _ in shuffle_metrics) == 3
