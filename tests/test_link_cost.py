"""Test that pairs are matched in either direction without duplicating rows in the shuffle."""

from __future__ import annotations

from collections import Counter

from citeweave.operators.links import label_from_truth, unlisted
from citeweave.runtime import materialize
from citeweave.sources.catalog import PAIR_SCHEMA
from tests.helpers import shuffles


def test_undirected_matching_does_not_duplicate_shuffle_rows(spark):
    citation_rows = [(str(n), str(n + 1)) for n in range(200)] + [
        ("2", "1"),
        ("x", "x"),
        ("y", None),
    ]
    candidate_rows = [
        ("9", "10"),
        ("10", "9"),
        ("10", "9"),
        ("1", "2"),
        ("2", "1"),
        ("7", "3"),
        ("x", "x"),
        ("y", "y"),
    ]
    candidate_rows += [("y", None), (None, "x")]
    pairs, citations = (
        materialize(spark.createDataFrame(rows, PAIR_SCHEMA))
        for rows in (candidate_rows, citation_rows)
    )
    with shuffles(spark) as shuffle_metrics:
        labeled_rows, unmatched_rows = (
            materialize(operator(pairs, citations)).collect()
            for operator in (label_from_truth, unlisted)
        )

    true_links = {pair for pair in citation_rows if None not in pair}
    expected = [
        (
            *pair,
            int(pair in true_links or pair[::-1] in true_links),
            int(pair in true_links),
        )
        for pair in candidate_rows
    ]
    assert Counter(labeled_rows) == Counter(expected)
    assert Counter(unmatched_rows) == Counter(row[:2] for row in expected if not row[2])
    assert max(count for count, _ in shuffle_metrics) <= len(citation_rows)
