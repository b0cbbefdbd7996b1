"""Test that only the columns needed for scoring are shuffled into the join on the cited paper."""

from __future__ import annotations

from citeweave.operators.discovery import TitleRule
from citeweave.operators.discovery_quality import score_rule
from citeweave.runtime import materialize
from citeweave.sources.catalog import PAIR_SCHEMA
from tests.helpers import shuffles


def test_citing_id_is_dropped_after_joining_citing_paper(spark):
    # Synthetic IDs. The citing IDs are long enough to measurably affect shuffle size.
    citing_ids = [f"{number:01000}" for number in range(10)]
    cited_ids = [str(number) for number in range(10)]
    papers = [(paper_id, 2002, [1, 2]) for paper_id in citing_ids] + [
        (paper_id, 2001, [1, 2]) for paper_id in cited_ids
    ]
    titles = spark.createDataFrame(
        papers, "paper_id string, pub_year int, terms array<int>"
    )
    citations = spark.createDataFrame(
        [(src, dst) for src in citing_ids for dst in cited_ids], PAIR_SCHEMA
    )
    with shuffles(spark) as shuffle_metrics:
        scores = materialize(score_rule(TitleRule(), titles, citations)).collect()
    assert sorted(row[:4] for row in scores) == [
        ("distinct", 280, 100, 100),
        ("rows", 380, 100, 200),
    ]
    assert sum(size > 100 * 1000 for _, size in shuffle_metrics) <= 2
