"""Test that rankings are joined to papers on group ID rather than on the full set of title terms."""

from __future__ import annotations

from citeweave.operators.titles import nearest_titles
from tests.helpers import get_physical_plan, settings


def test_ranking_join_does_not_shuffle_on_term_sets(spark):
    # Synthetic titles: ten duplicates, plus five pairs that differ by one word.
    title_expr = "if(id < 20, 'erratum', concat('a', id div 2, ' b', id div 2, ' c', id)) AS title"
    papers = spark.range(10, 30).selectExpr(
        "string(id) AS paper_id", "2000 AS pub_year", title_expr
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        nearest_df = nearest_titles(papers, k=1)
        exchanges = [
            line
            for line in get_physical_plan(nearest_df).splitlines()
            if "Exchange hashpartitioning" in line
        ]
        neighbour_pairs = sorted(
            (int(row.paper_id), int(row.neighbour_id)) for row in nearest_df.collect()
        )
    assert neighbour_pairs == [(n, 10 if 10 < n < 20 else n ^ 1) for n in range(10, 30)]
    assert exchanges and not any("terms" in line for line in exchanges)
