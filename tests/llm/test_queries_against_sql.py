"""Tests that corpus queries with a DuckDB SQL equivalent match it in column names, types and rows."""

from __future__ import annotations

import pytest

from citeweave.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, only_scalable_plans

QUERY_SQL_CASES = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.deduplicated_lines: queries_sql.KEPT_LINES,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.deduplicated_passages: queries_sql.KEPT_WORDS,
}


@pytest.mark.parametrize("query", QUERY_SQL_CASES)
@pytest.mark.parametrize("corpus", ["medium_catalog", "odd_corpus"], indirect=True)
def test_query_matches_reference_sql(spark, corpus, query):
    with only_scalable_plans():
        assert_matches_sql(query(spark, corpus), QUERY_SQL_CASES[query], corpus)
