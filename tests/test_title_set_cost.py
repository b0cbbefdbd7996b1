"""Test that title term sets stay compact, since they are shuffled with every join key and citation."""

from __future__ import annotations

import pytest

from citeweave.operators.titles import title_sets


@pytest.mark.parametrize(("buckets", "width"), [(1000, 2), (1 << 16, 4)])
def test_terms_use_narrowest_integer_type_for_bucket_count(spark, buckets, width):
    papers_df = spark.range(3).selectExpr(
        "string(id) AS paper_id", "2000 AS pub_year", "'word' || id AS title"
    )
    terms = title_sets(papers_df, buckets=buckets).toArrow()["terms"]
    assert sorted(terms.to_pylist()) == [[buckets - 3], [buckets - 2], [buckets - 1]]
    assert terms.type.value_type.byte_width == width
