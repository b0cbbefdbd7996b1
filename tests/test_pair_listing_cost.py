"""Test that only pairs involving duplicated sets are shuffled, since similar pairs can far outnumber the sets."""

from __future__ import annotations

from citeweave.operators.set_join import find_similar_rows
from citeweave.runtime import materialize
from tests.helpers import shuffles


def test_pairs_of_sets_without_duplicates_are_not_shuffled(spark):
    df = spark.range(200).selectExpr(
        "string(id) AS paper_id", "array(int(id % 199), 500, 501, 502) AS terms"
    )
    with shuffles(spark) as shuffle_metrics:
        similar_pairs = materialize(find_similar_rows(df, 0.7)).collect()
    ids = sorted(map(str, range(200)))
    assert sorted(row[:2] for row in similar_pairs) == [
        (a, b) for a in ids for b in ids if a < b
    ]
    assert max(count for count, _ in shuffle_metrics) < len(similar_pairs) / 10
