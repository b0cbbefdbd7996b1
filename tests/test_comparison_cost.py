"""Tests that the paper profile shuffled with each pair stays compact."""

from __future__ import annotations

from citeweave.operators.comparison import PaperProfiles
from citeweave.runtime import materialize
from citeweave.sources.catalog import PAIR_SCHEMA, PAPER_SCHEMA
from tests.helpers import shuffles


def test_encoded_abstract_uses_under_two_bytes_per_word(spark):
    # Synthetic abstracts with 60 distinct words each.
    abstract_expr = "concat_ws(' ', transform(sequence(1, 60), word -> 'w' || (id * 60 + word))) AS abstract"
    empty_exprs = (f"'' AS {name}" for name in ("title", "authors", "journal"))
    papers = spark.range(50).selectExpr(
        "string(id) AS paper_id", "2000 AS pub_year", abstract_expr, *empty_exprs
    )
    assert all(
        50 < len(row.abstract) < 120
        for row in PaperProfiles.fit(papers, ()).table.collect()
    )


def test_authors_are_shuffled_as_one_string_and_matched_per_entry(spark):
    # Synthetic author strings mapped to their expected parsed entries.
    many_authors = [f"a{i}" for i in range(100)]
    author_cases = {
        ",".join(many_authors): many_authors,
        "A7,": ["a7"],
        " a7": [" a7"],
        ",b": ["", "b"],
        "": [""],
        ",,": [],
        None: [],
    }
    entries = {str(i): set(names) for i, names in enumerate(author_cases.values())}
    rows = [
        (paper_id, 2000, "", authors, "", "")
        for paper_id, authors in zip(entries, author_cases)
    ]
    profiles = PaperProfiles.fit(spark.createDataFrame(rows, PAPER_SCHEMA), ())
    pairs = [(src, dst) for src in entries for dst in entries] + [("0", "1")] * 200
    with shuffles(spark) as shuffle_metrics:
        features_df = materialize(
            profiles.compare(spark.createDataFrame(pairs, PAIR_SCHEMA))
        )
    expected = [
        (src, dst, int(bool(entries[src] & entries[dst]))) for src, dst in pairs
    ]
    assert sorted(features_df.select("src", "dst", "same_author").collect()) == sorted(
        expected
    )
    assert max(size for _, size in shuffle_metrics) < 600 * len(pairs)
