"""Build clean links from raw pairs, and label pairs from the ground-truth citation graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import flag
from citeweave.operators.joins import attach_endpoints, lookup


def is_comment() -> Column:
    """Return whether a citation row is a ``#`` comment line from the source text file."""
    return F.coalesce(F.col("src").startswith("#"), F.lit(False))


def is_valid_citation() -> Column:
    """Return whether a citation row has both ids and is not a comment."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull() & ~is_comment()


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each ``src, dst`` pair in both directions."""
    return pairs.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def filter_valid_pairs(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the ``src, dst`` rows whose ids differ and both exist in ``papers``, keeping duplicates."""
    return attach_endpoints(
        pairs.filter("src <> dst"), papers.select("paper_id"), "left_semi"
    ).select("src", "dst")


def directed_links(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` links between known papers, excluding self-loops."""
    return filter_valid_pairs(pairs, papers).distinct()


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate pairs regardless of direction, so that ``src < dst``."""
    return (
        pairs.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def undirected_links(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the distinct undirected links between known papers, with ``src < dst``."""
    return distinct_pairs(filter_valid_pairs(pairs, papers))


def positive_pairs(labeled_pairs: DataFrame) -> DataFrame:
    """Return the pairs labelled as linked, which are the part of the graph a predictor is allowed to use."""
    return labeled_pairs.filter("label = 1").select("src", "dst")


def unlisted(pairs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the pairs that do not appear in ``listed`` in either direction."""
    unmatched = lookup(
        _canonicalize_pairs(pairs),
        _canonicalize_pairs(listed).select("src", "dst"),
        ["src", "dst"],
        "left_anti",
    )
    return _swap_flagged_endpoints(unmatched).drop("_turned")


def label_from_truth(pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Add ``label`` (1 if either paper cites the other) and ``directed_label`` (1 if src cites dst).

    Every input row is returned exactly once. For evaluation only.
    """
    direction_flags = F.expr("bool_or(NOT _turned) AS _upward"), F.expr(
        "bool_or(_turned) AS _downward"
    )
    ground_truth = (
        _canonicalize_pairs(citations).groupBy("src", "dst").agg(*direction_flags)
    )
    return _swap_flagged_endpoints(
        lookup(_canonicalize_pairs(pairs), ground_truth, ["src", "dst"], "left")
    ).select(
        *pairs.columns,
        flag(F.col("_upward").isNotNull()).alias("label"),
        flag(F.expr("if(_turned, _downward, _upward)")).alias("directed_label"),
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Put the smaller id first so both directions share a join key, and flag swapped rows in ``_turned``."""
    return _swap_flagged_endpoints(
        pairs.withColumn("_turned", F.col("src") > F.col("dst"))
    )


def _swap_flagged_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"src": F.expr("if(_turned, dst, src)"), "dst": F.expr("if(_turned, src, dst)")}
    )
