"""Author-level citation features and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.authors import author_names
from citeweave.operators.joins import attach_endpoints, lookup
from citeweave.runtime import materialize, repartition_if_small, task_count


def link_history(
    pairs: DataFrame, known_links: DataFrame, papers: DataFrame
) -> DataFrame:
    """Count known citations from the source's authors to the target's authors for each distinct pair.

    Across all (citing author, cited author) combinations, ``history_sum`` is the total link count,
    ``history_max`` is the maximum and ``name_pairs`` counts the combinations with at least one link.
    """
    author_lookup = _build_author_lookup(papers)

    def explode_author_pairs(df: DataFrame) -> DataFrame:
        exploded = _with_author_names(df, author_lookup).selectExpr(
            "src", "dst", "dst_names", "explode_outer(src_names) AS citing"
        )
        # Repartition by citing author before the second explode to avoid skew when both author lists are long.
        repartitioned = exploded.repartition(
            task_count(df.sparkSession), "src", "dst", "citing"
        )
        return repartitioned.select(
            "src", "dst", "citing", F.explode_outer("dst_names").alias("cited")
        )

    history = (
        explode_author_pairs(known_links)
        .dropna()
        .groupBy("citing", "cited")
        .agg(F.count("*").alias("links"))
    )
    # Force a sort-merge join: Spark's size estimate ignores both explodes, so it could wrongly choose a broadcast.
    return (
        lookup(
            explode_author_pairs(pairs),
            history.hint("merge"),
            ["citing", "cited"],
            "left",
        )
        .groupBy("src", "dst")
        .agg(
            F.sum("links").alias("history_sum"),
            F.max("links").alias("history_max"),
            F.count("links").alias("name_pairs"),
        )
        .fillna(0)
    )


def citation_profiles(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute paper, citation and self-citation counts and the h-index for each ``author``."""
    author_lookup = _build_author_lookup(papers)
    links = materialize(
        _with_author_names(citations, author_lookup).select(
            F.col("dst").alias("paper_id"),
            F.array_intersect("src_names", "dst_names").alias("on_both"),
        )
    )
    self_citations = (
        links.select(F.explode("on_both").alias("author"))
        .groupBy("author")
        .agg(F.count("*").alias("self_citations"))
    )

    # Pre-aggregate papers by citation count to keep each author's window partition small.
    citation_counts = links.groupBy("paper_id").agg(F.count("*").alias("cited"))
    author_window = Window.partitionBy("author").orderBy(F.desc("cited"))
    profiles = (
        author_lookup.join(citation_counts, "paper_id", "left")
        .select(
            F.explode("names").alias("author"),
            F.coalesce("cited", F.lit(0)).alias("cited"),
        )
        .groupBy("author", "cited")
        .agg(F.count("*").alias("papers"))
        .withColumn("papers_cited_as_often", F.sum("papers").over(author_window))
        .groupBy("author")
        .agg(
            F.sum("papers").alias("paper_count"),
            F.sum(F.col("papers") * F.col("cited")).alias("citation_count"),
            F.max(F.least("cited", "papers_cited_as_often")).alias("h_index"),
        )
    )
    report = profiles.join(self_citations, "author", "left").fillna(0)
    return report.select(
        "author", "paper_count", "citation_count", "self_citations", "h_index"
    )


def _build_author_lookup(papers: DataFrame) -> DataFrame:
    authors = repartition_if_small(papers.select("paper_id", "authors"))
    return materialize(
        authors.select("paper_id", author_names("authors").alias("names"))
    )


def _with_author_names(pairs: DataFrame, author_lookup: DataFrame) -> DataFrame:
    """Add ``src_names`` and ``dst_names`` to deduplicated pairs, dropping self-pairs and unknown papers."""
    return attach_endpoints(
        repartition_if_small(
            pairs.select("src", "dst").filter("src <> dst").distinct()
        ),
        author_lookup,
    )
