"""Link prediction from paper metadata alone, without using the ground-truth citation graph."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.authors import author_names
from citeweave.functions.pairs import (
    ERA_CENTRES,
    cited_paper,
    citing_paper,
    nearest_centre,
    same_cluster,
)
from citeweave.functions.sets import is_within_jaccard_distance
from citeweave.operators.graph.components import label_components
from citeweave.operators.joins import attach_endpoints, lookup, tiled_join
from citeweave.operators.set_join import SetIndex, find_matching_rows, similar_groups
from citeweave.operators.titles import MAX_DISTANCE, similar_titles
from citeweave.runtime import materialize, repartition_if_small


def drop_self_pairs(
    pairs: DataFrame, src_column: str = "src", dst_column: str = "dst"
) -> DataFrame:
    """Keep pairs whose ids are different and non-null."""
    return pairs.filter(F.col(src_column) != F.col(dst_column))


@dataclass(frozen=True)
class TitleRule:
    """A rule that links papers with similar titles in the same year cluster.

    The newer paper cites the older one; papers from the same year cite each other. ``titles`` is always
    the output of :func:`~citeweave.operators.titles.title_sets`.
    """

    centres: Sequence[float] = ERA_CENTRES
    max_distance: float = MAX_DISTANCE

    def clustered(self, titles: DataFrame) -> DataFrame:
        """Return ``paper_id, pub_year, terms`` and the year ``cluster``, which is null if the year is missing."""
        return titles.select(
            "paper_id",
            "pub_year",
            "terms",
            nearest_centre("pub_year", self.centres).alias("cluster"),
        )

    def decisions(self, titles: DataFrame) -> DataFrame:
        """Return similar pairs with known years in both orders, with clusters, ``prediction``, ``src`` and ``dst``."""
        return self._decide(
            similar_titles(titles.filter("pub_year IS NOT NULL"), self.max_distance)
        )

    def links(self, titles: DataFrame) -> DataFrame:
        """Return the positive :meth:`decisions`, blocking on cluster to avoid cross-cluster comparisons.

        Each pair is emitted in both orders, so a link between different years appears twice.
        """
        return self._decide(
            similar_titles(self.clustered(titles), self.max_distance, block=["cluster"])
        )

    def distinct_links(self, titles: DataFrame) -> DataFrame:
        """Return the distinct ``src, dst`` pairs of :meth:`links`. Paper ids must be unique."""
        return self.links(titles).filter("src = id_a").select("src", "dst")

    def links_touching(self, query_titles: DataFrame, titles: DataFrame) -> DataFrame:
        """Return the :meth:`distinct_links` with at least one endpoint in ``query_titles``."""
        query_index, corpus_index = (
            SetIndex(self.clustered(df), ["cluster"]) for df in (query_titles, titles)
        )
        pairs = drop_self_pairs(
            find_matching_rows(query_index, corpus_index, self.max_distance),
            "paper_id_a",
            "paper_id_b",
        )
        directed_pairs = pairs.selectExpr(
            """stack(2, paper_id_a, paper_id_b, pub_year_a >= pub_year_b,
                        paper_id_b, paper_id_a, pub_year_b >= pub_year_a) AS (src, dst, not_older)"""
        )
        return directed_pairs.filter("not_older").select("src", "dst").distinct()

    def explain(self, citations: DataFrame, titles: DataFrame) -> DataFrame:
        """Add ``reason``: 'found' if the rule predicts the citation, otherwise the first failed check.

        Each row is checked directly, without a similarity join. Both publication years are also added.
        """
        src_cluster, dst_cluster = (
            nearest_centre(f"{side}_pub_year", self.centres) for side in ("src", "dst")
        )
        reason = (
            F.when(F.expr("src_terms IS NULL OR dst_terms IS NULL"), "unknown_paper")
            .when(F.col("_cites_itself"), "self_citation")
            .when(F.expr("src_pub_year IS NULL OR dst_pub_year IS NULL"), "no_year")
            .when(
                ~is_within_jaccard_distance(
                    "src_terms", "dst_terms", self.max_distance
                ),
                "titles_differ",
            )
            .when(src_cluster != dst_cluster, "different_era")
            .when(F.expr("src_pub_year < dst_pub_year"), "cites_newer")
            .otherwise("found")
        )
        # Compare ids before the joins and assign clusters afterwards to avoid carrying either through the joins.
        flagged = citations.withColumn("_cites_itself", F.expr("src = dst"))
        joined = attach_endpoints(
            flagged, titles.select("paper_id", "pub_year", "terms"), "left"
        )
        return joined.select(
            *citations.columns, "src_pub_year", "dst_pub_year", reason.alias("reason")
        )

    def families(self, titles: DataFrame) -> DataFrame:
        """Group linked papers into connected components.

        Returns ``paper_id``, ``family`` (smallest id), ``family_size`` and ``origin`` (earliest paper).
        Papers with the same title and cluster are collapsed into a single graph node.
        """
        index = SetIndex(self.clustered(titles), ["cluster"])
        edges = similar_groups(index, self.max_distance).selectExpr(
            "group_a AS src", "group_b AS dst"
        )
        papers = materialize(
            label_components(index.members.withColumnRenamed("group", "node"), edges)
        )
        families = papers.groupBy("label").agg(
            F.min("paper_id").alias("family"),
            F.count("*").alias("family_size"),
            F.min_by("paper_id", F.struct("pub_year", "paper_id")).alias("origin"),
        )
        family_members = lookup(papers, families.filter("family_size > 1"), "label")
        return family_members.select("paper_id", "family", "family_size", "origin")

    def _decide(self, similar_pairs: DataFrame) -> DataFrame:
        symmetric_pairs = similar_pairs.selectExpr(
            "stack(2, id_a, id_b, year_a, year_b, id_b, id_a, year_b, year_a) AS (id_a, id_b, year_a, year_b)",
            "jaccard_distance",
        )
        cluster_a = nearest_centre("year_a", self.centres)
        cluster_b = nearest_centre("year_b", self.centres)
        return symmetric_pairs.select(
            "id_a",
            "id_b",
            "jaccard_distance",
            "year_a",
            "year_b",
            cluster_a.alias("cluster_a"),
            cluster_b.alias("cluster_b"),
            same_cluster(cluster_a, cluster_b).alias("prediction"),
            citing_paper("year_a", "year_b", "id_a", "id_b").alias("src"),
            cited_paper("year_a", "year_b", "id_a", "id_b").alias("dst"),
        )


def links_by_authors(papers: DataFrame, max_gap: int = 2) -> DataFrame:
    """Find pairs of papers that share an author and were published at most ``max_gap`` years apart.

    Returns ``src`` (newer), ``dst``, ``shared_authors`` and ``year_gap``. The year is part of the join
    key, so out-of-range pairs are never generated and the cost scales with the output size.
    """
    dated_papers = repartition_if_small(
        papers.filter("pub_year IS NOT NULL").select("paper_id", "pub_year", "authors")
    )
    paper_authors = materialize(
        dated_papers.select(
            "paper_id",
            F.col("pub_year").cast("long"),
            F.explode(author_names("authors")).alias("name"),
        )
    )
    lookback_keys = paper_authors.selectExpr(
        "*", f"explode(sequence(0, {max_gap})) AS year_gap"
    ).selectExpr(
        "paper_id AS src", "name", "pub_year - year_gap AS pub_year", "year_gap"
    )
    return (
        tiled_join(
            lookback_keys,
            paper_authors.withColumnRenamed("paper_id", "dst"),
            ["name", "pub_year"],
        )
        .filter("year_gap > 0 OR src < dst")
        .groupBy("src", "dst", "year_gap")
        .agg(F.count("*").alias("shared_authors"))
        .select("src", "dst", "shared_authors", "year_gap")
    )
