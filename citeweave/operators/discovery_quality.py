"""Evaluation of link discovery against the ground-truth citation graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.columns import total
from citeweave.functions.metrics import retrieval_scores
from citeweave.functions.pairs import nearest_centre, count_unordered_pairs, year_gap
from citeweave.operators.discovery import TitleRule
from citeweave.operators.joins import (
    attach_endpoints,
    lookup,
    union_all,
    union_with_source,
    fill_missing_keys,
)
from citeweave.operators.links import (
    symmetrize_pairs,
    distinct_pairs,
    is_valid_citation,
    undirected_links,
)
from citeweave.operators.set_join import count_similar_rows
from citeweave.operators.titles import explode_thresholds
from citeweave.runtime import materialize, materialize_measured

LINK_COUNTS = ("predicted", "truth", "hits")

# Maps each blocking rule to the columns on which two papers must match.
BLOCKING_RULES = {
    "all": (),
    "same_year": ("year",),
    "same_era": ("era",),
    "same_journal": ("journal",),
    "same_era_and_journal": ("era", "journal"),
}


def match_ground_truth(
    rule: TitleRule, titles: DataFrame, citations: DataFrame, directed: bool = True
) -> DataFrame:
    """Return one ``src, dst`` row per match between a predicted link row and a citation.

    Direction is ignored if ``directed`` is false. Each citation is checked directly, so the rule's links
    are never enumerated. A link between different years has two rows, one for each order of its pair.
    """
    ground_truth = (
        citations.select("src", "dst") if directed else symmetrize_pairs(citations)
    )
    matched = rule.explain(ground_truth, titles).filter("reason = 'found'")
    explode_expr = "explode(if(src_pub_year = dst_pub_year, array(1), array(1, 2)))"
    return matched.selectExpr("src", "dst", explode_expr).select("src", "dst")


def score_rule(
    rule: TitleRule, titles: DataFrame, citations: DataFrame, unique_ids: bool = True
) -> DataFrame:
    """Compute precision, recall and F1 for the rule's links, with one row per ``counting`` mode.

    'rows' deduplicates neither side: a link between different years counts twice, and duplicate
    or comment rows count as ground truth. 'distinct' counts each link and each valid citation once.
    Links are counted per pair of title groups and hits per citation, so neither is enumerated.
    If ``titles`` may contain duplicate ids, pass ``unique_ids=False``, which returns only 'rows'.
    """
    predicted = _similar_pair_counts(rule, titles, unique_ids).selectExpr(
        """stack(2, 'rows', 2 * pairs,
                    'distinct', if(pub_year_a = pub_year_b, 2, 1) * pairs) AS (counting, predicted)"""
    )
    citation_counts = _count_rows_per_pair(citations, "copies").withColumn(
        "real", is_valid_citation().cast("long")
    )
    explained = rule.explain(citation_counts, titles).withColumn(
        "found", (F.col("reason") == "found").cast("long")
    )
    truth_and_hits = explained.selectExpr(
        """stack(2, 'rows', copies, found * copies * if(src_pub_year = dst_pub_year, 1, 2),
                    'distinct', real, found) AS (counting, truth, hits)"""
    )
    partial_counts = [predicted, truth_and_hits]
    counting_modes = ["rows", "distinct"]
    if not unique_ids:
        # Duplicate ids cause join fan-out in the explained citations, so count the ground truth separately.
        ground_truth = citations.selectExpr("'rows' AS counting", "1L AS truth")
        partial_counts = [predicted, ground_truth, truth_and_hits.drop("truth")]
        counting_modes = ["rows"]
    counts = (
        union_all(partial_counts).groupBy("counting").agg(*_sum_columns(LINK_COUNTS))
    )
    return fill_missing_keys(counts, counting=counting_modes).withColumns(
        retrieval_scores()
    )


def threshold_sweep(
    titles: DataFrame, citations: DataFrame, threshold_tenths: Sequence[int]
) -> DataFrame:
    """Compute undirected precision, recall and F1 per distance threshold, with and without the era rule.

    Thresholds are given in tenths. A single join at the largest threshold produces a small overlap
    histogram from which all results are derived.
    """
    papers = TitleRule().clustered(titles)
    predicted_overlaps = count_similar_rows(
        papers, max(threshold_tenths) / 10, split_by=["cluster"]
    ).selectExpr(
        "shared", "combined", "cluster_a = cluster_b AS same_era", "pairs AS predicted"
    )
    citation_overlaps = attach_endpoints(distinct_pairs(citations), papers).selectExpr(
        "size(array_intersect(src_terms, dst_terms)) AS shared",
        "greatest(size(src_terms) + size(dst_terms) - shared, 1) AS combined",
        "src_cluster = dst_cluster AS same_era",
        "1L AS hits",
    )
    sums = _sum_columns(["predicted", "hits"])
    histogram, metrics = materialize_measured(
        union_all([predicted_overlaps, citation_overlaps])
        .groupBy("shared", "combined", "same_era")
        .agg(*sums),
        links=total("hits"),
    )
    counts = (
        explode_thresholds(histogram, threshold_tenths)
        .selectExpr(
            "*", "explode(if(same_era, array(false, true), array(false))) AS era_rule"
        )
        .groupBy("tenths", "era_rule")
        .agg(*sums)
    )
    return (
        fill_missing_keys(counts, tenths=threshold_tenths, era_rule=[False, True])
        .select(
            "tenths",
            "era_rule",
            "predicted",
            F.lit(metrics["links"]).cast("long").alias("truth"),
            "hits",
        )
        .withColumns(retrieval_scores())
    )


def summarize_miss_reasons(
    rule: TitleRule, titles: DataFrame, citations: DataFrame
) -> DataFrame:
    """Compute the count and share of distinct citations for each reason from :meth:`TitleRule.explain`."""
    counts = (
        rule.explain(citations.distinct(), titles)
        .groupBy("reason")
        .agg(F.count("*").alias("citation_count"))
    )
    global_window = Window.partitionBy()
    return counts.withColumn(
        "share", F.col("citation_count") / F.sum("citation_count").over(global_window)
    )


def blocking_quality(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute the count and share of candidate pairs and true links retained by each blocking rule."""
    blocking_keys = papers.select(
        "paper_id",
        F.col("pub_year").cast("long").alias("year"),
        nearest_centre("pub_year").alias("era"),
        F.lower("journal").alias("journal"),
    )
    report = (
        union_all(
            [
                _count_candidate_pairs(blocking_keys),
                _count_retained_links(
                    undirected_links(citations, papers), blocking_keys
                ),
            ]
        )
        .groupBy("rule")
        .agg(*_sum_columns(["candidate_pairs", "links_kept"]))
    )
    global_window = Window.partitionBy()
    return report.withColumns(
        {
            "pair_share": F.try_divide(
                "candidate_pairs", F.max("candidate_pairs").over(global_window)
            ),
            "link_share": F.try_divide(
                "links_kept", F.max("links_kept").over(global_window)
            ),
        }
    )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [total(name).alias(name) for name in names]


def _count_rows_per_pair(pairs: DataFrame, count_column: str) -> DataFrame:
    return pairs.groupBy("src", "dst").agg(F.count("*").alias(count_column))


def _similar_pair_counts(
    rule: TitleRule, titles: DataFrame, unique_ids: bool
) -> DataFrame:
    """Return partial counts (``pairs``) that sum to the number of unordered similar pairs within a cluster.

    Pairs with the same id on both sides are excluded from the total.
    """
    papers = rule.clustered(titles)
    pair_counts = count_similar_rows(
        papers, rule.max_distance, ["cluster"], ["pub_year"]
    )
    if unique_ids:
        return pair_counts
    duplicates = lookup(
        papers,
        papers.groupBy("paper_id").count().filter("count > 1"),
        "paper_id",
        "left_semi",
    )
    self_pair_counts = count_similar_rows(
        duplicates, rule.max_distance, ["cluster", "paper_id"], ["pub_year"]
    )
    return union_all(
        [pair_counts, self_pair_counts.withColumn("pairs", -F.col("pairs"))]
    )


def _count_candidate_pairs(blocking_keys: DataFrame) -> DataFrame:
    """Return ``rule, candidate_pairs`` per block, computed from block sizes without enumerating pairs."""
    key_counts = materialize(
        blocking_keys.groupBy("year", "era", "journal").agg(
            F.count("*").alias("papers")
        )
    )

    def compute_block_sizes(columns: Sequence[str]) -> DataFrame:
        return (
            key_counts.dropna(subset=["papers", *columns])
            .groupBy(*columns)
            .agg(F.sum("papers").alias("papers"))
        )

    pairs_in_block = count_unordered_pairs("papers")
    pair_counts = {
        rule: compute_block_sizes(columns).select(pairs_in_block)
        for rule, columns in BLOCKING_RULES.items()
    }
    prior_two_year_count = F.coalesce(
        F.sum("papers").over(Window.orderBy("year").rangeBetween(-2, -1)), F.lit(0)
    )
    pair_counts["within_two_years"] = compute_block_sizes(["year"]).select(
        pairs_in_block + F.col("papers") * prior_two_year_count
    )
    return union_with_source(
        "rule",
        **{
            rule: counts.toDF("candidate_pairs") for rule, counts in pair_counts.items()
        },
    )


def _count_retained_links(links: DataFrame, blocking_keys: DataFrame) -> DataFrame:
    conditions = {
        rule: F.expr(
            " AND ".join(["true", *(f"src_{name} = dst_{name}" for name in columns)])
        )
        for rule, columns in BLOCKING_RULES.items()
    }
    conditions["within_two_years"] = year_gap("src_year", "dst_year") <= 2
    return (
        attach_endpoints(links, blocking_keys)
        .agg(
            *(
                F.count_if(condition).alias(rule)
                for rule, condition in conditions.items()
            )
        )
        .unpivot([], list(conditions), "rule", "links_kept")
    )
