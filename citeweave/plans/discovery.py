"""Unsupervised link discovery and evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.pairs import ERA_CENTRES
from citeweave.operators import (
    discovery,
    discovery_quality,
    eras,
    evaluation,
    minhash,
    titles,
)
from citeweave.operators.discovery import TitleRule
from citeweave.operators.tfidf import TermHasher, tfidf
from citeweave.operators.titles import title_sets
from citeweave.runtime import releases_scratch
from citeweave.sources.catalog import Catalog


def year_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster papers into three eras using k-means on publication year, excluding null years."""
    papers = Catalog(spark, data_dir).papers.select("paper_id", "pub_year")
    return eras.assign_year_clusters(papers, eras.fit_year_centres(papers))


def fit_year_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three year clusters and return the centroid, year range and paper count of each."""
    clusters = year_clusters(spark, data_dir).groupBy("cluster", "centre")
    return clusters.agg(
        F.min("pub_year").alias("first_year"),
        F.max("pub_year").alias("last_year"),
        F.count("*").alias("paper_count"),
    )


def assign_year_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paper to the nearest predefined era centroid, excluding null years."""
    return eras.assign_year_clusters(
        Catalog(spark, data_dir).papers.select("paper_id", "pub_year"), ERA_CENTRES
    )


def choose_year_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year clusterings for k = 2 to 6 by squared error and silhouette score."""
    return eras.compare_cluster_counts(Catalog(spark, data_dir).papers, range(2, 7))


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 45-value MinHash signature per title for estimating title similarity."""
    vectorized = tfidf(
        Catalog(spark, data_dir).papers.select("paper_id", "title"),
        TermHasher(),
        ["title"],
    )
    return minhash.compute_signatures(vectorized, "title_weights")


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unordered paper pairs with a title Jaccard distance below 0.7."""
    return titles.similar_titles(title_sets(Catalog(spark, data_dir).papers)).drop(
        "year_a", "year_b"
    )


def similar_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar-title pairs by verifying MinHash candidates; a few matches may be missed."""
    pairs = titles.similar_titles(
        title_sets(Catalog(spark, data_dir).papers), method="minhash"
    )
    return pairs.select("id_a", "id_b", "jaccard_distance")


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full title similarity self-join, including self-pairs and both orderings of each pair."""
    return titles.self_join(title_sets(Catalog(spark, data_dir).papers))


def estimate_similar_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the title join's cardinality at distance thresholds from 0.5 to 0.8 without running the full join."""
    return titles.estimate_pair_counts(
        title_sets(Catalog(spark, data_dir).papers), range(5, 9)
    )


def nearest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's five nearest neighbours by title among papers from the same year or earlier."""
    return titles.nearest_titles(Catalog(spark, data_dir).papers)


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar-title pairs with their eras, link prediction and newer-to-older direction."""
    return TitleRule().decisions(title_sets(Catalog(spark, data_dir).papers))


def positive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar-title pairs predicted to be links."""
    return TitleRule().links(title_sets(Catalog(spark, data_dir).papers))


@releases_scratch
def discovered_link_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the predicted links and the earliest paper in each."""
    return TitleRule().families(title_sets(Catalog(spark, data_dir).papers))


def discover_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict citations between papers that share an author and were published at most two years apart."""
    return discovery.links_by_authors(Catalog(spark, data_dir).papers)


def match_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predicted links to ground-truth citations on ``(src, dst)``, keeping duplicates."""
    catalog = Catalog(spark, data_dir)
    return discovery_quality.match_ground_truth(
        TitleRule(), title_sets(catalog.papers), catalog.citations
    )


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for predicted links, ground-truth citations and true positives."""
    return (
        link_metrics(spark, data_dir)
        .filter("counting = 'rows'")
        .select(*discovery_quality.LINK_COUNTS)
    )


def link_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link discovery precision, recall and F1, with and without deduplication."""
    catalog = Catalog(spark, data_dir)
    return discovery_quality.score_rule(
        TitleRule(), title_sets(catalog.papers), catalog.citations
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the link discovery counts and scores into one row per metric for display or storage."""
    return evaluation.unpivot_metrics(link_metrics(spark, data_dir), ["counting"])


@releases_scratch
def discovery_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at distance thresholds from 0.1 to 0.7, with and without the era rule."""
    catalog = Catalog(spark, data_dir)
    return discovery_quality.threshold_sweep(
        title_sets(catalog.papers), catalog.citations, range(1, 8)
    )


def missed_citation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize false negatives by the first discovery condition that each citation fails."""
    catalog = Catalog(spark, data_dir)
    return discovery_quality.summarize_miss_reasons(
        TitleRule(), title_sets(catalog.papers), catalog.citations
    )


def blocking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocking rules by candidate pair count and recall of ground-truth links."""
    catalog = Catalog(spark, data_dir)
    return discovery_quality.blocking_quality(catalog.papers, catalog.citations)
