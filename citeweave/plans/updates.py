"""Batch and streaming queries that apply change logs to stored tables.

The streaming queries process all available data in the catalog directory, then stop and return their stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.jobs.classify import train_model
from citeweave.jobs.maintenance import LinkStore, PaperStore, WeightStore
from citeweave.jvm import Folder
from citeweave.operators.classifier import LinkModel
from citeweave.operators.comparison import PaperProfiles
from citeweave.operators.tfidf import TermHasher
from citeweave.runtime import releases_scratch, store_path
from citeweave.sources.catalog import Catalog
from citeweave.streaming.candidates import CandidateScores
from citeweave.streaming.citations import (
    CitationNetwork,
    DailyCitations,
    DiscoveryRecall,
)
from citeweave.streaming.papers import ReferenceArrivals, TitleMatches, WordStatistics


def merge_paper_changes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge paper upserts and deletes into the stored catalog and return the result."""
    catalog, paper_store = _load_catalog_and_store(spark, data_dir, store)
    paper_store.merge(catalog.paper_changes)
    return paper_store.papers()


def refresh_idf(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the stored abstract IDF weights from the paper changes and return the old and new values."""
    catalog, paper_store = _load_catalog_and_store(spark, data_dir, store)
    weights = WeightStore(
        paper_store,
        store_path(spark, store, "weights"),
        TermHasher(catalog.stop_words),
        ["abstract"],
    )
    old = (
        weights.refresh()
        .to_frame(spark)
        .selectExpr("bucket", "doc_freq AS old_doc_freq", "idf AS old_idf")
    )
    paper_store.merge(catalog.paper_changes)
    new = (
        weights.refresh()
        .to_frame(spark)
        .selectExpr("bucket", "doc_freq AS new_doc_freq", "idf AS new_idf")
    )
    return old.join(new, "bucket").select(
        "bucket", "old_doc_freq", "new_doc_freq", "old_idf", "new_idf"
    )


def refresh_discovered_links(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the stored discovery result from the paper changes and return the added and removed links."""
    catalog, paper_store = _load_catalog_and_store(spark, data_dir, store)
    link_store = LinkStore(paper_store, store_path(spark, store, "links"))
    link_store.refresh()
    paper_store.merge(catalog.paper_changes)
    return link_store.refresh()


@releases_scratch
def stream_score_candidates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score the stream of test pairs with a saved model, training one first if none exists."""
    catalog = Catalog(spark, data_dir)
    scores = CandidateScores(spark, store_path(spark, store, "scores"))
    profiles = PaperProfiles.fit(catalog.papers, catalog.stop_words)
    path = store_path(spark, store, "model")
    model_files = Folder(spark, path).names()
    model = (
        LinkModel.load(spark, path)
        if model_files
        else train_model(profiles, catalog.train_pairs, path)
    )
    scores.start(catalog.stream("test_pairs"), profiles, model).awaitTermination()
    return scores.read()


def stream_document_frequency(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update the word statistics for TF-IDF from the stream of papers."""
    catalog = Catalog(spark, data_dir)
    statistics = WordStatistics(spark, store_path(spark, store, "words"))
    statistics.start(catalog.stream("papers"), catalog.stop_words).awaitTermination()
    return statistics.read()


@releases_scratch
def stream_title_matches(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Match each upserted paper in the stream to catalog papers with a similar title."""
    catalog = Catalog(spark, data_dir)
    matches = TitleMatches(spark, store_path(spark, store, "matches"))
    matches.start(catalog.stream("paper_changes"), catalog.papers).awaitTermination()
    return matches.read()


def stream_citation_network(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply the stream of add and remove events to the stored citation network."""
    catalog = Catalog(spark, data_dir)
    network = CitationNetwork(spark, store_path(spark, store, "network"))
    network.start(
        catalog.stream("citation_changes"), catalog.citations
    ).awaitTermination()
    return network.read()


def stream_daily_citations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count added and removed citations per paper and day, handling late and duplicate events."""
    catalog = Catalog(spark, data_dir)
    daily_counts = DailyCitations(spark, store_path(spark, store, "days"))
    daily_counts.start(catalog.stream("citation_changes")).awaitTermination()
    return daily_counts.read()


def stream_reference_arrivals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Join the paper and citation streams to identify papers that need link prediction."""
    catalog = Catalog(spark, data_dir)
    arrivals = ReferenceArrivals(spark, store_path(spark, store, "arrivals"))
    arrivals.start(
        catalog.stream("paper_changes"), catalog.stream("citation_changes")
    ).awaitTermination()
    return arrivals.read()


@releases_scratch
def stream_discovery_recall(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the daily recall of the discovery rule on newly added citations."""
    catalog = Catalog(spark, data_dir)
    recall = DiscoveryRecall(spark, store_path(spark, store, "recall"))
    recall.start(catalog.stream("citation_changes"), catalog.papers).awaitTermination()
    return recall.read()


def _load_catalog_and_store(
    spark: SparkSession, data_dir: str, store: str | None
) -> tuple[Catalog, PaperStore]:
    catalog = Catalog(spark, data_dir)
    paper_store = PaperStore(spark, store_path(spark, store, "catalog"))
    paper_store.load(catalog.papers)
    return catalog, paper_store
