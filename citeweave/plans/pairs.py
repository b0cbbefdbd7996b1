"""Feature engineering, labelling, sampling and data quality queries for paper pairs."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions import authors
from citeweave.functions import pairs as pair_functions
from citeweave.jobs import challenge
from citeweave.operators import audit, comparison, discovery, joins, links, sampling
from citeweave.operators.classifier import assemble
from citeweave.operators.comparison import FEATURES, PaperProfiles
from citeweave.runtime import releases_scratch, store_path
from citeweave.sources.catalog import Catalog


def pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an order-sensitive ``pair_id`` key to each training pair."""
    return Catalog(spark, data_dir).train_pairs.withColumn(
        "pair_id", pair_functions.pair_key()
    )


def drop_self_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training pairs whose ``src`` and ``dst`` differ."""
    return discovery.drop_self_pairs(Catalog(spark, data_dir).train_pairs)


def attach_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join each test pair to the full records of both papers."""
    catalog = Catalog(spark, data_dir)
    return joins.attach_endpoints(catalog.test_pairs, catalog.papers)


def project_pair_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join each training pair to both papers' year and journal, pruning text columns from the scan."""
    catalog = Catalog(spark, data_dir)
    papers = catalog.papers.selectExpr("paper_id", "pub_year AS year", "journal")
    return joins.attach_endpoints(catalog.train_pairs, papers)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abstract, title, author and journal similarity features for the training and test pairs."""
    catalog = Catalog(spark, data_dir)
    pairs = joins.union_with_source(
        "fold", train=catalog.train_pairs, test=catalog.test_pairs
    )
    features = PaperProfiles.fit(catalog.papers, catalog.stop_words).compare(pairs)
    return features.select(
        "fold",
        "src",
        "dst",
        pair_functions.pair_key().alias("pair_id"),
        "label",
        *FEATURES,
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each pair's feature vector and expand it into columns ``x0`` to ``x3``."""
    assembled = assemble(pair_features(spark, data_dir)).withColumn(
        "slots", vector_to_array("features")
    )
    feature_exprs = (f"slots[{index}] AS x{index}" for index in range(len(FEATURES)))
    return assembled.selectExpr("fold", "pair_id", "label", *feature_exprs)


def text_dot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unnormalised abstract and title dot products for each training pair."""
    catalog = Catalog(spark, data_dir)
    features = PaperProfiles.fit(catalog.papers, catalog.stop_words).compare(
        catalog.train_pairs
    )
    return features.select("src", "dst", "abstract_dot", "title_dot")


def pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title and abstract cosine similarity per distinct training pair, avoiding bias towards long texts."""
    catalog = Catalog(spark, data_dir)
    profiles = PaperProfiles.fit(catalog.papers, catalog.stop_words)
    return profiles.cosines(catalog.train_pairs.select("src", "dst").distinct())


def same_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training pairs whose papers share an author entry, ignoring case."""
    pairs = _training_pairs_with_value(
        Catalog(spark, data_dir), authors.author_entries(F.lower("authors"))
    )
    return pairs.select(
        "src", "dst", authors.same_author("src_value", "dst_value").alias("same_author")
    )


def same_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training pairs whose papers were published in the same journal, ignoring case."""
    pairs = _training_pairs_with_value(Catalog(spark, data_dir), F.lower("journal"))
    return pairs.select(
        "src",
        "dst",
        pair_functions.same_journal("src_value", "dst_value").alias("same_journal"),
    )


def same_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training pairs whose papers belong to the same predefined era."""
    pairs = _training_pairs_with_value(
        Catalog(spark, data_dir), pair_functions.nearest_centre("pub_year")
    )
    return pairs.select(
        "src",
        "dst",
        pair_functions.same_cluster("src_value", "dst_value").alias("same_cluster"),
    )


def shared_author_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared authors of each training pair, before and after name normalisation."""
    catalog = Catalog(spark, data_dir)
    return comparison.with_shared_authors(catalog.train_pairs, catalog.papers)


def year_gap_and_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's publication years, year gap and inferred citation direction."""
    catalog = Catalog(spark, data_dir)
    return comparison.with_citation_direction(catalog.test_pairs, catalog.papers)


def year_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference in publication year for each test pair."""
    return year_gap_and_direction(spark, data_dir).select("src", "dst", "year_gap")


def citing_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred citing (newer) paper of each test pair."""
    return year_gap_and_direction(spark, data_dir).select("src", "dst", "citing")


def cited_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred cited (older) paper of each test pair."""
    return year_gap_and_direction(spark, data_dir).select("src", "dst", "cited")


def label_from_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the test pairs from ground-truth citations for evaluating predictions."""
    catalog = Catalog(spark, data_dir)
    return links.label_from_truth(catalog.test_pairs, catalog.citations)


def split_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the labelled pairs 70/30 into training and validation sets."""
    return sampling.split_pairs(Catalog(spark, data_dir).train_pairs)


def hold_out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ground-truth links, flagging a random 5% as held-out test positives."""
    catalog = Catalog(spark, data_dir)
    return sampling.hold_out_edges(
        links.directed_links(catalog.citations, catalog.papers)
    )


@releases_scratch
def sample_non_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample random unlinked pairs as negative examples, one per linked pair."""
    catalog = Catalog(spark, data_dir)
    return sampling.sample_non_edges(catalog.papers, catalog.citations)


@releases_scratch
def build_challenge_sets(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write balanced training and test files from the full citation graph and return their pairs."""
    catalog = Catalog(spark, data_dir)
    return challenge.build_challenge_sets(
        catalog.papers, catalog.citations, store_path(spark, store, "challenge")
    )


def audit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pair and citation rows that the jobs would silently drop, duplicate, mislabel or leak into the test set."""
    catalog = Catalog(spark, data_dir)
    return audit.audit_pairs(
        catalog.papers, catalog.train_pairs, catalog.test_pairs, catalog.citations
    )


def audit_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers with missing fields or uncleaned abstracts by publication year."""
    catalog = Catalog(spark, data_dir)
    return audit.audit_papers(catalog.papers, catalog.stop_words)


def _training_pairs_with_value(catalog: Catalog, value: Column) -> DataFrame:
    return joins.attach_endpoints(
        catalog.train_pairs, catalog.papers.select("paper_id", value.alias("value"))
    )
