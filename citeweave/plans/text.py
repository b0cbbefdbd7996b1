"""Queries for tokenization, TF-IDF vectors and vocabulary statistics over titles and abstracts."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions import text
from citeweave.operators import comparison, vocabulary
from citeweave.operators.tfidf import (
    BUCKETS,
    TEXT_FIELDS,
    TermHasher,
    TextWeights,
    tfidf,
    explode_vectors,
)
from citeweave.runtime import store_path
from citeweave.sources.catalog import Catalog

COARSE_BUCKETS = 10
VECTOR_SIZES = (10, 1000, 1 << 18, 1 << 24)


def normalize_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the title, authors and journal of each paper."""
    return comparison.normalize_papers(Catalog(spark, data_dir).papers)


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null titles and abstracts with empty strings."""
    return Catalog(spark, data_dir).papers.withColumns(
        {field: text.fill_missing(field) for field in TEXT_FIELDS}
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title and abstract token with its position."""
    return vocabulary.field_tokens(Catalog(spark, data_dir).papers)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words and reindex the remaining tokens."""
    catalog = Catalog(spark, data_dir)
    return vocabulary.field_tokens(catalog.papers, catalog.stop_words)


def paper_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token with its hash bucket and a stop word flag."""
    catalog = Catalog(spark, data_dir)
    tokens = vocabulary.field_tokens(catalog.papers)
    flagged_tokens = tokens.withColumn(
        "is_stop_word", text.is_in_word_list(F.col("token"), catalog.stop_words)
    )
    return vocabulary.with_bucket(flagged_tokens, BUCKETS)


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per hash bucket for each title and abstract, excluding stop words."""
    catalog = Catalog(spark, data_dir)
    return explode_vectors(
        TermHasher(catalog.stop_words).count(catalog.papers, TEXT_FIELDS), ["paper_id"]
    )


def fit_idf(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit and save the inverse document frequencies of all title and abstract buckets."""
    return _get_saved_weights(Catalog(spark, data_dir), store).to_frame(spark)


def apply_idf(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply saved and reloaded IDF weights to the catalog's term counts."""
    catalog = Catalog(spark, data_dir)
    return explode_vectors(
        _get_saved_weights(catalog, store).vectorize(catalog.papers), ["paper_id"]
    )


def tfidf_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title and abstract TF-IDF vectors used for classification, excluding stop words."""
    catalog = Catalog(spark, data_dir)
    vectorized = tfidf(
        catalog.papers.select("paper_id", *TEXT_FIELDS), TermHasher(catalog.stop_words)
    )
    return explode_vectors(vectorized, ["paper_id"])


def tfidf_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the title TF-IDF vectors used for link discovery, including stop words."""
    vectorized = tfidf(
        Catalog(spark, data_dir).papers.select("paper_id", "title"),
        TermHasher(),
        ["title"],
    )
    return explode_vectors(vectorized, ["paper_id"], ["title"]).drop("field")


def coarse_abstract_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abstract as a dense TF-IDF vector of ten buckets, ``w0`` to ``w9``."""
    catalog = Catalog(spark, data_dir)
    hasher = TermHasher(catalog.stop_words, COARSE_BUCKETS)
    vectorized = tfidf(
        catalog.papers.select("paper_id", "abstract"), hasher, ["abstract"]
    )
    dense = vectorized.select(
        "paper_id", vector_to_array("abstract_weights").alias("weights")
    )
    return dense.selectExpr(
        "paper_id",
        *(f"weights[{bucket}] AS w{bucket}" for bucket in range(COARSE_BUCKETS)),
    )


def vectorize_new_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize all upserted papers with the catalog's frozen IDF weights to stay compatible with an existing model."""
    catalog = Catalog(spark, data_dir)
    weights = TextWeights.fit(catalog.papers, TermHasher(catalog.stop_words))
    upserts = (
        catalog.paper_changes.filter("op = 'upsert'")
        .select("change_id", "paper_id", *TEXT_FIELDS)
        .distinct()
    )
    entries = explode_vectors(weights.vectorize(upserts), ["change_id", "paper_id"])
    return entries.select("change_id", "field", "bucket", "paper_id", "weight")


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions between distinct words at several vector sizes, to help choose a size.

    The largest size only shows the residual collisions in the limit; text weights support at most ``MAX_BUCKETS``.
    """
    catalog = Catalog(spark, data_dir)
    return vocabulary.hash_collisions(catalog.papers, catalog.stop_words, VECTOR_SIZES)


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of abstract words and author names."""
    catalog = Catalog(spark, data_dir)
    return vocabulary.vocabulary_growth(catalog.papers, catalog.stop_words)


def _get_saved_weights(catalog: Catalog, store: str | None) -> TextWeights:
    path = store_path(catalog.spark, store, "weights")
    TextWeights.fit(catalog.papers, TermHasher(catalog.stop_words)).save(
        catalog.spark, path
    )
    return TextWeights.load(catalog.spark, path)
