"""Clustering and topic modelling of paper abstracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions import text, vectors
from citeweave.operators.ordering import top_k
from citeweave.operators.tfidf import TermHasher, tfidf
from citeweave.operators.topic_model import TopicModel
from citeweave.operators.vocabulary import word_statistics
from citeweave.runtime import (
    materialize,
    materialize_and_count,
    materialize_measured,
    session_setting,
)

KMEANS_SEED = 1
# The topic model has one parameter per topic and hash bucket.
TOPIC_BUCKETS = 1 << 16
WORDS_PER_TOPIC = 8
# Maximum bytes of word counts per Arrow batch during topic inference.
MIXTURE_BATCH_BYTES = 8 << 20


def cluster_abstracts(
    papers: DataFrame, stop_words: Sequence[str], k: int = 20, seed: int = KMEANS_SEED
) -> DataFrame:
    """Cluster papers with k-means on the L2-normalised TF-IDF vectors of their abstracts.

    Returns each paper's ``cluster``, ``cluster_size`` and ``squared_distance`` to the centroid.
    Papers with no abstract or no positive TF-IDF weight are excluded.
    """
    abstracts = papers.select(
        "paper_id", "abstract", (F.col("abstract") != "").alias("written")
    )
    vectorized = tfidf(abstracts, TermHasher(tuple(stop_words)), ["abstract"])
    valid_vectors = vectorized.filter(
        F.col("written") & (F.array_max(vectors.values("abstract_weights")) > 0)
    )
    normalized = Normalizer(
        inputCol="abstract_weights", outputCol="features"
    ).transform(valid_vectors)
    points, point_count = materialize_and_count(
        normalized.select("paper_id", "features")
    )
    if not point_count:
        return points.selectExpr(
            "paper_id", "0 AS cluster", "0L AS cluster_size", "0D AS squared_distance"
        )

    assignments = (
        KMeans(k=k, seed=seed, predictionCol="cluster").fit(points).transform(points)
    )
    # Recompute the centroids, since the fitted ones are one assignment step out of date.
    centroids = (
        assignments.groupBy("cluster")
        .agg(
            F.count("*").alias("cluster_size"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
        )
        .withColumn("mean_length", vectors.l2_norm("mean"))
    )
    squared_distance = (
        1 - 2 * vectors.dot_with_array("features", "mean") + F.col("mean_length") ** 2
    )
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "paper_id",
        "cluster",
        "cluster_size",
        F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"),
    )


def topic_mixtures(
    papers: DataFrame,
    stop_words: Sequence[str],
    topics: int = 20,
    buckets: int = TOPIC_BUCKETS,
    passes: int = 8,
    max_doc_share: float = 0.2,
    seed: int = 1,
) -> DataFrame:
    """Fit variational latent Dirichlet allocation (LDA) on the abstracts and return one row per paper.

    Each pass samples the whole corpus with a fraction of 1.0. Words are hashed into ``buckets``, so rare words
    are never dropped. Words in more than ``max_doc_share`` of the papers are treated as stop words.

    ``mixture`` sums to 1. ``topic`` is the index of its largest entry, ``topic_share`` is that entry's value and
    ``topic_words`` lists the most frequent words in the topic's papers. A paper with no words gets a uniform
    mixture and a null topic.
    """
    corpus = papers.select("abstract", F.lit(None).cast("int").alias("pub_year"))
    # Safe to collect: the row count is bounded by the average words per abstract divided by max_doc_share.
    frequent_words = word_statistics(corpus, stop_words).filter(
        F.col("doc_freq") > max_doc_share * papers.count()
    )
    all_stop_words = ("", *stop_words, *(row.word for row in frequent_words.collect()))
    abstracts = papers.select("paper_id", "abstract", F.col("abstract").alias("word"))
    term_counts, metrics = materialize_measured(
        TermHasher(all_stop_words, buckets).count(abstracts, ["word"]),
        words=F.sum(F.size(vectors.indices("word_counts"))),
    )
    if not metrics["words"]:
        return _summarize_mixtures(
            term_counts, F.array_repeat(F.lit(0.0), topics), topics, all_stop_words
        )

    spark = papers.sparkSession
    model = TopicModel.fit(term_counts, "word_counts", buckets, topics, passes, seed)
    with session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(MIXTURE_BATCH_BYTES)
    ):
        return _summarize_mixtures(
            term_counts, model.shares(spark, "word_counts"), topics, all_stop_words
        )


def _summarize_mixtures(
    papers: DataFrame, shares: Column, topics: int, stop_words: Sequence[str]
) -> DataFrame:
    """Build the :func:`topic_mixtures` output from topic shares, which are all 0 for a paper with no words."""
    assignments = (
        materialize(papers.select("paper_id", "abstract", shares.alias("shares")))
        .withColumn("topic_share", F.nullif(F.array_max("shares"), F.lit(0.0)))
        .withColumn(
            "topic", F.array_position("shares", F.col("topic_share")).cast("int") - 1
        )
    )
    occurrences = assignments.select(
        "topic",
        "topic_share",
        F.explode(text.words("abstract", stop_words)).alias("word"),
    )
    weights = occurrences.groupBy("topic", "word").agg(
        F.sum("topic_share").alias("weight")
    )
    top_words = (
        top_k(weights, ["topic"], [F.desc("weight"), "word"], WORDS_PER_TOPIC)
        .orderBy("place")
        .collect()
    )
    words_by_topic = F.lit(
        [
            [row.word for row in top_words if row.topic == topic]
            for topic in range(topics)
        ]
    )
    uniform_mixture = F.array_repeat(F.lit(1 / topics), topics)
    return assignments.select(
        "paper_id",
        "topic",
        "topic_share",
        F.get(words_by_topic.cast("array<array<string>>"), "topic").alias(
            "topic_words"
        ),
        F.when(F.col("topic").isNull(), uniform_mixture)
        .otherwise(F.col("shares"))
        .alias("mixture"),
    )
