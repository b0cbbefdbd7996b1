"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, NIPS 2010).

Each pass is one Spark job: the topics are broadcast, each task computes sufficient statistics for its documents,
and a shuffle sums them. Priors, update steps and random initialisation match MLlib's online ``LDA``, so the same
seed gives the same mixtures. Unlike MLlib, inference is vectorised over batches, and documents sampled more than
once are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions import vectors
from citeweave.jvm import sample_gamma, generate_seeds
from citeweave.kernels.lists import RaggedArray
from citeweave.kernels.topics import (
    accumulate_sufficient_stats,
    digamma,
    infer_topic_counts,
    trigamma,
)
from citeweave.runtime import SHUFFLE_CLEANUP, session_setting

LEARNING_OFFSET = 0.1
LEARNING_DECAY = 0.51
INIT_GAMMA_SHAPE = 100.0
# The seed MLlib's fitted model uses to initialise inference for every document, regardless of the training seed.
INFERENCE_SEED = 1421925485
# Each task's partial sums are shuffled in chunks of this many values.
CELLS_PER_CHUNK = 1 << 15


@dataclass(frozen=True, eq=False)
class TopicModel:
    """LDA Dirichlet parameters: topic-word ``word_counts`` (buckets x topics) and the document-topic ``prior``."""

    word_counts: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        column: str,
        buckets: int,
        topics: int,
        passes: int,
        seed: int,
    ) -> TopicModel:
        """Fit on materialised sparse count vectors. Each pass samples with replacement at a fraction of 1.0."""
        if topics < 2 or passes < 0:
            raise ValueError(
                "There must be at least two topics, and passes must not be negative."
            )
        spark = documents.sparkSession
        seeds = generate_seeds(documents.sparkSession, seed)
        initial_counts = sample_gamma(
            spark, INIT_GAMMA_SHAPE, topics * buckets, next(seeds)
        )
        model = cls(
            initial_counts.reshape(topics, buckets).T.copy(),
            np.full(topics, 1 / topics),
        )
        corpus = documents.select(
            F.monotonically_increasing_id(),
            vectors.indices(column),
            vectors.values(column),
        )
        corpus, partition_count = (
            corpus.toDF("row", "words", "counts"),
            corpus.rdd.getNumPartitions(),
        )
        iteration = 0
        for _ in range(passes):
            sample = corpus.sample(True, 1.0, next(seeds))
            if sample.isEmpty():
                continue
            iteration, base_seed = iteration + 1, next(seeds)
            initial_gammas = [
                sample_gamma(spark, INIT_GAMMA_SHAPE, topics, base_seed + i)
                for i in range(partition_count)
            ]
            model = model._updated(
                sample, initial_gammas, (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
            )
        return model

    def shares(self, spark: SparkSession, column: str) -> Column:
        """Infer the topic distribution of a sparse count vector. It sums to 1, or is all 0 for an empty vector."""
        weights_bc = spark.sparkContext.broadcast(self._word_weights())
        prior = self.prior
        initial_gamma = sample_gamma(
            spark, INIT_GAMMA_SHAPE, len(prior), INFERENCE_SEED
        )

        @F.arrow_udf("array<double>")
        def infer_shares(word_lists: pa.Array, count_lists: pa.Array) -> pa.Array:
            words = RaggedArray.of(word_lists)
            shares = infer_topic_counts(
                words,
                RaggedArray.of(count_lists).values,
                weights_bc.value,
                prior,
                initial_gamma,
            )
            shares /= np.where(words.sizes > 0, shares.sum(axis=1), 1)[:, None]
            return pa.ListArray.from_arrays(
                np.arange(len(shares) + 1) * len(prior), shares.ravel()
            )

        return infer_shares(vectors.indices(column), vectors.values(column))

    def _word_weights(self) -> np.ndarray:
        return np.exp(digamma(self.word_counts) - digamma(self.word_counts.sum(axis=0)))

    def _updated(
        self, sample: DataFrame, initial_gammas: list[np.ndarray], learning_rate: float
    ) -> TopicModel:
        """Return the model after one online update on ``sample``, using a Newton step for the prior."""
        weights, prior = self._word_weights(), self.prior
        stats = _compute_sufficient_stats(sample, weights, prior, initial_gammas)
        word_stats = stats[:-2]
        log_shares = stats[-2]
        doc_count = stats[-1, 0]
        if not doc_count:
            return self
        word_counts = (1 - learning_rate) * self.word_counts + learning_rate * (
            word_stats * weights + 1 / len(prior)
        )
        gradient = log_shares / doc_count - digamma(prior) + digamma(prior.sum())
        curvature = trigamma(prior)
        correction = (gradient / curvature).sum() / (
            (1 / curvature).sum() - 1 / trigamma(prior.sum())
        )
        new_prior = prior + learning_rate * (gradient - correction) / curvature
        return TopicModel(word_counts, new_prior if (new_prior > 0).all() else prior)


def _compute_sufficient_stats(
    sample: DataFrame,
    word_weights: np.ndarray,
    prior: np.ndarray,
    initial_gammas: list[np.ndarray],
) -> np.ndarray:
    """Sum the sufficient statistics over all sampled documents, with one column per topic.

    Each bucket has a row of expected counts divided by its word weights. The last two rows hold the
    summed expected log topic shares and the number of non-empty documents.
    """
    weights_bc, (buckets, topics) = (
        sample.sparkSession.sparkContext.broadcast(word_weights),
        word_weights.shape,
    )

    def compute_partition_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        stats = np.zeros((topics, buckets + 2))
        for batch in batches:
            _, unique_idx, sample_counts = np.unique(
                batch["row"].to_numpy(), return_index=True, return_counts=True
            )
            words = RaggedArray.of(batch["words"].take(unique_idx))
            counts = RaggedArray.of(batch["counts"].take(unique_idx)).values
            gamma = infer_topic_counts(
                words, counts, weights_bc.value, prior, initial_gammas[partition_id]
            )
            accumulate_sufficient_stats(
                stats,
                words,
                counts * sample_counts[words.rows],
                weights_bc.value,
                gamma,
            )
            gamma = gamma[words.sizes > 0]
            doc_weights = sample_counts[words.sizes > 0, None]
            stats[:, -2] += (
                doc_weights
                * (digamma(gamma) - digamma(gamma.sum(axis=1, keepdims=True)))
            ).sum(axis=0)
            stats[:, -1] += doc_weights.sum()
        offsets = np.arange(0, stats.size, CELLS_PER_CHUNK)
        chunks = [chunk.tobytes() for chunk in np.split(stats.ravel(), offsets[1:])]
        yield pa.record_batch(
            {
                "start": offsets,
                "task": np.full(len(offsets), partition_id),
                "sums": chunks,
            }
        )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        sums = sum(
            np.frombuffer(chunk.as_buffer()) for chunk in chunks.sort_by("task")["sums"]
        )
        return pa.table({"start": chunks["start"][:1], "sums": [sums.tobytes()]})

    partial_stats = sample.mapInArrow(
        compute_partition_stats, "start long, task long, sums binary"
    )
    with session_setting(sample.sparkSession, SHUFFLE_CLEANUP, "true"):
        total_stats = (
            partial_stats.groupBy("start")
            .applyInArrow(sum_chunks, "start long, sums binary")
            .toArrow()
        )
    weights_bc.destroy()
    return (
        np.frombuffer(b"".join(total_stats.sort_by("start")["sums"].to_pylist()))
        .reshape(topics, -1)
        .T.copy()
    )
