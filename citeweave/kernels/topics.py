"""Variational topic inference for a batch of documents under a fixed LDA model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from citeweave.kernels.lists import RaggedArray

# A document has converged once an iteration's mean absolute change in its topic counts is at most this value.
TOLERANCE = 1e-3
# Approximate number of array elements per block of documents (documents x words x topics).
BLOCK_CELLS = 1 << 19
_EPSILON = 1e-100
# Series coefficients of digamma(y + 1/2) - log(y), in descending powers of 1 / y^2.
_DIGAMMA_SERIES = (
    8191 / 98304,
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of log-gamma for positive ``x``, matching MLlib's approximation."""
    return np.log(x + 5.5) + _digamma_remainder(x) + _mllib_digamma_error(x)


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the second derivative of log-gamma, using complex-step differentiation to avoid cancellation error."""
    return 1 / (x + 5.5) + _digamma_remainder(x + 1e-30j).imag * 1e30


def _mllib_digamma_error(x: np.ndarray) -> np.ndarray:
    """Return the error in MLlib's digamma. It is at most 3e-9, but training amplifies it in the topic mixtures."""
    inv_square = 1 / np.maximum(x, x - np.floor(x) + 49) ** 2
    return (inv_square * (1 / 126) - 1 / 60) * inv_square * inv_square


def _digamma_remainder(x: np.ndarray) -> np.ndarray:
    """Evaluate the series at ``x + 6``, minus the six recurrence terms ``1 / (x + i)`` combined into one fraction."""
    t = x * (x + 5)
    inv_square, series = 1 / (x + 5.5) ** 2, 0
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inv_square
    return series - (2 * x + 5) * ((3 * t + 20) * t + 24) / (((t + 10) * t + 24) * t)


def blocks(
    words: RaggedArray, counts: np.ndarray, rows: np.ndarray, topics: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch the given non-empty documents by length, yielding row indices, padded word ids and zero-padded counts."""
    rows = rows[np.argsort(-words.sizes[rows], kind="stable")]
    while len(rows):
        columns = np.arange(words.sizes[rows[0]])
        block, rows = np.split(rows, [max(BLOCK_CELLS // (len(columns) * topics), 1)])
        is_valid = columns < words.sizes[block, None]
        indices = words.starts[block, None] + columns * is_valid
        yield block, words.values[indices], counts[indices] * is_valid


def infer_topic_counts(
    words: RaggedArray,
    counts: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Infer each document's Dirichlet topic parameters given word-by-topic ``weights``. Empty documents get zeros."""
    is_active = words.sizes > 0
    topics = np.outer(is_active, start)
    # A few documents need ten times the usual iterations, so rebatch the unconverged ones across blocks.
    while is_active.any():
        for rows, block_words, block_counts in blocks(
            words, counts, np.flatnonzero(is_active), len(prior)
        ):
            topics[rows], is_active[rows] = _iterate_until_majority_converged(
                weights.take(block_words, axis=0), block_counts, prior, topics[rows]
            )
    return topics


def accumulate_sufficient_stats(
    stats: np.ndarray,
    words: RaggedArray,
    counts: np.ndarray,
    weights: np.ndarray,
    topics: np.ndarray,
) -> None:
    """Add the documents' expected topic-word counts, divided by the corresponding weights, to ``stats`` in place."""
    for rows, block_words, block_counts in blocks(
        words, counts, np.flatnonzero(words.sizes), len(stats)
    ):
        topic_factors, word_factors = _compute_variational_factors(
            weights.take(block_words, axis=0), block_counts, topics[rows]
        )
        word_ids = block_words.ravel().astype(np.int64)
        for topic_stats, topic_factor in zip(stats, topic_factors.T):
            np.add.at(
                topic_stats, word_ids, (word_factors * topic_factor[:, None]).ravel()
            )


def _iterate_until_majority_converged(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until over half of a block's documents converge. Return the topics and a mask of unconverged rows."""
    rows = np.arange(len(topics))
    is_active = np.ones(len(topics), bool)
    current = topics.copy()
    while 2 * (num_active := np.count_nonzero(is_active)) >= len(topics):
        # Copying the weights costs as much as an iteration, so drop converged documents only occasionally.
        if num_active < 0.8 * len(rows):
            active_indices, arrays = np.flatnonzero(is_active), (
                rows,
                is_active,
                current,
                weights,
                counts,
            )
            rows, is_active, current, weights, counts = (
                array.take(active_indices, axis=0) for array in arrays
            )
        topic_factors, word_factors = _compute_variational_factors(
            weights, counts, current
        )
        previous = current
        current = topic_factors * (word_factors[:, None] @ weights)[:, 0] + prior
        converged = np.flatnonzero(
            is_active
            & ~(np.abs(current - previous).sum(axis=1) > TOLERANCE * len(prior))
        )
        topics[rows[converged]], is_active[converged] = current[converged], False
    topics[rows[is_active]] = current[is_active]
    return topics, np.bincount(rows[is_active], minlength=len(topics)) > 0


def _compute_variational_factors(
    weights: np.ndarray, counts: np.ndarray, topics: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each document's topic and word factors, whose product with ``weights`` gives its expected counts."""
    topic_factors = (topics + 5.5) * np.exp(
        _digamma_remainder(topics) + _mllib_digamma_error(topics)
    )
    return topic_factors, counts / (
        (weights @ topic_factors[:, :, None])[:, :, 0] + _EPSILON
    )
