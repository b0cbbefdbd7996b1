"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, Machine Learning 1996).

The root is a unigram model of the training tokens. Each pass over the corpus adds one level to the tree:
Spark counts the successors of every frequent context, and a context is retained if its distribution diverges
enough from that of its suffix. A token is then scored by the longest retained context that precedes it.

All levels are distributed tables keyed by ``gram``, the bytes of an n-gram's space-separated tokens.
The texts contain far more n-grams than these tables, so they are packed into blocks for shuffling: one row per
batch of texts and hash ``bucket``, with newline-terminated ``grams`` and their numeric values as raw bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import total
from citeweave.jvm import estimated_bytes
from citeweave.llm.batches import TokenizedTexts, in_steps, offsets, split_words, steps
from citeweave.llm.columns import PassthroughColumns, text_of
from citeweave.operators.joins import lookup, union_all
from citeweave.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_measured,
    session_setting,
    task_count,
)

END_TOKEN = b""
ROOT_PSEUDO_COUNT = 0.5
# A task's working memory is proportional to the amount of text it processes at a time.
STEP_BYTES = 4 << 20
# Broadcast size limits. They never affect scores, because the remaining n-grams are looked up with a join.
BROADCAST_GRAMS = 500_000
BROADCAST_GRAM_BYTES = 64
MAX_SIEVE_SLOTS = 1 << 22
GRAMS_PER_SLOT = 4
SLOTS_PER_BLOCK = 1 << 13
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Precomputed masks of up to four bits. Each n-gram sets one mask in its Bloom filter slot.
BLOOM_BIT_MASKS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(64, size=(4, 1 << 12))
)
# Approximate number of n-grams from one bucket that a task holds in memory at a time.
GRAMS_PER_BUCKET = 2_000_000
BYTES_PER_COUNTED_TOKEN = 8
MAX_TOKEN_BUCKETS = 1 << 12
# Large lookups run in several passes to limit the shuffle data on disk at any one time.
MAX_LOOKUP_PASSES = 4
# Blocks are stored in separate columns so that each pass reads only the ones it needs.
LOOKUP_PASS_COLUMNS = tuple(f"lane_{index}" for index in range(MAX_LOOKUP_PASSES))
# Limit how many large binary values a scan holds in memory at a time.
BLOCKS_PER_READ = 64
BATCHES_PER_FILE = 4
# Spark joins levels with a shuffled hash join if every partition fits this limit, and a sort-merge join otherwise.
HASH_JOIN_LIMIT = ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
TOKEN_BATCH_SCHEMA = "letters binary, lengths binary, codes binary, bounds binary"
COUNT_BLOCK_SCHEMA = "bucket int, grams binary, counts binary"
RARE_BLOCKS_SCHEMA = ", ".join(
    f"{pass_column} array<struct<bucket int, grams binary, row binary, times binary>>"
    for pass_column in LOOKUP_PASS_COLUMNS
)
HEAD_SCORES_SCHEMA = f"n_tokens long, known long, log_lift double, gain double, n_rare long, {RARE_BLOCKS_SCHEMA}"
WEIGHT_BLOCK_SCHEMA = (
    "bucket int, grams binary, known binary, log_lift binary, gain binary"
)
SUM_BLOCK_SCHEMA = "bucket int, row binary, known binary, log_lift binary, gain binary"
SUM_TYPES = {
    "row": np.int64,
    "known": np.int64,
    "log_lift": np.float64,
    "gain": np.float64,
}
RARE_SUMS_SCHEMA = "row long, known long, log_lift double, gain double"
WEIGHT_COLUMNS = ("known", "log_lift", "gain")


@dataclass(frozen=True)
class SuffixTreeLevel:
    """The ``retained`` contexts of one length, and the frequent n-grams (``successors``) that extend them by a token.

    Both have the columns ``gram, count, gain``. Using a context instead of its suffix adds the context's gain to
    every token's log10 probability. A frequent successor also gets the gain of its own n-gram.
    """

    retained: DataFrame
    successors: DataFrame


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree. Texts are tokenised into ASCII-lowercased words plus one end token."""

    token_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    levels: tuple[SuffixTreeLevel, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        text_column: str = "text",
        max_depth: int = 3,
        min_count: int = 3,
        smoothing: float = 20.0,
        penalty: float = 1.0,
    ) -> SuffixTreeModel:
        """Fit a model with contexts of up to ``max_depth`` words. Input rows are not deduplicated.

        An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. After a
        context seen n times, a frequent successor seen c times has the probability ``(c + smoothing * q) /
        (n + smoothing)``, where q is its probability after the context's suffix. All other tokens share the
        remaining probability mass in proportion to their q. A context is retained if n times its Kullback-Leibler
        divergence from its suffix exceeds ``penalty * ln(tokens)`` per frequent successor, or if it is the suffix
        of a longer retained context.
        """
        if smoothing <= 0:
            raise ValueError("smoothing must be positive.")
        texts = documents.select(text_of(text_column).alias("text"))
        # Cap the bucket count, because Spark's size estimate is effectively infinite for a table of unknown size.
        buckets = min(
            _bucket_count(texts, estimated_bytes(texts) // BYTES_PER_COUNTED_TOKEN),
            MAX_TOKEN_BUCKETS,
        )
        tokenized = _store_tokens(texts)
        counts = _count_tokens(tokenized, buckets)
        token_counts, metrics = materialize_measured(
            counts, tokens=total("count"), distinct=F.count("*")
        )
        is_frequent = F.col("count") >= min_count
        unigram_probability = (F.col("count") + ROOT_PSEUDO_COUNT) / _root_total(
            metrics["tokens"], metrics["distinct"]
        )
        buckets = _bucket_count(texts, metrics["tokens"])

        ngram_tables = [
            token_counts.where(is_frequent).select(
                F.col("token").alias("gram"),
                "count",
                unigram_probability.alias("chance"),
            )
        ]
        with session_setting(texts.sparkSession, *HASH_JOIN_LIMIT):
            while len(ngram_tables) <= max_depth and not ngram_tables[-1].isEmpty():
                length = len(ngram_tables) + 1
                frequent_ngrams = _count_frequent_extensions(
                    tokenized, ngram_tables[-1], length, min_count, buckets
                )
                ngram_tables.append(
                    materialize(
                        _with_probabilities(
                            frequent_ngrams, ngram_tables[-1], length, smoothing
                        )
                    )
                )
            drop_scratch_tables(tokenized)
            levels = _prune(
                ngram_tables[1:],
                smoothing,
                penalty * math.log(max(metrics["tokens"], 1)),
            )
        drop_scratch_tables(*ngram_tables[1:])
        return cls(token_counts, metrics["tokens"], metrics["distinct"], levels)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace the text with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

        ``score`` is the text's log10 probability. ``base_score`` is its log10 probability under the unigram model,
        where a token seen c times among N tokens with vocabulary size V has the probability
        ``(c + 0.5) / (N + 0.5 * (V + 1))``. A null or empty text contains only the end token. A model fitted on
        no rows gives every text a score of 0.
        """
        buckets = _bucket_count(documents, self.train_tokens)
        weights = self._weights()
        is_broadcast = _fits_broadcast(weights)
        passthrough = PassthroughColumns(
            documents, body=text_of(text_column), row=F.monotonically_increasing_id()
        )
        passthrough.leave_behind(text_column)
        with_head_scores = passthrough.rows.withColumn(
            "head", self._score_head("body", "row", weights, is_broadcast, buckets)
        )
        with (
            session_setting(
                documents.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
            ),
            session_setting(
                documents.sparkSession,
                "spark.sql.execution.arrow.maxBytesPerBatch",
                str(STEP_BYTES),
            ),
        ):
            scored, metrics = materialize_measured(
                with_head_scores.select(*passthrough.aliases, "row", "head.*"),
                rare=total("n_rare"),
            )
        with session_setting(
            scored.sparkSession,
            "spark.sql.parquet.columnarReaderBatchSize",
            str(BLOCKS_PER_READ),
        ):
            rare_totals = _aggregate_rare_weights(
                scored, weights, metrics["rare"], buckets
            )
        known, log_lift, gain = (
            F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in WEIGHT_COLUMNS
        )
        unseen_log_probability = math.log10(
            ROOT_PSEUDO_COUNT / _root_total(self.train_tokens, self.distinct_tokens)
        )
        totals = (
            scored.join(rare_totals, "row", "left")
            .withColumn("n_known", known)
            .withColumn(
                "base_score", F.col("n_tokens") * unseen_log_probability + log_lift
            )
            .withColumn("score", F.col("base_score") + gain)
        )
        return passthrough.restore(totals, "n_tokens", "n_known", "base_score", "score")

    def _weights(self) -> DataFrame:
        """Return the weights that each occurrence of a ``gram`` adds to a text's totals.

        A unigram has ``known = 1``, and ``log_lift`` is its log10 probability ratio to an unseen token. A context is
        always followed by a token, so an n-gram adds its ``gain`` both as a context and as a successor, in two rows.
        """
        log_lift = F.log10(F.col("count") / ROOT_PSEUDO_COUNT + 1)
        unigram_weights = self.token_counts.select(
            "token", "count", F.lit(1).cast("long"), log_lift, F.lit(0.0)
        )
        level_weights = [
            table
            for level in self.levels
            for table in (level.retained, level.successors)
        ]
        return union_all(
            [unigram_weights.toDF("gram", "count", *WEIGHT_COLUMNS), *level_weights]
        ).fillna(0, list(WEIGHT_COLUMNS))

    def _score_head(
        self,
        text: str,
        row: str,
        weights: DataFrame,
        is_broadcast: Column,
        buckets: int,
    ) -> Column:
        """Compute partial scores from the broadcast weights, the head of the frequency distribution.

        Rare n-grams are returned in ``LOOKUP_PASS_COLUMNS`` to be looked up later.
        """
        head_weights = _sum_by_key(
            "gram",
            weights.where(is_broadcast).select("gram", *WEIGHT_COLUMNS).toArrow(),
        )
        ngrams = head_weights["gram"].combine_chunks()
        head_weights = head_weights.set_column(
            0, "line", _ngrams_to_lines(ngrams)
        ).append_column("hash", pa.array(_hash_ngram_strings(ngrams)))
        head_weights = head_weights.sort_by("hash").combine_chunks()
        bloom_filter = _build_bloom_filter(weights.where("known = 0"))
        broadcast_model = weights.sparkSession.sparkContext.broadcast(
            (head_weights, bloom_filter)
        )
        max_length = len(self.levels) + 1

        @F.arrow_udf(HEAD_SCORES_SCHEMA)
        def score_texts(texts: pa.Array, rows: pa.Array) -> pa.Array:
            chunks = (
                (_tokenize(texts[chunk_slice]), rows[chunk_slice].to_numpy())
                for chunk_slice in steps(texts, STEP_BYTES)
            )
            return pa.concat_arrays(
                [
                    _score_tokens(*chunk, *broadcast_model.value, max_length, buckets)
                    for chunk in chunks
                ]
            )

        return score_texts(text, row)


def _bucket_count(rows: DataFrame, tokens: int) -> int:
    return max(task_count(rows.sparkSession), math.ceil(tokens / GRAMS_PER_BUCKET))


def _pack_weight_blocks(weights: DataFrame, buckets: int) -> DataFrame:
    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            bucket_ids = _assign_buckets(_hash_ngram_strings(batch["gram"]), buckets)
            order = _bucket_order(bucket_ids, buckets)
            values = {name: batch[name].to_numpy()[order] for name in WEIGHT_COLUMNS}
            yield _pack_ngram_blocks(
                _ngrams_to_lines(batch["gram"]).take(order), bucket_ids[order], **values
            )

    return weights.select("gram", *WEIGHT_COLUMNS).mapInArrow(
        pack_batches, WEIGHT_BLOCK_SCHEMA
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small record batches into batches of about ``STEP_BYTES``."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= STEP_BYTES:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered = []
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((hashes >> 32) * buckets) >> 32).astype(np.int32)


def _bucket_order(bucket_ids: np.ndarray, buckets: int) -> np.ndarray:
    return np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")


def _ngrams_to_lines(ngrams: pa.Array, terminator: bytes = b"\n") -> pa.Array:
    return pc.binary_join_element_wise(ngrams.cast(pa.binary()), b"", terminator)


def _concat_slices(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive ``bounds`` without copying their bytes."""
    if not len(values):
        return values
    _, starts, data = values.buffers()
    starts = np.frombuffer(starts, np.int32, values.offset + len(values) + 1)[
        values.offset + bounds
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(starts), data]
    )


def _pack_ngram_blocks(
    lines: pa.Array, buckets: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack ``values`` with :func:`_pack_value_blocks` and add each bucket's n-gram ``lines`` as ``grams``."""
    bucket_sizes = np.bincount(buckets)
    return _pack_value_blocks(buckets, **values).add_column(
        1, "grams", _concat_slices(lines, offsets(bucket_sizes[bucket_sizes > 0]))
    )


def _pack_value_blocks(buckets: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Pack ``values`` as raw bytes into one row per bucket. ``buckets`` must be sorted in ascending order."""
    bucket_sizes = np.bincount(buckets)
    bounds = offsets(bucket_sizes[bucket_sizes > 0])
    packed = {
        name: pa.array(
            [column[start:end].tobytes() for start, end in pairwise(bounds.tolist())],
            pa.binary(),
        )
        for name, column in values.items()
    }
    return pa.record_batch(
        {"bucket": np.flatnonzero(bucket_sizes).astype(np.int32), **packed}
    )


def _unpack_values(blocks: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in blocks[name]), kind)


def _unpack_lines(blocks: pa.Table) -> pa.Array:
    data = _unpack_values(blocks, "grams", np.uint8)
    starts = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )


def _sum_by_key(key: str, weights: pa.Table) -> pa.Table:
    keys = weights[key].combine_chunks().dictionary_encode()
    group_ids = keys.indices.to_numpy().astype(np.int64)
    sums = {
        name: np.bincount(group_ids, weights[name].to_numpy()).astype(SUM_TYPES[name])
        for name in WEIGHT_COLUMNS
    }
    return pa.table({key: keys.dictionary, **sums})


def _aggregate_rare_weights(
    scored: DataFrame, weights: DataFrame, num_ngrams: int, buckets: int
) -> DataFrame:
    """Look up the n-grams in ``LOOKUP_PASS_COLUMNS`` and sum their weights per ``row`` as ``rare_<name>``.

    A text has a partial sum in every bucket that holds one of its n-grams, so the sums are also shuffled in blocks.
    """
    # Salt each bucket across several tasks when the scored corpus is much larger than the training corpus.
    num_salts = num_ngrams // (GRAMS_PER_BUCKET * buckets) + 1
    num_passes = min(
        num_ngrams // (GRAMS_PER_BUCKET * MAX_LOOKUP_PASSES) + 1, MAX_LOOKUP_PASSES
    )
    row_buckets = _bucket_count(scored, num_ngrams)
    num_tasks = task_count(scored.sparkSession)

    def lookup_weights(queries: pa.Table, bucket_weights: pa.Table) -> pa.Table:
        values = {
            name: _unpack_values(bucket_weights, name, SUM_TYPES[name])
            for name in WEIGHT_COLUMNS
        }
        bucket_weights = _sum_by_key(
            "line", pa.table({"line": _unpack_lines(bucket_weights), **values})
        )
        weight_indices = (
            pc.index_in(
                _unpack_lines(queries),
                value_set=bucket_weights["line"].combine_chunks(),
            )
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(weight_indices >= 0)
        pa.default_memory_pool().release_unused()
        rows = _unpack_values(queries, "row", np.int64)[matched]
        counts = _unpack_values(queries, "times", np.int32)[matched]
        weight_indices = weight_indices[matched].astype(np.int64)
        contributions = pa.table(
            {
                "row": rows,
                **{
                    name: counts * bucket_weights[name].to_numpy()[weight_indices]
                    for name in WEIGHT_COLUMNS
                },
            }
        )
        sums = _sum_by_key("row", contributions)
        bucket_ids = _assign_buckets(
            sums["row"].to_numpy().astype(np.uint64) * HASH_BASE, row_buckets
        )
        order = _bucket_order(bucket_ids, row_buckets)
        return pa.table(
            _pack_value_blocks(
                bucket_ids[order],
                **{name: sums[name].to_numpy()[order] for name in SUM_TYPES},
            )
        )

    def merge_partial_sums(sums: pa.Table) -> pa.Table:
        return _sum_by_key(
            "row",
            pa.table(
                {
                    name: _unpack_values(sums, name, dtype)
                    for name, dtype in SUM_TYPES.items()
                }
            ),
        )

    weight_blocks = materialize(_pack_weight_blocks(weights, buckets))
    pass_results = []
    for pass_index in range(num_passes):
        queries = scored.select(
            F.inline(F.concat(*LOOKUP_PASS_COLUMNS[pass_index::num_passes]))
        )
        queries = queries.selectExpr(
            "*", f"pmod(hash(row), {num_salts}) AS share"
        ).groupBy("bucket", "share")
        pass_weights = weight_blocks.where(
            F.col("bucket") % len(LOOKUP_PASS_COLUMNS) % num_passes == pass_index
        )
        pass_weights = pass_weights.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS share"
        ).groupBy("bucket", "share")
        partial_sums = (
            queries.cogroup(pass_weights)
            .applyInArrow(lookup_weights, SUM_BLOCK_SCHEMA)
            .repartitionById(num_tasks, "bucket")
        )
        pass_results.append(
            materialize(
                partial_sums.groupBy("bucket").applyInArrow(
                    merge_partial_sums, RARE_SUMS_SCHEMA
                )
            )
        )
    drop_scratch_tables(weight_blocks)
    return (
        union_all(pass_results)
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in WEIGHT_COLUMNS))
    )


def _root_total(tokens: int, distinct: int) -> float:
    return tokens + ROOT_PSEUDO_COUNT * (distinct + 1)


def _slice_ngram(tokens: int) -> Column:
    """Return the first ``tokens`` tokens of ``gram``, or the last ``-tokens`` if the argument is negative."""
    return F.substring_index(F.col("gram").cast("string"), " ", tokens).cast("binary")


def _with_probabilities(
    ngrams: DataFrame, lower_order_ngrams: DataFrame, length: int, smoothing: float
) -> DataFrame:
    """Add the last token's probability given its ``context`` (``chance``) and the context's suffix (``expected``)."""
    with_context = ngrams.withColumns(
        {"context": _slice_ngram(length - 1), "suffix": _slice_ngram(1 - length)}
    )
    with_context = lookup(
        with_context,
        lower_order_ngrams.selectExpr("gram AS suffix", "chance AS expected"),
        "suffix",
    ).drop("suffix")
    with_context = lookup(
        with_context,
        lower_order_ngrams.selectExpr("gram AS context", "count AS seen"),
        "context",
    )
    return with_context.withColumn(
        "chance",
        (F.col("count") + smoothing * F.col("expected")) / (F.col("seen") + smoothing),
    )


def _prune(
    ngram_tables: list[DataFrame], smoothing: float, entry_cost: float, depth: int = 1
) -> tuple[SuffixTreeLevel, ...]:
    """Build pruned tree levels from tables of frequent n-grams. The first table has contexts of ``depth`` words."""
    if not ngram_tables:
        return ()
    deeper_levels = _prune(ngram_tables[1:], smoothing, entry_cost, depth + 1)
    context_count = F.max("seen")
    log_ratio = F.log(F.col("chance") / F.col("expected"))
    backoff_count = context_count - F.sum("count")
    backoff_mass = F.greatest(1 - F.sum("expected"), F.lit(1e-12))
    log_backoff = F.log(
        (backoff_count / backoff_mass + smoothing) / (context_count + smoothing)
    )
    is_divergent = F.sum(
        F.col("count") * log_ratio
    ) + backoff_count * log_backoff > entry_cost * F.count("count")
    candidates = ngram_tables[0].withColumn("extended", F.lit(False))
    if deeper_levels:
        # Flag suffixes of longer retained contexts in the same aggregation, so it only emits retained contexts.
        suffixes = deeper_levels[0].retained.select(
            _slice_ngram(-depth).alias("context"), F.lit(True).alias("extended")
        )
        candidates = union_all([candidates, suffixes])
    is_retained = is_divergent | F.bool_or("extended")
    contexts = candidates.groupBy("context").agg(
        context_count.alias("seen"),
        log_backoff.alias("escape"),
        is_retained.alias("retained"),
    )

    retained = materialize(
        contexts.where("retained").select("context", "seen", "escape")
    )
    successor_gain = ((log_ratio - F.col("escape")) / math.log(10)).alias("gain")
    successors = materialize(
        lookup(ngram_tables[0], retained.drop("seen"), "context").select(
            "gram", "count", successor_gain
        )
    )
    backoff_weights = retained.select("context", "seen", F.col("escape") / math.log(10))
    return (
        SuffixTreeLevel(backoff_weights.toDF(*successors.columns), successors),
        *deeper_levels,
    )


def _fits_broadcast(weights: DataFrame) -> Column:
    """Return a predicate that selects at most ``BROADCAST_GRAMS`` of the most frequent short n-grams."""
    is_short = F.length("gram") <= BROADCAST_GRAM_BYTES
    histogram = (
        weights.where(is_short)
        .groupBy("count")
        .agg(F.count("*").alias("grams"))
        .toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["grams"].to_numpy()) > BROADCAST_GRAMS
    ]
    return is_short & (F.col("count") > int(excluded_counts.max(initial=0)))


def _score_tokens(
    tokens: TokenizedTexts,
    rows: np.ndarray,
    head_weights: pa.Table,
    bloom_filter: np.ndarray,
    max_length: int,
    buckets: int,
) -> pa.Array:
    text_lengths = np.diff(tokens.bounds)
    token_to_text = np.repeat(
        np.arange(len(text_lengths), dtype=np.int32), text_lengths
    )
    columns = {"n_tokens": text_lengths} | {
        name: np.zeros(len(text_lengths), head_weights[name].to_numpy().dtype)
        for name in WEIGHT_COLUMNS
    }
    token_hashes = _token_hashes(tokens)
    positions = _token_positions(tokens)
    rare_parts = []
    ends = np.arange(len(token_to_text))
    hashes = token_hashes
    delimited_tokens = _with_delimiters(tokens)
    for length in range(1, max_length + 1):
        if length > 1:
            # The tree is suffix-closed, so only candidates from the previous length can be extended.
            hashes = hashes + token_hashes.take(ends - length + 1, mode="clip") * pow(
                int(HASH_BASE), length - 1, 2**64
            )
            candidates = np.flatnonzero(
                (positions[ends] >= length - 1)
                & _bloom_might_contain(bloom_filter, hashes)
            )
            ends = ends[candidates]
            hashes = hashes[candidates]
        order, is_run_start = _find_ngram_runs(tokens, ends, hashes, length)
        first_indices = order.compress(is_run_start)
        ngrams = _decode_ngrams(delimited_tokens, ends[first_indices], length)
        ngram_hashes = hashes[first_indices]
        text_indices = token_to_text[ends[order]]
        group_starts = np.flatnonzero(
            is_run_start | (np.diff(text_indices, prepend=-1) != 0)
        )
        text_indices = text_indices[group_starts]
        ngram_indices = np.cumsum(is_run_start[group_starts]) - 1
        counts = np.diff(group_starts, append=len(order))

        weight_indices = _lookup_head_indices(head_weights, ngrams, ngram_hashes)[
            ngram_indices
        ]
        matched = np.flatnonzero(weight_indices >= 0)
        unmatched = np.flatnonzero(weight_indices < 0)
        matched_texts = text_indices[matched]
        matched_counts = counts[matched]
        weight_indices = weight_indices[matched]
        for name in WEIGHT_COLUMNS if length == 1 else ["gain"]:
            np.add.at(
                columns[name],
                matched_texts,
                matched_counts * head_weights[name].to_numpy()[weight_indices],
            )
        bucket_ids = _assign_buckets(ngram_hashes[ngram_indices[unmatched]], buckets)
        rare_parts.append(
            (
                ngrams.take(ngram_indices[unmatched]),
                bucket_ids,
                text_indices[unmatched],
                counts[unmatched].astype(np.int32),
            )
        )

    ngrams, *numeric_columns = zip(*rare_parts)
    bucket_ids, text_indices, counts = map(np.concatenate, numeric_columns)
    order = _bucket_order(bucket_ids, buckets)
    unmatched = _pack_ngram_blocks(
        pa.concat_arrays(ngrams).take(order),
        bucket_ids[order],
        row=rows[text_indices[order]],
        times=counts[order],
    )
    columns["n_rare"] = np.bincount(text_indices, minlength=len(text_lengths))
    # Each block stores its own row ids, so it can be attached to any output row.
    for index, pass_column in enumerate(LOOKUP_PASS_COLUMNS):
        blocks = unmatched.filter(
            unmatched["bucket"].to_numpy() % len(LOOKUP_PASS_COLUMNS) == index
        )
        list_offsets = (
            np.arange(len(text_lengths) + 1) * len(blocks) // len(text_lengths)
        )
        columns[pass_column] = pa.ListArray.from_arrays(
            list_offsets, blocks.to_struct_array()
        )
    return pa.record_batch(columns).to_struct_array()


def _lookup_head_indices(
    head_weights: pa.Table, ngrams: pa.Array, hashes: np.ndarray
) -> np.ndarray:
    """Return each n-gram's row index in ``head_weights``, or -1 if it is not found.

    Only the first row with a matching hash is compared byte for byte, so a hash collision can cause a miss.
    """
    head_hashes = head_weights["hash"].to_numpy()
    indices = np.full(len(ngrams), -1)
    if len(head_hashes):
        positions = np.minimum(
            np.searchsorted(head_hashes, hashes), len(head_hashes) - 1
        )
        candidates = np.flatnonzero(head_hashes[positions] == hashes)
        matched = candidates[
            pc.equal(
                head_weights["line"].take(positions[candidates]),
                ngrams.take(candidates),
            ).to_numpy()
        ]
        indices[matched] = positions[matched]
    return indices


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, codes, bounds = split_words(pc.ascii_lower(texts))
    extended_vocabulary = pa.concat_arrays([vocabulary, pa.array([END_TOKEN])])
    return TokenizedTexts(
        extended_vocabulary,
        np.insert(codes, bounds[1:], len(vocabulary)),
        bounds + np.arange(len(bounds)),
    )


def _store_tokens(texts: DataFrame) -> DataFrame:
    """Materialise the output of :func:`_tokenize`, one row per chunk of texts, for reuse by all levels."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, STEP_BYTES):
            vocabulary, codes, bounds = _tokenize(batch["text"])
            numeric_columns = {
                "lengths": pc.binary_length(vocabulary).to_numpy(),
                "codes": codes,
                "bounds": bounds,
            }
            packed = {
                name: [values.astype(np.int32, copy=False).tobytes()]
                for name, values in numeric_columns.items()
            }
            yield pa.record_batch(
                {
                    "letters": _concat_slices(
                        vocabulary, np.array([0, len(vocabulary)])
                    ),
                    **packed,
                }
            )

    with (
        session_setting(
            texts.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
        ),
        session_setting(
            texts.sparkSession,
            "spark.sql.files.maxRecordsPerFile",
            str(BATCHES_PER_FILE),
        ),
    ):
        return materialize(texts.mapInArrow(tokenize_batches, TOKEN_BATCH_SCHEMA))


def _read_token_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for batch in batches:
        for vocabulary_bytes, *packed_arrays in zip(*batch.columns):
            lengths, codes, bounds = (
                np.frombuffer(values.as_buffer(), np.int32) for values in packed_arrays
            )
            buffers = [
                None,
                pa.py_buffer(offsets(lengths).astype(np.int32)),
                vocabulary_bytes.as_buffer(),
            ]
            yield TokenizedTexts(
                pa.Array.from_buffers(pa.binary(), len(lengths), buffers), codes, bounds
            )


def _count_tokens(tokenized: DataFrame, buckets: int) -> DataFrame:
    """Return the ``count`` of each distinct ``token``."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _read_token_batches(batches):
            bucket_ids = _assign_buckets(
                _token_hashes(tokens._replace(codes=np.arange(len(tokens.vocabulary)))),
                buckets,
            )
            order = _bucket_order(bucket_ids, buckets)
            counts = np.bincount(tokens.codes).astype(np.int32)
            yield _pack_ngram_blocks(
                _ngrams_to_lines(tokens.vocabulary).take(order),
                bucket_ids[order],
                counts=counts[order],
            )

    return _merge_partial_counts(
        tokenized.mapInArrow(count_batches, COUNT_BLOCK_SCHEMA), 1
    ).toDF("token", "count")


def _count_frequent_extensions(
    tokenized: DataFrame,
    lower_order_ngrams: DataFrame,
    length: int,
    min_count: int,
    buckets: int,
) -> DataFrame:
    """Count the frequent n-grams of the next level.

    Uses Apriori pruning: an n-gram can be frequent only if its prefix and suffix are both in ``lower_order_ngrams``.
    """
    broadcast_filter = tokenized.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(lower_order_ngrams)
    )

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _read_token_batches(batches):
            token_hashes = _token_hashes(tokens)
            hashes = _hash_token_ngrams(token_hashes, length - 1)
            maybe_frequent = _bloom_might_contain(broadcast_filter.value, hashes)
            ends = np.flatnonzero(
                maybe_frequent
                & np.roll(maybe_frequent, 1)
                & (_token_positions(tokens) >= length - 1)
            )
            hashes = hashes[ends - 1] * HASH_BASE + token_hashes[ends]
            order, is_run_start = _find_ngram_runs(tokens, ends, hashes, length)
            run_starts = np.flatnonzero(is_run_start)
            first_indices = order[run_starts]
            counts = np.diff(run_starts, append=len(order)).astype(np.int32)
            lines = _decode_ngrams(
                _with_delimiters(tokens), ends[first_indices], length
            )
            yield _pack_ngram_blocks(
                lines, _assign_buckets(hashes[first_indices], buckets), counts=counts
            )

    return _merge_partial_counts(
        tokenized.mapInArrow(count_batches, COUNT_BLOCK_SCHEMA), min_count
    )


def _merge_partial_counts(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Sum the blocks of partial counts per ``gram`` and keep the totals of at least ``min_count``."""

    def sum_counts(blocks: pa.Table) -> pa.Table:
        encoded = _unpack_lines(blocks).dictionary_encode()
        pa.default_memory_pool().release_unused()
        counts = np.bincount(
            encoded.indices.to_numpy(), _unpack_values(blocks, "counts", np.int32)
        ).astype(np.int64)
        frequent_indices = np.flatnonzero(counts >= min_count)
        ngrams = pc.binary_slice(encoded.dictionary.take(frequent_indices), 0, -1).cast(
            pa.binary()
        )
        return pa.table({"gram": ngrams, "count": counts[frequent_indices]})

    num_tasks = task_count(partial_counts.sparkSession)
    return (
        partial_counts.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(sum_counts, "gram binary, count long")
    )


def _token_positions(tokens: TokenizedTexts) -> np.ndarray:
    """Return the zero-based position of each token within its text."""
    return np.arange(len(tokens.codes)) - np.repeat(
        tokens.bounds[:-1], np.diff(tokens.bounds)
    )


def _find_ngram_runs(
    tokens: TokenizedTexts, ends: np.ndarray, hashes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by hash prefix and position, and a mask marking where each run of equal n-grams starts.

    A hash collision can only split an n-gram's run, and the partial counts are summed later.
    """
    index_mask = np.uint64((1 << len(ends).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(ends), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    ends, is_run_start = ends[order], np.arange(len(ends)) == 0
    for lag in range(length):
        codes = tokens.codes[ends - lag]
        is_run_start[1:] |= codes[1:] != codes[:-1]
    return order, is_run_start


def _with_delimiters(tokens: TokenizedTexts) -> TokenizedTexts:
    """Replace the vocabulary with a space-terminated copy followed by a newline-terminated copy."""
    return tokens._replace(
        vocabulary=pa.concat_arrays(
            [
                _ngrams_to_lines(tokens.vocabulary, b" "),
                _ngrams_to_lines(tokens.vocabulary),
            ]
        )
    )


def _decode_ngrams(tokens: TokenizedTexts, ends: np.ndarray, length: int) -> pa.Array:
    """Decode the n-grams ending at ``ends`` into lines. ``tokens`` must come from :func:`_with_delimiters`."""
    codes = np.column_stack(
        [tokens.codes[ends - lag] for lag in reversed(range(length))]
    )
    codes[:, -1] += len(tokens.vocabulary) // 2
    return _concat_slices(
        tokens.vocabulary.take(codes.ravel()), np.arange(0, codes.size + 1, length)
    )


def _token_hashes(tokens: TokenizedTexts) -> np.ndarray:
    return pd.util.hash_array(
        tokens.vocabulary.to_numpy(zero_copy_only=False), categorize=False
    ).take(tokens.codes)


def _hash_token_ngrams(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the rolling hash of the ``length`` tokens ending at each position."""
    hashes = token_hashes
    for _ in range(length - 1):
        hashes = np.roll(hashes, 1) * HASH_BASE + token_hashes
    return hashes


def _hash_ngram_strings(ngrams: pa.Array) -> np.ndarray:
    """Hash space-separated n-gram strings, consistently with :func:`_hash_token_ngrams`."""
    token_lists = pc.split_pattern(ngrams, " ")
    words = token_lists.flatten().dictionary_encode()
    bounds = token_lists.offsets.to_numpy()
    token_hashes = _token_hashes(
        TokenizedTexts(words.dictionary, words.indices.to_numpy(), bounds)
    )
    lengths = np.diff(bounds)
    hashes = np.zeros(len(ngrams), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = _hash_token_ngrams(token_hashes, length)[
            bounds[1:][lengths == length] - 1
        ]
    return hashes


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a bounded-size Bloom filter over ``ngrams``. False positives add work but never change results."""
    bloom_filter = np.zeros(
        min(ngrams.count() // GRAMS_PER_SLOT + 1, MAX_SIEVE_SLOTS), np.int64
    )
    num_slots = len(bloom_filter)

    def build_partial_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = np.zeros(num_slots, np.int64)
        starts = np.arange(0, num_slots, SLOTS_PER_BLOCK)
        for batch in _coalesce_batches(batches):
            np.bitwise_or.at(
                partial_filter,
                *_bloom_slots_and_masks(_hash_ngram_strings(batch["gram"]), num_slots),
            )
        yield pa.record_batch(
            {
                "start": starts,
                "bits": [
                    block.tobytes() for block in np.split(partial_filter, starts[1:])
                ],
            }
        )

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce(
            _unpack_values(blocks, "bits", np.int64).reshape(len(blocks), -1)
        )
        return pa.table({"start": blocks["start"][:1], "bits": [bits.tobytes()]})

    partial_blocks = ngrams.select("gram").mapInArrow(
        build_partial_filter, "start long, bits binary"
    )
    merged = (
        partial_blocks.groupBy("start")
        .applyInArrow(merge_blocks, partial_blocks.schema)
        .toArrow()
    )
    if len(merged):
        bloom_filter[:] = _unpack_values(merged.sort_by("start"), "bits", np.int64)
    return bloom_filter


def _bloom_slots_and_masks(
    hashes: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot index and bit mask for each hash."""
    mask_indices = ((hashes >> 20) & (len(BLOOM_BIT_MASKS) - 1)).view(np.int64)
    return (((hashes >> 32) * num_slots) >> 32).view(np.int64), BLOOM_BIT_MASKS[
        mask_indices
    ]


def _bloom_might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots, masks = _bloom_slots_and_masks(hashes, len(bloom_filter))
    return (bloom_filter[slots] & masks) == masks
