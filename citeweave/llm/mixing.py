"""Weighted source mixing with a hypergeometric splitting tree (Sanders et al., ACM TOMS 2018).

Each source is treated as a word stream, with its documents in seeded random order. The stream is repeated
or truncated to the source's target size and divided into blocks. A tree then splits these exact block quotas
across the output shards with one multivariate hypergeometric draw per node, matching the distribution of a
global shuffle of all blocks. Each shard takes a contiguous range of a permutation of each source's blocks and
shuffles its documents locally. The tree needs only the counts, so no global sort is required.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import offsets
from citeweave.llm.columns import (
    PassthroughColumns,
    let,
    named,
    exclusive_running_sum,
    text_of,
    word_count,
)
from citeweave.operators.joins import lookup
from citeweave.operators.ordering import top_k
from citeweave.runtime import drop_scratch_tables, materialize, task_count

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

BUCKETS_PER_TASK = 8
MIN_SHARDS = 64
WORDS_PER_SHARD = 4_000_000
# Limits the size of the source-by-shard quota table, which is broadcast.
MAX_QUOTA_CELLS = 4_000_000
# NumPy's hypergeometric sampler requires fewer than 1e9 items.
MAX_BLOCKS = 900_000_000
# Number of documents on each side of a stream's cutoff that may be reordered to meet the target.
CUTOFF_NEIGHBOURS = 32

PLAN_SCHEMA = pa.schema(
    [
        ("source", pa.struct([("name", pa.string())])),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        ("stream_words", pa.int64()),
        ("blocks", pa.int64()),
        ("multiplier", pa.int64()),
        ("increment", pa.int64()),
        ("first_draws", pa.list_(pa.int32())),
    ]
)


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = 3,
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and assign each copy to an output shard.

    The budget is ``budget_share`` of the total word count, allocated by :func:`source_targets`. ``weights`` is a
    mapping (missing sources have weight 0) or a function that builds one from the sources (sorted by code point,
    null last). Adds ``size`` (word count), ``source_size``, ``target`` (the source's target word count), ``taken``
    (``size`` times the number of copies) and ``copies`` (each copy's ``epoch``, ``shard`` and ``shuffle_key``).

    Documents are never split, and copy counts within a source differ by at most one. The last few documents are
    chosen to meet the target, usually exactly; the error is at most half a document plus one word. Null is treated
    as a separate source. A text with no words has size 0 and is never sampled. Duplicate rows and ids count as
    separate documents. The result is deterministic for given rows and seed, regardless of order or partitioning.

    By default, ``shards`` scales with the size of the mix. ``block_words`` is increased if the block count would
    exceed ``MAX_BLOCKS``. Raises ``ValueError`` if sources times shards exceeds ``MAX_QUOTA_CELLS``.
    """
    if (
        min(block_words, max_repeats, 1 if shards is None else shards) < 1
        or budget_share < 0
    ):
        raise ValueError(
            "Shards, block size and repeats must be positive, and the budget must not be negative."
        )
    spark = documents.sparkSession
    text = text_of(text_column)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(id_column), text), 1)
    passthrough = PassthroughColumns(
        documents,
        # Wrap the source in a struct to make the join key null-safe.
        source=F.struct(named(source_column).cast("string").alias("name")),
        size=word_count(text),
        rank=sort_key,
        slab=F.shiftright(
            sort_key, 63 - (BUCKETS_PER_TASK * task_count(spark)).bit_length()
        ),
    )
    doc_sizes = materialize(passthrough.rows.drop(*passthrough.aliases))
    bucket_sizes = doc_sizes.groupBy("source", "slab").agg(
        F.sum("size").alias("slab_size"),
        F.count_if(F.col("size") > 0).alias("slab_texts"),
    )
    bucket_start, texts_before = (
        exclusive_running_sum(column, ["source"], ["slab"])
        for column in ("slab_size", "slab_texts")
    )
    buckets = materialize(
        bucket_sizes.withColumns(
            {"slab_start": bucket_start, "texts_before": texts_before}
        )
    )
    sizes = _collect_source_sizes(buckets, MAX_QUOTA_CELLS // (shards or MIN_SHARDS))
    targets = source_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        budget_share,
        max_repeats,
    )
    target_words = math.ceil(sum(targets.values()))
    shards = shards or min(
        max(target_words // WORDS_PER_SHARD, MIN_SHARDS),
        MAX_QUOTA_CELLS // max(len(sizes), 1),
    )
    block_words = max(block_words, target_words // MAX_BLOCKS + 1)
    plan = spark.createDataFrame(
        _build_source_plan(sizes, targets, shards, block_words, seed)
    )

    adjusted_offsets = materialize(
        _rebalance_at_cutoffs(
            _with_stream_offsets(doc_sizes, _find_cutoff_buckets(buckets, plan))
        )
    )
    drop_scratch_tables(doc_sizes)
    document_plan = (
        lookup(
            _with_stream_offsets(passthrough.rows, buckets),
            adjusted_offsets,
            ["source", "middle"],
            "left",
        )
        .withColumn("middle", F.coalesce("moved_middle", "middle"))
        .join(F.broadcast(plan), "source")
        .withColumn("copies", _assign_copies(block_words, max_repeats, shards))
        .withColumn("taken", F.col("size") * F.size("copies"))
    )
    return passthrough.restore(
        document_plan, "size", "source_size", "target", "taken", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **options: Any,
) -> DataFrame:
    """Apply :func:`plan_mix` and return one row per copy, with its ``epoch``, ``shard`` and ``shuffle_key``.

    Each shard is contained in a single partition and sorted by ``shuffle_key``.
    """
    passthrough = PassthroughColumns(
        documents,
        doc_id=named(id_column),
        text=named(text_column),
        source=named(source_column),
    )
    copies = plan_mix(passthrough.rows, weights, **options).select(
        *passthrough.aliases, F.inline("copies")
    )
    partitioned = copies.repartitionById(task_count(documents.sparkSession), "shard")
    shuffled = partitioned.sortWithinPartitions("shard", "shuffle_key")
    return passthrough.restore(shuffled, "epoch", "shard", "shuffle_key")


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget_share: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, capping each source at ``max_repeats`` epochs and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(budget_share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def split_quotas(
    quotas: np.ndarray, shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Split each source's block quota across shards, one row per shard. Shard totals differ by at most one."""
    if shards == 1 or not quotas.any():
        return np.tile(quotas, (shards, 1))
    left_shards = shards // 2
    per_shard, remainder = divmod(int(quotas.sum()), shards)
    left_quotas = rng.multivariate_hypergeometric(
        quotas, per_shard * left_shards + min(remainder, left_shards)
    )
    halves = [(left_quotas, left_shards), (quotas - left_quotas, shards - left_shards)]
    return np.vstack([split_quotas(*half, rng) for half in halves])


def nearest_subset(sizes: Sequence[int], target: int) -> list[bool]:
    """Return a mask selecting the subset of ``sizes`` whose sum is closest to ``target``.

    ``target`` must be between 0 and ``sum(sizes)``. Ties go to the smaller sum, and a later item is selected only
    if the remaining sum cannot be reached with earlier items.
    """
    # Bit n of sums[i] is set if a subset of the first i sizes sums to n.
    sums = list(accumulate(sizes, lambda acc, size: acc | acc << size, initial=1))
    upper_bits = sums[-1] >> target
    lower_bits = sums[-1] & (2 << target) - 1
    below = lower_bits.bit_length() - 1
    above = target + (upper_bits & -upper_bits).bit_length() - 1
    remaining = below if target - below <= above - target else above
    selected = [False] * len(sizes)
    for index in reversed(range(len(sizes))):
        if not sums[index] >> remaining & 1:
            selected[index] = True
            remaining -= sizes[index]
    return selected


def _with_stream_offsets(documents: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add ``middle``, the offset of each document's middle word in its source's stream."""
    start = F.col("slab_start") + exclusive_running_sum(
        "size", ["source", "slab"], ["rank"]
    )
    return documents.join(buckets, ["source", "slab"]).withColumn(
        "middle", start + F.expr("size DIV 2")
    )


def _find_cutoff_buckets(buckets: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the buckets (``slab``) with documents near each stream's cutoff (``cut``), where its last epoch ends."""
    cutoffs = plan.selectExpr(
        "source", "try_mod(stream_words, source_size) AS cut"
    ).filter("cut > 0")
    search_ranges = (
        buckets.join(F.broadcast(cutoffs), "source")
        .filter("slab_start <= cut AND cut < slab_start + slab_size")
        .selectExpr(
            "source",
            "cut",
            f"texts_before - {CUTOFF_NEIGHBOURS} AS low",
            f"texts_before + slab_texts + {CUTOFF_NEIGHBOURS} AS high",
        )
    )
    # Like the plan, both broadcast tables have at most one row per source.
    cutoff_buckets = buckets.join(F.broadcast(search_ranges), "source").filter(
        "low < texts_before + slab_texts AND texts_before < high"
    )
    return cutoff_buckets.select("source", "slab", "slab_start", "cut")


def _rebalance_at_cutoffs(doc_offsets: DataFrame) -> DataFrame:
    """Reorder documents near each cutoff to best meet the target, returning their new offsets as ``moved_middle``."""

    def reorder_neighbours(neighbours: pa.Table) -> pa.Table:
        neighbours = neighbours.sort_by("middle")
        sizes = neighbours["size"].to_numpy()
        start = neighbours["middle"][0].as_py() - int(sizes[0]) // 2
        selected = nearest_subset(sizes.tolist(), neighbours["cut"][0].as_py() - start)
        order = np.argsort(np.logical_not(selected), kind="stable")
        midpoints = start + offsets(sizes[order])[:-1] + sizes[order] // 2
        return (
            neighbours.select(["source", "middle"])
            .take(order)
            .append_column("moved_middle", pa.array(midpoints))
        )

    candidates = doc_offsets.filter("size > 0").withColumn(
        "side", F.expr("middle < cut")
    )
    neighbours = top_k(
        candidates, ["source", "side"], [F.expr("abs(middle - cut)")], CUTOFF_NEIGHBOURS
    )
    schema = "source struct<name: string>, middle long, moved_middle long"
    return (
        neighbours.select("source", "middle", "size", "cut")
        .groupBy("source")
        .applyInArrow(reorder_neighbours, schema)
    )


def _collect_source_sizes(buckets: DataFrame, max_sources: int) -> dict[Source, int]:
    sizes = (
        buckets.groupBy("source.name")
        .agg(F.sum("slab_size"))
        .orderBy(F.asc_nulls_last("name"))
        .take(max_sources + 1)
    )
    if len(sizes) > max_sources:
        raise ValueError(
            f"Over {max_sources} sources are too many for this number of shards."
        )
    return dict(sizes)


def _build_source_plan(
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    shards: int,
    block_words: int,
    seed: int,
) -> pa.Table:
    """Build one row per source, with an affine permutation of its blocks and each shard's start offset in it."""
    quotas = np.array(
        [-(-round(targets[source]) // block_words) for source in sizes], np.int64
    )
    rng = np.random.default_rng(seed)
    shard_quotas = split_quotas(quotas, shards, rng)
    rows = []
    for source, n_blocks, shard_starts in zip(
        sizes, quotas.tolist(), (shard_quotas.cumsum(axis=0) - shard_quotas).T
    ):
        multiplier, increment = rng.integers(1, MAX_BLOCKS, 2).tolist()
        while n_blocks and math.gcd(multiplier, n_blocks) > 1:
            multiplier += 1
        size, target = sizes[source], targets[source]
        row = (
            (source,),
            size,
            float(target),
            round(target),
            n_blocks,
            multiplier,
            increment,
            shard_starts.tolist(),
        )
        rows.append(dict(zip(PLAN_SCHEMA.names, row)))
    return pa.Table.from_pylist(rows, PLAN_SCHEMA)


def _assign_copies(block_words: int, max_repeats: int, shards: int) -> Column:
    """Select the copies whose middle word falls within the stream and assign each to the shard of that word's block."""

    def get_stream_offset(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("middle")

    def build_copy(epoch: Column) -> Column:
        block = F.call_function("div", get_stream_offset(epoch), F.lit(block_words))
        permuted_block = (block * F.col("multiplier") + F.col("increment")) % F.col(
            "blocks"
        )
        shard = let(
            permuted_block,
            lambda value: _search_floor_index(F.col("first_draws"), shards, value),
        )
        return F.struct(
            epoch.alias("epoch"),
            shard.alias("shard"),
            F.xxhash64("rank", epoch).alias("shuffle_key"),
        )

    epochs = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    sampled_epochs = F.filter(
        epochs,
        lambda epoch: (F.col("size") > 0)
        & (get_stream_offset(epoch) < F.col("stream_words")),
    )
    return F.transform(sampled_epochs, build_copy)


def _search_floor_index(sorted_values: Column, length: int, value: Column) -> Column:
    """Binary search for the index of the last element <= ``value``. The first element must be <= ``value``."""

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_values, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(length.bit_length()))]),
        F.lit(0),
        advance,
    )
