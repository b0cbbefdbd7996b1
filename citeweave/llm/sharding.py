"""Sharding by vector bin packing with the dot-product heuristic (Panigrahy et al., 2011).

Each document group is a load vector of bytes, tokens and rows. Groups are assigned in descending order of
load to the shard that maximizes the dot product of the vector and the residual capacity. The few heavy groups
are packed first. The remaining capacity is divided among partitions (lanes), which pack the rest in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import total
from citeweave.llm.columns import (
    PassthroughColumns,
    named,
    exclusive_running_sum,
    text_of,
    word_count,
)
from citeweave.operators.joins import lookup
from citeweave.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_with_cleanup,
    compute_aggregates,
    task_count,
)

DIMENSIONS = ("size", "tokens", "rows")
# Weight of each dimension in the dot product. Bytes take priority when all three cannot be balanced.
DIMENSION_WEIGHTS = (8, 1, 1)
ROW_OVERHEAD_BYTES = 8
BUCKETS_PER_TASK = 8
SPLITS_PER_SHARD = 16
# A group is heavy if it exceeds this fraction of a shard's capacity in any dimension,
# so there are at most 3 / HEAVY_SHARE heavy groups per shard.
HEAVY_SHARE = 1 / 256


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_column: str | None = None,
    token_column: str | None = None,
    max_overflow: float = 0.1,
    lane_rows: int = 50_000,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 8), ``shard`` (0-based) and ``slot`` (contiguous, 0-based per shard).

    Bytes, tokens and rows are balanced jointly. Token counts come from ``token_column``, falling back to word
    counts. Rows with the same ``group_column`` value (by default, the text) share a shard; null and empty values
    form one group. A group is split, by id and text, only if it alone exceeds a shard's byte capacity by more
    than ``max_overflow``. Rows with the same id and text always get adjacent slots in one shard; null ids are
    treated as regular values. ``shard`` is deterministic regardless of input order or partitioning.

    Each task packs the groups for about ``max(lane_rows, 64 * shards)`` rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = text_of(text_column)
    row_hash = F.xxhash64(named(id_column), text)
    buckets_per_shard = -(
        -BUCKETS_PER_TASK * task_count(documents.sparkSession) // shards
    )
    passthrough = PassthroughColumns(
        documents,
        group=F.xxhash64(text_of(group_column or text_column)),
        identity=row_hash,
        slab=F.pmod(F.xxhash64(row_hash), F.lit(buckets_per_shard)),
        size=F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES,
        tokens=(
            F.greatest(named(token_column).cast("long"), F.lit(0))
            if token_column
            else word_count(text)
        ),
        rows=F.lit(1),
    )
    loads = materialize(passthrough.rows.drop(*passthrough.aliases))
    totals = compute_aggregates(loads, **{name: total(name) for name in DIMENSIONS})
    capacity = {name: max(totals[name], 1) / shards for name in DIMENSIONS}
    unit = _packing_unit(loads, capacity["size"] * (1 + max_overflow), shards)
    lane_count = totals["rows"] // max(lane_rows, 64 * shards) + 1
    assignments = materialize_with_cleanup(
        _assign_units_to_shards,
        loads.withColumn("unit", unit),
        capacity,
        shards,
        lane_count,
    )

    bucket_sizes = (
        lookup(loads.withColumn("unit", unit), assignments, "unit")
        .groupBy("shard", "slab")
        .count()
    )
    bucket_offsets = materialize(
        bucket_sizes.withColumn(
            "start", exclusive_running_sum("count", ["shard"], ["slab"])
        )
    )
    drop_scratch_tables(loads)
    with_shards = lookup(passthrough.rows.withColumn("unit", unit), assignments, "unit")
    # Safe to broadcast: there are at most BUCKETS_PER_TASK buckets per task, plus one per shard.
    with_slots = with_shards.join(
        F.broadcast(bucket_offsets), ["shard", "slab"]
    ).withColumn(
        "slot",
        F.col("start") + exclusive_running_sum("rows", ["shard", "slab"], ["identity"]),
    )
    return passthrough.restore(with_slots, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def pack_vectors(
    vectors: np.ndarray,
    capacity: np.ndarray,
    weights: Sequence[float] = DIMENSION_WEIGHTS,
) -> np.ndarray:
    """Return the bin index for each row of ``vectors``. ``capacity`` has one row per bin.

    Residual capacity is clamped at zero, so a bin that overflows in one dimension can still fill up in the others.
    """
    residual = capacity.copy()
    bins = np.empty(len(vectors), np.int32)
    weighted = vectors * weights
    for index in np.argsort(-weighted.sum(axis=1), kind="stable"):
        best_bin = bins[index] = (residual @ weighted[index]).argmax()
        residual[best_bin] = np.maximum(residual[best_bin] - vectors[index], 0)
    return bins


def _packing_unit(loads: DataFrame, max_size: float, shards: int) -> Column:
    """Return each row's group key, salted if the group is oversized.

    Oversized groups are safe to collect because there are fewer of them than shards.
    """
    oversized = (
        loads.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > max_size)
        .collect()
    )
    salted_key = F.xxhash64(
        "group", F.pmod("identity", F.lit(SPLITS_PER_SHARD * shards))
    )
    return F.when(
        F.col("group").isin([row.group for row in oversized]), salted_key
    ).otherwise(F.col("group"))


def _assign_units_to_shards(
    loads: DataFrame, capacity: dict[str, float], shards: int, lanes: int
) -> DataFrame:
    """Assign a ``shard`` to each ``unit``. Vectors are normalized so that shard capacity is 1 in every dimension."""
    units = materialize(
        loads.groupBy("unit").agg(
            *((F.sum(name) / capacity[name]).alias(name) for name in DIMENSIONS)
        )
    )
    is_heavy = F.greatest(*DIMENSIONS) > HEAVY_SHARE
    heavy_units = units.filter(is_heavy).toArrow().sort_by("unit")
    residual = np.ones((shards, len(DIMENSIONS)))
    heavy_shards = pack_vectors(_to_load_vectors(heavy_units), residual)
    np.subtract.at(residual, heavy_shards, _to_load_vectors(heavy_units))
    free_capacity = residual.clip(min=1e-12)
    capacity_shares = free_capacity / free_capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("unit")
        vectors = _to_load_vectors(lane)
        # Rotate the shard order per lane so that tie-breaking does not skew leftover load toward one shard.
        shard_order = np.roll(
            np.arange(shards, dtype=np.int32), lane["lane"][0].as_py()
        )
        bins = pack_vectors(vectors, capacity_shares[shard_order] * vectors.sum(axis=0))
        return pa.table({"unit": lane["unit"], "shard": shard_order[bins]})

    light_units = units.filter(~is_heavy).withColumn(
        "lane", F.pmod("unit", F.lit(lanes))
    )
    schema = "unit long, shard int"
    heavy_assignments = loads.sparkSession.createDataFrame(
        pa.table({"unit": heavy_units["unit"], "shard": heavy_shards}), schema
    )
    return (
        light_units.groupBy("lane")
        .applyInArrow(pack_lane, schema)
        .union(heavy_assignments)
    )


def _to_load_vectors(units: pa.Table) -> np.ndarray:
    return np.column_stack([units[name].to_numpy() for name in DIMENSIONS])
