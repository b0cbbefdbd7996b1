"""Exact Jaccard similarity joins over rows with a set-valued column.

Each row's set is stored in ``terms`` as ascending integers, ideally numbered so that rare terms come first.

1. Deduplication: rows with identical sets are grouped, so any number of duplicates costs one comparison.
2. Prefix filtering: two similar sets share a term in their prefixes (Bayardo et al., WWW 2007). Each set
   gets one join key per prefix term, and only sets with a common key become candidate pairs.
3. Skew handling: a hot key is extended with the next term its sets may share, so the number of keys grows
   with the input. If its sets are dissimilar and fit in one task, that task extends the key locally without
   another shuffle. Keys that remain too large are split into bounded-size tiles distributed across tasks.
4. Verification: within a tile, :mod:`citeweave.kernels.sets` prunes candidates and verifies the rest on the
   full sets. A pair is emitted only under its first shared terms, so no deduplication shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from citeweave.functions.columns import floor_divide, total
from citeweave.functions.pairs import count_unordered_pairs
from citeweave.functions.sets import similarity_bound
from citeweave.kernels.sets import find_similar_sets
from citeweave.operators.joins import TILES_PER_TASK, lookup, union_all
from citeweave.runtime import (
    materialize,
    materialize_measured,
    repartition_if_small,
    task_count,
)

# Size limits for each side (left and right) of a tile. Measured in terms, so longer sets mean fewer rows per tile.
MIN_TERMS_PER_SIDE = 20_000
MAX_TERMS_PER_SIDE = 150_000
# Keys that need no tiling are compared in bundles of about this size.
TERMS_PER_BUNDLE = 300_000
MEMBERS_PER_SHARD = 64
# If a key is still hot at this length, its sets are near-duplicates that longer keys would not separate.
MAX_KEY_TERMS = 3
# A key with dissimilar sets is extended within a single task if it fills at most this many tile sides.
MAX_SIDES_PER_UNSPLIT_KEY = 24
# MinHash count and approximate sample size used to estimate the similarity of a key's sets.
SIMILARITY_HASH_COUNT = 4
SAMPLED_TERMS_PER_SIDE = 2000

MAX_BROADCAST_TERMS = 1_000_000
BATCHES_PER_PROBE = 5


class SetGroups:
    """Rows grouped by identical, non-empty ``terms``.

    Groups are compared only if their ``block`` columns match. Rows that differ in ``split_by``
    form separate groups that are still compared. The materialized ``table`` has one row per group
    with those columns, a unique ``group`` ID, the row count (``copies``) and the given ``aggregations``.
    """

    def __init__(
        self,
        rows: DataFrame,
        block: Sequence[str] = (),
        split_by: Sequence[str] = (),
        **aggregations: Column,
    ) -> None:
        groups = (
            rows.groupBy("terms", *block, *split_by)
            .agg(
                F.count("*").alias("copies"),
                *(expr.alias(name) for name, expr in aggregations.items()),
            )
            .withColumn("group", F.monotonically_increasing_id())
            .filter(F.size("terms") > 0)
            .dropna(subset=["terms", *block])
        )
        size = F.size("terms").cast("long")
        self.table, metrics = materialize_measured(
            groups, terms=total(size), filed_terms=total(size * size)
        )
        self.block = list(block)
        self.term_count: int = metrics["terms"]
        # Upper bound on the number of terms transferred when each set is replicated to all of its join keys.
        self.filed_term_count: int = metrics["filed_terms"]

    @property
    def details(self) -> StructType:
        """The schema of the columns included for each side of a group pair."""
        return self.table.drop("terms").schema

    def own_pairs(self) -> DataFrame:
        """Pair each group with itself, using the output schema of :func:`similar_groups`."""
        suffixed_columns = (
            f"{name} AS {name}_{side}" for side in "ab" for name in self.details.names
        )
        return self.table.selectExpr(
            *suffixed_columns, "size(terms) AS shared", "size(terms) AS combined"
        )


class SetIndex(SetGroups):
    """Groups that can be expanded back into their member rows.

    ``members`` holds each row's ``attributes`` with its ``group``. The members of a group are hashed
    into shards, so a large group is expanded across many tasks.
    """

    def __init__(self, rows: DataFrame, block: Sequence[str] = ()) -> None:
        super().__init__(rows, block)
        self.attributes = [
            name for name in rows.columns if name not in ("terms", *block)
        ]
        self.members = _get_group_members(rows, self.table, block, self.attributes)

    def members_of(self, group_pairs: DataFrame, side: str) -> DataFrame:
        """Join one side ('a' or 'b') of the pairs from :func:`_explode_shard_pairs` to its member rows."""
        members = self.members.toDF(
            *(f"{name}_{side}" for name in self.members.columns)
        )
        return lookup(group_pairs, members, [f"group_{side}", f"shard_{side}"])


GroupJoin = Callable[[SetGroups, float], DataFrame]


def similar_groups(groups: SetGroups, max_distance: float) -> DataFrame:
    """Return each unordered pair of distinct groups with a Jaccard distance strictly below ``max_distance``.

    The result has every group column except ``terms`` as ``<name>_a`` and ``<name>_b``, plus the sizes
    of the intersection (``shared``) and union (``combined``).
    """
    threshold = similarity_bound(max_distance)
    return prefix_filter_join(
        groups, threshold, F.col("terms"), exact_prefix_length(threshold)
    )


def exact_prefix_length(threshold: Fraction) -> Column:
    """Return the prefix length that guarantees a shared term with every similar set."""
    size = F.size("terms").cast("long")
    return (
        size - floor_divide(size * threshold.numerator, threshold.denominator)
    ).cast("int")


def prefix_filter_join(
    groups: SetGroups, threshold: Fraction, terms: Column, prefix_length: Column
) -> DataFrame:
    """Return similar group pairs that share a term within the first ``prefix_length`` entries of ``terms``."""
    keyed_df = _explode_prefix_keys(
        repartition_if_small(groups.table).withColumn("terms", terms),
        groups.block,
        prefix_length,
    )
    comparator = _TileComparator(
        threshold, groups.details, groups.details, ordered=True
    )
    self_join_df = keyed_df.selectExpr("*", "true AS on_left", "true AS on_right")
    return _filter_same_block(
        _compare_in_tiles(self_join_df, [groups], comparator), groups.block
    )


def find_matching_groups(
    queries: SetGroups, corpus: SetGroups, max_distance: float
) -> DataFrame:
    """Return similar group pairs between ``queries`` (side a) and ``corpus`` (side b).

    If ``queries`` is small enough to broadcast, ``corpus`` is scanned without being shuffled by key.
    """
    threshold = similarity_bound(max_distance)
    comparator = _TileComparator(
        threshold, queries.details, corpus.details, ordered=False
    )
    left = _explode_prefix_keys(
        queries.table, queries.block, exact_prefix_length(threshold)
    )
    right = _explode_prefix_keys(
        repartition_if_small(corpus.table), corpus.block, exact_prefix_length(threshold)
    )
    if queries.filed_term_count <= MAX_BROADCAST_TERMS:
        pairs = _compare_with_broadcast(left, right, comparator)
    else:
        keyed_df = union_all(
            [
                left.withColumn("on_left", F.lit(True)),
                right.withColumn("on_left", F.lit(False)),
            ]
        )
        keyed_df = keyed_df.withColumn("on_right", ~F.col("on_left"))
        pairs = _compare_in_tiles(keyed_df, [queries, corpus], comparator)
    return _filter_same_block(pairs, queries.block)


def find_similar_rows(
    rows: DataFrame,
    max_distance: float,
    block: Sequence[str] = (),
    join: GroupJoin = similar_groups,
) -> DataFrame:
    """Return similar row pairs with ``paper_id_a < paper_id_b`` and all attributes suffixed by side."""
    attributes = [name for name in rows.columns if name not in ("terms", *block)]
    # Store the attributes of single-row groups inline, so pairs of such groups need no shuffle.
    singleton_aggs = {
        name: F.when(F.count("*") == 1, F.first(name)) for name in attributes
    }
    groups = SetGroups(rows, block, **singleton_aggs)
    group_pairs = join(groups, max_distance).unionByName(
        groups.own_pairs().filter("copies_a > 1")
    )
    group_id_exprs = (
        f"if(copies_a + copies_b > 2, group_{side}, NULL) AS group_{side}"
        for side in "ab"
    )
    columns = [
        *(f"{name}_{side}" for name in attributes for side in "ab"),
        "shared",
        "combined",
    ]
    matches_df = materialize(
        group_pairs.selectExpr(*columns, *group_id_exprs, "copies_a", "copies_b")
    )
    expanded_df = _expand_duplicates(
        matches_df.filter("group_a IS NOT NULL"), rows, groups, attributes
    )
    # Pairs within a group appear in both orders; pairs across groups appear once, in either order.
    expanded_df = expanded_df.filter(
        "paper_id_a < paper_id_b OR (paper_id_a > paper_id_b AND group_a <> group_b)"
    )
    pairs = (
        matches_df.filter("group_a IS NULL AND paper_id_a <> paper_id_b")
        .select(columns)
        .union(expanded_df.select(columns))
    )
    ordered_columns = (
        f"if(paper_id_a < paper_id_b, {name}_{side}, {name}_{other_side}) AS {name}_{side}"
        for name in attributes
        for side, other_side in ("ab", "ba")
    )
    return pairs.selectExpr(*ordered_columns, "shared", "combined")


def find_matching_rows(
    queries: SetIndex, corpus: SetIndex, max_distance: float
) -> DataFrame:
    """Return similar row pairs between ``queries`` (side a) and ``corpus`` (side b)."""
    group_pairs = _explode_shard_pairs(
        find_matching_groups(queries, corpus, max_distance)
    )
    return corpus.members_of(queries.members_of(group_pairs, "a"), "b")


def count_similar_rows(
    rows: DataFrame,
    max_distance: float,
    block: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Return similar group pairs with ``pairs``, the number of unordered row pairs each represents.

    Counts are computed from group sizes without expanding duplicates, so a huge group costs no more than one row.
    """
    groups = SetGroups(rows, block, split_by)
    cross_group_df = similar_groups(groups, max_distance).withColumn(
        "pairs", F.col("copies_a") * F.col("copies_b")
    )
    within_group_df = (
        groups.own_pairs()
        .filter("copies_a > 1")
        .withColumn("pairs", count_unordered_pairs("copies_a"))
    )
    return cross_group_df.unionByName(within_group_df)


@dataclass(frozen=True)
class _TileComparator:
    """Finds similar pairs between the two sides of a tile. Set ``ordered`` for a self-join."""

    bound: Fraction
    left_details: StructType
    right_details: StructType
    ordered: bool

    @property
    def schema(self) -> StructType:
        schemas = {"a": self.left_details, "b": self.right_details}
        fields = [
            StructField(f"{field.name}_{side}", field.dataType)
            for side in schemas
            for field in schemas[side]
        ]
        return StructType(
            [
                *fields,
                StructField("shared", IntegerType()),
                StructField("combined", IntegerType()),
            ]
        )

    def pairs(self, left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        left_details = left.select(self.left_details.names).combine_chunks()
        right_details = right.select(self.right_details.names).combine_chunks()
        names = self.schema.names
        for left_idx, right_idx, intersection_sizes, union_sizes in find_similar_sets(
            left, right, self.bound, self.ordered
        ):
            sizes = [intersection_sizes.astype("int32"), union_sizes.astype("int32")]
            yield from pa.table(
                [*left_details.take(left_idx), *right_details.take(right_idx), *sizes],
                names,
            ).to_batches()


def _explode_prefix_keys(
    sets_df: DataFrame, block: Sequence[str], prefix_length: Column
) -> DataFrame:
    """Return one row per set and prefix term, with its ``position`` and a join ``key`` hashed from term and block."""
    prefix_df = sets_df.select(
        "*", F.posexplode(F.slice("terms", 1, prefix_length)).alias("position", "term")
    )
    return prefix_df.select(
        *sets_df.columns,
        "position",
        F.lit(1).alias("depth"),
        F.xxhash64("term", *block).alias("key"),
    )


def _filter_same_block(pairs: DataFrame, block: Sequence[str]) -> DataFrame:
    """Keep pairs whose ``block`` columns match, since join keys only hash the block and may collide."""
    return pairs.filter(
        " AND ".join(["true", *(f"{name}_a = {name}_b" for name in block)])
    )


def _compare_with_broadcast(
    left: DataFrame, right: DataFrame, comparator: _TileComparator
) -> DataFrame:
    broadcast_left = left.sparkSession.sparkContext.broadcast(left.toArrow())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_PROBE):
            yield from comparator.pairs(
                broadcast_left.value, pa.Table.from_batches(chunk)
            )

    return right.mapInArrow(probe, comparator.schema)


def _compare_in_tiles(
    keyed_df: DataFrame, sources: Sequence[SetGroups], comparator: _TileComparator
) -> DataFrame:
    """Compare ``on_left`` rows with ``on_right`` rows that have the same join key."""

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        yield from comparator.pairs(
            tile.filter(tile["on_left"]), tile.filter(tile["on_right"])
        )

    num_tasks = task_count(keyed_df.sparkSession)
    term_count = sum(source.term_count for source in sources)
    shuffled_term_count = sum(source.filed_term_count for source in sources)
    terms_per_side = min(
        max(term_count // (TILES_PER_TASK * num_tasks), MIN_TERMS_PER_SIDE),
        MAX_TERMS_PER_SIDE,
    )
    if term_count > terms_per_side:
        sized_df, added_terms = _with_grid_shapes(
            keyed_df, comparator.bound, terms_per_side
        )
        tiled_df = _cut_into_tiles(sized_df).select(*keyed_df.columns, "tile")
        shuffled_term_count = shuffled_term_count + added_terms
    else:
        tiled_df = keyed_df.withColumn("tile", F.lit(None).cast("long"))

    num_bundles = num_tasks * max(
        1, math.ceil(shuffled_term_count / TERMS_PER_BUNDLE / num_tasks)
    )
    return (
        tiled_df.withColumn("bundle", F.pmod(F.hash("key", "tile"), F.lit(num_bundles)))
        .repartitionById(num_tasks, "bundle")
        .groupBy("bundle", "tile")
        .applyInArrow(compare_tile, comparator.schema)
    )


def _with_grid_shapes(
    keyed_df: DataFrame, threshold: Fraction, terms_per_side: int, depth: int = 1
) -> tuple[DataFrame, int]:
    """Add each key's tile grid ``height`` and ``width``, and count the terms replicated by key extension.

    A hot key that a single task cannot handle is replaced by longer keys when that replicates less than half
    as many terms as tiling would.
    """

    def count_splits(side_flag: str) -> Column:
        return F.expr(
            f"greatest(ceil(sum(if({side_flag}, size(terms), 0)) / {terms_per_side}), 1)"
        )

    max_position = exact_prefix_length(threshold) + depth - 1
    height = count_splits("on_left")
    width = count_splits("on_right")
    tiling_cost = F.sum(F.size("terms")) * F.least(height, width) * 2
    extension_cost = F.sum(
        F.size("terms").cast("long") * (max_position - F.col("position"))
    )
    should_extend = (2 * extension_cost < tiling_cost) & F.lit(depth < MAX_KEY_TERMS)
    key_stats_df = keyed_df.groupBy("key").agg(
        height.alias("height"),
        width.alias("width"),
        F.when(should_extend, extension_cost).alias("refiled"),
        F.count("*").alias("sets"),
    )
    fits_single_task = (
        F.greatest("height", "width") <= MAX_SIDES_PER_UNSPLIT_KEY
    ) & F.lit(depth < MAX_KEY_TERMS)
    grids_df, metrics = materialize_measured(
        key_stats_df.filter("height * width > 1"),
        refiled=total("refiled"),
        fitting=F.count_if(fits_single_task),
    )
    if metrics["fitting"]:
        unsplit_keys_df = _find_low_similarity_keys(
            keyed_df, materialize(grids_df.filter(fits_single_task)), terms_per_side
        )
        grids_df, metrics = materialize_measured(
            grids_df.join(unsplit_keys_df, "key", "left_anti"), refiled=total("refiled")
        )
    sized_df = lookup(keyed_df, grids_df.drop("sets"), "key", "left").fillna(
        1, ["height", "width"]
    )
    if not metrics["refiled"]:
        return sized_df, 0

    # Pad every set with the same sentinel terms, so pairs with no further term in common still share a key.
    extended_df = (
        sized_df.filter("refiled IS NOT NULL")
        .withColumn(
            "position", F.explode(F.sequence(F.col("position") + 1, max_position))
        )
        .withColumn(
            "key",
            F.expr(
                "xxhash64(key, get(terms, position), greatest(position - size(terms), -1))"
            ),
        )
        .withColumn("depth", F.lit(depth + 1))
    )
    extended_sized_df, added_terms = _with_grid_shapes(
        extended_df.select(keyed_df.columns), threshold, terms_per_side, depth + 1
    )
    return (
        sized_df.filter("refiled IS NULL").unionByName(extended_sized_df),
        metrics["refiled"] + added_terms,
    )


def _find_low_similarity_keys(
    keyed_df: DataFrame, grids_df: DataFrame, terms_per_side: int
) -> DataFrame:
    """Return the keys in ``grids_df`` whose estimated similar pair count is below 10% of the pairs in one tile.

    Sampling only determines where sets are compared and never affects the join result.
    """
    stride = max(terms_per_side // SAMPLED_TERMS_PER_SIDE, 1)
    min_hashes = (
        f"array_min(transform(terms, term -> hash({seed}, term)))"
        for seed in range(SIMILARITY_HASH_COUNT)
    )
    sample_df = keyed_df.filter(f"pmod(hash(group), {stride}) = 0").selectExpr(
        "key", f"hash({', '.join(min_hashes)}) AS band"
    )
    band_counts_df = (
        lookup(sample_df, grids_df, "key", "left_semi").groupBy("key", "band").count()
    )
    pair_estimates_df = band_counts_df.groupBy("key").agg(
        F.expr(f"sum(count * (count - 1D)) * {stride**2} AS alike")
    )
    has_low_similarity = "coalesce(alike, 0) < sets / height * sets / width / 10"
    return (
        grids_df.join(pair_estimates_df, "key", "left")
        .filter(has_low_similarity)
        .select("key")
    )


def _cut_into_tiles(placed: DataFrame) -> DataFrame:
    """Add a ``tile`` column, which is null for keys that need no splitting.

    Larger keys are split into a grid. Each left set is replicated across one grid row and each right
    set across one grid column, so every left-right pair is compared in exactly one tile.
    """
    placed = placed.selectExpr(
        "*",
        "if(on_left, pmod(xxhash64(group), height), NULL) AS own_row",
        "if(on_right, pmod(xxhash64(group), width), NULL) AS own_column",
    )
    cells_expr = """explode(if(height * width = 1, array(0L), array_union(
        if(on_left, sequence(own_row * width, own_row * width + width - 1), array()),
        if(on_right, sequence(own_column, height * width - 1, width), array())))) AS cell"""
    return placed.selectExpr("*", cells_expr).withColumns(
        {
            "on_left": F.expr("cell div width <=> own_row"),
            "on_right": F.expr("cell % width <=> own_column"),
            "tile": F.expr("if(height * width = 1, NULL, xxhash64(key, cell))"),
        }
    )


def _get_group_members(
    rows: DataFrame, groups: DataFrame, block: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the ``group``, ``shard`` and ``attributes`` of each row that belongs to one of ``groups``."""
    shard = F.pmod(F.xxhash64(*attributes), _shard_count("copies")).alias("shard")
    return lookup(rows, groups, ["terms", *block]).select("group", shard, *attributes)


def _expand_duplicates(
    group_pairs: DataFrame,
    rows: DataFrame,
    groups: SetGroups,
    attributes: Sequence[str],
) -> DataFrame:
    """Expand group pairs into row pairs by joining each group that has duplicates to its members."""
    duplicate_groups = materialize(groups.table.filter("copies > 1").drop(*attributes))
    members = materialize(
        _get_group_members(rows, duplicate_groups, groups.block, attributes)
    )
    pairs = _explode_shard_pairs(group_pairs)
    for side in "ab":
        join_keys = [f"group_{side}", f"shard_{side}"]
        temp_columns = [f"_{name}" for name in attributes]
        coalesced = {
            f"{name}_{side}": F.coalesce(f"{name}_{side}", f"_{name}")
            for name in attributes
        }
        pairs = (
            lookup(pairs, members.toDF(*join_keys, *temp_columns), join_keys, "left")
            .withColumns(coalesced)
            .drop(*temp_columns)
        )
    return pairs


def _shard_count(copies: str) -> Column:
    return F.ceil(F.col(copies) / MEMBERS_PER_SHARD)


def _explode_shard_pairs(group_pairs: DataFrame) -> DataFrame:
    """Return one row per shard pair, repartitioned across all tasks, to limit the fan-out of member joins."""

    def explode_shards(copies: str) -> Column:
        return F.explode(F.sequence(F.lit(0), _shard_count(copies) - 1))

    return (
        group_pairs.withColumn("shard_a", explode_shards("copies_a"))
        .repartition(
            task_count(group_pairs.sparkSession), "group_a", "shard_a", "group_b"
        )
        .withColumn("shard_b", explode_shards("copies_b"))
    )
