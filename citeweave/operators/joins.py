"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.jvm import broadcast_threshold, estimated_bytes
from citeweave.runtime import repartition_if_small, task_count

PAIRS_PER_TILE = 250_000
TILES_PER_TASK = 4
SIZING_SAMPLE_FRACTION = 1 / 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, /, **dfs: DataFrame) -> DataFrame:
    """Like :func:`union_all`, but record the name of each row's source DataFrame in ``source_col``."""
    return union_all(df.withColumn(source_col, F.lit(name)) for name, df in dfs.items())


def fill_missing_keys(
    report: DataFrame, counts: Sequence[str] | None = None, /, **keys: Iterable[object]
) -> DataFrame:
    """Reindex a small report to one row per combination of the given key values.

    Nulls in the ``counts`` columns (by default, all numeric columns) are filled with 0.
    """
    key_combinations = report.sparkSession.range(1, numPartitions=1).select()
    for name, values in keys.items():
        key_combinations = key_combinations.withColumn(
            name, F.explode(F.lit(list(values)))
        )
    return key_combinations.join(report, list(keys), "left").fillna(0, counts)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique keys, preserving the column order of ``rows``.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both inputs come directly from a shuffle and no later step relies on
    their partitioning. Adding a flag derived from the key to the join keys guarantees both conditions.
    The flag is almost always false, so it adds very little to a compressed shuffle. It is the last join
    key because Spark's fast prefix sort only helps when the first key distinguishes the rows.
    """
    keys, input_columns = _key_list(on), rows.columns
    if not is_broadcastable(table):
        flag_expr = f"hash({', '.join(keys)}) = 0 AS _route"
        rows = rows.selectExpr("*", flag_expr)
        table = table.selectExpr("*", flag_expr)
        keys = [*keys, "_route"]
    joined = rows.join(table, keys, how)
    ordered_columns = dict.fromkeys(input_columns + joined.columns)
    return joined.selectExpr(
        *(f"`{name}`" for name in ordered_columns if name != "_route")
    )


def attach_endpoints(
    pairs: DataFrame, papers: DataFrame, how: str = "inner", key: str = "paper_id"
) -> DataFrame:
    """Join ``papers`` to both endpoints, adding its columns as ``src_<name>`` and ``dst_<name>``.

    Ids must match exactly. An inner join drops pairs with an unknown id, and a duplicate id in
    ``papers`` duplicates its pairs.
    """
    for endpoint in ("src", "dst"):
        pairs = lookup(
            pairs, _prefix_endpoint_columns(papers, endpoint, key), endpoint, how
        )
    return pairs


def attach_endpoints_salted(
    pairs: DataFrame, papers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like :func:`attach_endpoints`, but salt hot keys to balance expensive downstream work.

    AQE only splits a partition once it is five times the median size. Here any paper whose pairs would
    fill a sizable part of a task is salted, and its row is replicated for each salt value.
    Sampling only detects hot papers and never affects the result. ``pairs`` is evaluated twice.
    """
    if is_broadcastable(papers):
        return attach_endpoints(repartition_if_small(pairs), papers, how)
    salt_counts = F.broadcast(_compute_salt_counts(pairs))
    num_salts = F.coalesce("_salts", F.lit(1))
    replicated_papers = papers.join(salt_counts, "paper_id", "left").select(
        *papers.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    )
    for side in ("src", "dst"):
        salted_pairs = pairs.join(
            salt_counts.withColumnRenamed("paper_id", side), side, "left"
        ).select(
            *pairs.columns,
            F.pmod(F.xxhash64("src", "dst"), num_salts).alias(f"{side}_salt"),
        )
        pairs = lookup(
            salted_pairs,
            _prefix_endpoint_columns(replicated_papers, side, "paper_id"),
            [side, f"{side}_salt"],
            how,
        ).drop(f"{side}_salt")
    return pairs


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that distributes each hot key's matches across tasks.

    A hot key can be too small in bytes for AQE to detect and still produce billions of matches.
    Its cross product is split into a grid of tiles. Each left row is replicated to one grid row and each
    right row to one grid column, so every match is produced exactly once. Sampling only sizes the tiles
    and never affects the result. Both inputs are evaluated twice and should be cheap to read.
    """
    keys = _key_list(on)
    num_tasks = task_count(left.sparkSession)
    grids = _compute_hot_key_grids(
        left, right, keys, max_tiles=num_tasks * TILES_PER_TASK
    )
    if grids is not None:
        left = _replicate_to_tiles(left, grids, keys, fixed="_row", free="_column")
        right = _replicate_to_tiles(right, grids, keys, fixed="_column", free="_row")
        keys += ["_row", "_column"]
    # An explicit partition count and join hint keep small inputs with many matches spread over all cores.
    joined = (
        left.repartition(num_tasks, *keys)
        .hint("merge")
        .join(right.repartition(num_tasks, *keys), keys)
    )
    return joined.drop("_row", "_column")


def _key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's broadcast threshold."""
    return estimated_bytes(table) <= broadcast_threshold(table.sparkSession)


def _prefix_endpoint_columns(papers: DataFrame, endpoint: str, key: str) -> DataFrame:
    return papers.toDF(
        *(endpoint if name == key else f"{endpoint}_{name}" for name in papers.columns)
    )


def _compute_salt_counts(pairs: DataFrame) -> DataFrame:
    """Estimate the number of salt values (``_salts``) for each of a bounded number of hot papers."""
    num_buckets = task_count(pairs.sparkSession) * TILES_PER_TASK
    endpoints = (
        pairs.sample(SIZING_SAMPLE_FRACTION, seed=0)
        .select(F.explode(F.array("src", "dst")).alias("paper_id"))
        .dropna()
    )
    # The rollup's first row is the grand total, which counts two endpoints per pair.
    counts = (
        endpoints.rollup("paper_id")
        .count()
        .orderBy(F.desc("count"))
        .limit(2 * num_buckets + 1)
        .toArrow()
    )
    sampled_pair_count = max(counts["count"].to_pylist(), default=2) / 2
    num_salts = F.ceil(F.col("count") * num_buckets / sampled_pair_count).alias(
        "_salts"
    )
    return (
        pairs.sparkSession.createDataFrame(counts)
        .select("paper_id", num_salts)
        .filter("_salts > 1")
        .dropna()
    )


def _compute_hot_key_grids(
    left: DataFrame, right: DataFrame, keys: list[str], max_tiles: int
) -> DataFrame | None:
    """Compute grid shapes for up to ``max_tiles`` hot keys; any other key has under ``1 / max_tiles`` of the work."""
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    hot_keys = (
        tagged_keys.sample(SIZING_SAMPLE_FRACTION, seed=0)
        .groupBy(keys)
        .agg(
            F.expr(f"(count_if(_left) + 0.5D) / {SIZING_SAMPLE_FRACTION}D AS _height"),
            F.expr(
                f"(count_if(NOT _left) + 0.5D) / {SIZING_SAMPLE_FRACTION}D AS _width"
            ),
        )
        .selectExpr("*", f"ceil(_height * _width / {PAIRS_PER_TILE}) AS _tiles")
        .filter("_tiles > 1")
        .orderBy(F.desc("_tiles"))
        .limit(max_tiles)
        .toArrow()
    )
    if not hot_keys.num_rows:
        return None
    tile_count_expr = f"least(_tiles, {max_tiles})"
    return left.sparkSession.createDataFrame(hot_keys).selectExpr(
        *keys,
        f"least(ceil(sqrt({tile_count_expr} * _height / _width)), {tile_count_expr}) AS _row_count",
        f"ceil({tile_count_expr} / _row_count) AS _column_count",
    )


def _replicate_to_tiles(
    rows: DataFrame, grids: DataFrame, keys: list[str], fixed: str, free: str
) -> DataFrame:
    return rows.join(F.broadcast(grids), keys, "left").select(
        *rows.columns,
        F.pmod(F.xxhash64(*rows.columns), F.expr(f"coalesce({fixed}_count, 1)")).alias(
            fixed
        ),
        F.expr(f"explode(sequence(0, coalesce({free}_count, 1) - 1)) AS {free}"),
    )
