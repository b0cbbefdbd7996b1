"""Similarity joins and nearest-neighbour search over titles encoded as sets of hash buckets."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions import vectors
from citeweave.functions.columns import constant_array
from citeweave.functions.pairs import deterministic_uniform
from citeweave.functions.sets import jaccard_distance, min_threshold_tenths
from citeweave.kernels.sets import overlap_counts
from citeweave.operators.joins import lookup, fill_missing_keys
from citeweave.operators.minhash import likely_similar_groups
from citeweave.operators.ordering import top_k
from citeweave.operators.sampling import SEED
from citeweave.operators.set_join import SetGroups, similar_groups, find_similar_rows
from citeweave.operators.tfidf import BUCKETS, TermHasher, TextWeights, fit_text_weights
from citeweave.runtime import materialize, task_count

MAX_DISTANCE = 0.7
JOIN_METHODS = {"exact": similar_groups, "minhash": likely_similar_groups}

# Approximate maximum size of the random groups (cells) used to estimate pair counts.
PAPERS_PER_CELL = 1500


def universal_buckets(weights: TextWeights) -> list[int]:
    """Return the buckets present in every title. Their IDF is 0, so they cannot distinguish titles."""
    return np.flatnonzero(weights.doc_freq["title"] == weights.paper_count).tolist()


def encode_titles(
    term_counts: DataFrame, weights: TextWeights, keep_universal: bool = False
) -> DataFrame:
    """Replace ``title_counts`` with the ``buckets`` and ``terms`` columns from :func:`encode_buckets`."""
    title_buckets = term_counts.withColumn(
        "buckets", vectors.indices("title_counts")
    ).drop("title_counts")
    return encode_buckets(title_buckets, weights, keep_universal)


def encode_buckets(
    titles: DataFrame, weights: TextWeights, keep_universal: bool = False
) -> DataFrame:
    """Normalise ``buckets`` and add ``terms``, their document frequency ranks sorted rarest first.

    Buckets present in every title are dropped unless ``keep_universal`` is set.
    """
    # The column is never null. Marking it non-nullable stops later joins from recomputing it for a null check.
    buckets = F.coalesce("buckets", F.array().cast("array<int>"))
    excluded_buckets = [] if keep_universal else universal_buckets(weights)
    if excluded_buckets:
        buckets = F.array_except(buckets, constant_array(excluded_buckets))
    rarity_rank = constant_array(
        np.argsort(np.argsort(weights.doc_freq["title"], kind="stable"))
    )
    terms = F.sort_array(F.transform("buckets", lambda bucket: rarity_rank[bucket]))
    if weights.hasher.buckets <= np.iinfo(np.int16).max:
        # Downcast to reduce shuffle size: each set is shuffled once per join key and citation.
        terms = terms.cast("array<smallint>")
    return titles.withColumn("buckets", buckets).withColumn("terms", terms)


def title_sets(
    papers: DataFrame, keep: Sequence[str] = (), buckets: int = BUCKETS
) -> DataFrame:
    """Return ``paper_id, pub_year, buckets, terms`` and the ``keep`` columns for every paper.

    Stop words are retained. A null or empty title becomes a single empty token, so such titles match each other;
    a whitespace-only title produces an empty set and matches nothing.
    """
    titles = papers.select("paper_id", "pub_year", "title", *keep)
    term_counts, weights = fit_text_weights(
        titles, TermHasher(buckets=buckets), ["title"]
    )
    return encode_titles(term_counts, weights)


def similar_titles(
    titles: DataFrame,
    max_distance: float = MAX_DISTANCE,
    method: str = "exact",
    block: Sequence[str] = (),
) -> DataFrame:
    """Return unordered pairs of :func:`title_sets` rows with Jaccard distance strictly below ``max_distance``.

    Columns: ``id_a``, ``id_b`` (in sorted order), ``year_a``, ``year_b``, ``shared_buckets``, ``all_buckets``
    and ``jaccard_distance``. ``block`` lists blocking keys: only papers that match on them are compared.
    ``method`` is a key of ``JOIN_METHODS``.
    """
    title_terms = titles.select("paper_id", "pub_year", "terms", *block)
    return find_similar_rows(
        title_terms, max_distance, block, JOIN_METHODS[method]
    ).select(
        F.col("paper_id_a").alias("id_a"),
        F.col("paper_id_b").alias("id_b"),
        F.col("pub_year_a").alias("year_a"),
        F.col("pub_year_b").alias("year_b"),
        F.col("shared").alias("shared_buckets"),
        F.col("combined").alias("all_buckets"),
        jaccard_distance("shared", "combined").alias("jaccard_distance"),
    )


def self_join(
    titles: DataFrame, max_distance: float = MAX_DISTANCE, method: str = "exact"
) -> DataFrame:
    """Return :func:`similar_titles` pairs in both directions plus self-pairs, like MLlib's similarity join."""
    symmetric_pairs = similar_titles(titles, max_distance, method).selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id_a, id_b)", "jaccard_distance"
    )
    return symmetric_pairs.union(
        titles.filter(F.size("buckets") > 0).select("paper_id", "paper_id", F.lit(0.0))
    )


def nearest_titles(
    papers: DataFrame, k: int = 5, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return each paper's ``k`` most similar titles from the same or an earlier year, breaking ties by id.

    Papers with the same term set and year share a ranking, and only their ``k + 1`` smallest ids can
    appear in any ranking, so the result is exact without enumerating pairs of duplicates.
    """
    titles = title_sets(
        papers.withColumn("titled", F.col("title") != ""), keep=["titled"]
    )
    titles = titles.filter("titled AND pub_year IS NOT NULL").select(
        "paper_id", "pub_year", "terms"
    )
    group_keys = ["terms", "pub_year"]
    smallest_ids = top_k(titles, group_keys, ["paper_id"], k + 1)
    groups = SetGroups(
        smallest_ids, split_by=["pub_year"], ids=F.collect_list("paper_id")
    )

    pairs = similar_groups(groups, max_distance).unionByName(groups.own_pairs())
    both_directions = F.expr(
        """stack(2, group_a, ids_b, pub_year_b <= pub_year_a,
                    group_b, ids_a, pub_year_a <= pub_year_b AND group_a <> group_b) AS (group, ids, citable)"""
    )
    candidates = (
        pairs.select(
            both_directions,
            jaccard_distance("shared", "combined").alias("jaccard_distance"),
        )
        .filter("citable")
        .select("group", "jaccard_distance", F.explode("ids").alias("neighbour_id"))
    )
    sort_keys = ["jaccard_distance", "neighbour_id"]
    rankings = (
        top_k(candidates, ["group"], sort_keys, k + 1)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list(F.struct(sort_keys))).alias("ranking"))
    )
    # Groups with at most ``k`` ids are complete. The rest may be truncated, so join back to recover their papers.
    large_groups = materialize(
        groups.table.filter(F.col("copies") > k).select("group", *group_keys)
    )
    large_group_members = lookup(titles, large_groups, group_keys).select(
        "group", "paper_id"
    )
    small_group_members = groups.table.filter(F.col("copies") <= k).select(
        "group", F.explode("ids").alias("paper_id")
    )

    neighbours = F.filter(
        "ranking", lambda candidate: candidate["neighbour_id"] != F.col("paper_id")
    )
    return (
        lookup(small_group_members.union(large_group_members), rankings, "group")
        .select(
            "paper_id", F.posexplode(F.slice(neighbours, 1, k)).alias("index", "offer")
        )
        .selectExpr(
            "paper_id",
            "index + 1 AS place",
            "offer.neighbour_id",
            "offer.jaccard_distance",
        )
    )


def explode_thresholds(pairs: DataFrame, threshold_tenths: Sequence[int]) -> DataFrame:
    """Explode each ``shared, combined`` row into one row per threshold (``tenths``) above its Jaccard distance."""
    exploded = pairs.withColumn("tenths", F.explode(constant_array(threshold_tenths)))
    return exploded.filter(
        F.col("tenths") >= min_threshold_tenths("shared", "combined")
    )


def estimate_pair_counts(
    titles: DataFrame, threshold_tenths: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Estimate the row count of :func:`similar_titles` at several thresholds, in time linear in the paper count.

    Papers are randomly assigned to cells, and the pairs within each cell are counted and scaled up.
    Any two pairs are sampled independently, so for ``t`` true pairs the standard error is below
    ``sqrt(t * cell_count)``, regardless of how the pairs cluster. Paper ids must be unique.
    """
    non_empty_titles = titles.filter(F.size("buckets") > 0)
    paper_count = non_empty_titles.count()
    cell_count = max(1, math.ceil(paper_count / PAPERS_PER_CELL))
    cell_id = F.floor(
        deterministic_uniform("cell", seed, "paper_id") * cell_count
    ).cast("int")
    overlaps = (
        non_empty_titles.select(cell_id.alias("cell"), F.col("buckets").alias("terms"))
        .repartitionById(task_count(titles.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(overlap_counts, "shared int, combined bigint, pairs bigint")
    )
    sample_counts = (
        explode_thresholds(overlaps, threshold_tenths)
        .groupBy("tenths")
        .agg(F.sum("pairs").alias("pairs"))
    )
    return fill_missing_keys(sample_counts, tenths=threshold_tenths).select(
        "tenths",
        F.lit(paper_count).cast("long").alias("paper_count"),
        (F.col("pairs") * cell_count).alias("estimated_pairs"),
    )
