"""Find related papers by shared citations. ``links`` are distinct directed ``src, dst`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.joins import attach_endpoints, lookup, tiled_join
from citeweave.operators.links import label_from_truth
from citeweave.operators.ordering import top_k
from citeweave.runtime import materialize


def co_citation(links: DataFrame, min_overlap: int = 2) -> DataFrame:
    """Return pairs co-cited by at least ``min_overlap`` papers, with their cosine similarity as ``strength``."""
    links = materialize(links)
    pairs = _find_overlapping_pairs(
        links.selectExpr("dst AS paper_id", "src AS member"), min_overlap
    )
    return label_from_truth(pairs, links).selectExpr(
        "src AS id_a",
        "dst AS id_b",
        "shared AS co_citations",
        "shared / sqrt(double(src_size) * dst_size) AS strength",
        "label = 1 AS linked",
    )


def bibliographic_coupling(links: DataFrame, min_overlap: int = 3) -> DataFrame:
    """Return pairs that share at least ``min_overlap`` references, with their ``jaccard`` similarity."""
    links = materialize(links)
    pairs = _find_overlapping_pairs(
        links.selectExpr("src AS paper_id", "dst AS member"), min_overlap
    )
    return label_from_truth(pairs, links).selectExpr(
        "src AS id_a",
        "dst AS id_b",
        "shared AS shared_references",
        "shared / (src_size + dst_size - shared) AS jaccard",
        "label = 1 AS linked",
    )


def _find_overlapping_pairs(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Return paper pairs (``src < dst``) whose sets have at least ``min_overlap`` ``shared`` members.

    Uses prefix filtering: a qualifying pair still overlaps after each set's ``min_overlap - 1`` most frequent
    members (its suffix) are removed. Only prefixes are joined, so a hot key such as a paper cited by half
    the corpus generates no candidates. Shared suffix members are then looked up individually for an exact count.
    """
    sets = _set_sizes_and_suffixes(memberships, min_overlap)
    in_prefix = "array_contains(tail.member, member) IS NOT TRUE"
    prefixes = materialize(
        lookup(memberships, sets, "paper_id")
        .filter(in_prefix)
        .select("member", "paper_id")
    )
    prefix_overlaps = (
        tiled_join(
            prefixes.toDF("member", "src"), prefixes.toDF("member", "dst"), "member"
        )
        .filter("src < dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("shared"))
    )

    # Any remaining shared member is in the suffix that starts with the less frequent member.
    pairs = attach_endpoints(prefix_overlaps, sets).withColumns(
        {
            "tail": F.expr("if(src_tail <= dst_tail, src_tail, dst_tail).member"),
            "paper_id": F.expr("if(src_tail <= dst_tail, dst, src)"),
        }
    )
    member_flags = memberships.withColumn("present", F.lit(1))
    for position in range(min_overlap - 1):
        pairs = lookup(
            pairs.withColumn("member", F.col("tail")[position]),
            member_flags,
            ["paper_id", "member"],
            "left",
        )
        pairs = pairs.withColumn(
            "shared", F.expr("shared + coalesce(present, 0)")
        ).drop("present")
    return pairs.filter(F.col("shared") >= min_overlap).select(
        "src", "dst", "shared", "src_size", "dst_size"
    )


def _set_sizes_and_suffixes(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Return the ``size`` and suffix (``tail``) of each set with at least ``min_overlap`` members.

    Each suffix is sorted by ascending member frequency.
    """
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("popularity"))
    most_frequent_first = [F.desc("popularity"), F.desc("member")]
    suffixes = (
        top_k(
            lookup(memberships, frequencies, "member"),
            ["paper_id"],
            most_frequent_first,
            min_overlap - 1,
        )
        .groupBy("paper_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("popularity", "member"))).alias("tail")
        )
    )
    sizes = (
        memberships.groupBy("paper_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_overlap)
    )
    return materialize(sizes.join(suffixes, "paper_id", "left"))
