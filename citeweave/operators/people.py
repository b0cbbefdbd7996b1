"""Author name disambiguation: resolve which spellings refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions import text
from citeweave.functions.authors import author_names, name_form, shortened_forms
from citeweave.functions.columns import constant_map
from citeweave.operators.graph.components import label_components
from citeweave.operators.graph.numbering import with_group_aggregates
from citeweave.operators.joins import (
    attach_endpoints,
    lookup,
    tiled_join,
    union_with_source,
)
from citeweave.operators.links import symmetrize_pairs
from citeweave.operators.ordering import top_k
from citeweave.runtime import materialize, materialize_and_count, repartition_if_small

# Weight of one shared attribute of each kind in the evidence score for matching two name forms.
EVIDENCE_WEIGHTS = {"coauthor": 1.0, "network": 0.5, "journal": 0.25, "subject": 0.1}
MIN_EVIDENCE_SCORE = 1.0
# Attributes shared by more name forms than this, such as citing a popular paper, are down-weighted proportionally.
MAX_ATTRIBUTE_FREQUENCY = 20


def resolve_names(papers: DataFrame, known_links: DataFrame) -> DataFrame:
    """Map each author ``spelling`` to a ``person``, identified by that person's most frequent spelling.

    Spellings that differ only in spacing, punctuation or accents share a normalized form and are one person.
    An abbreviated form ("j smith" for "j a smith" or "john smith") is merged with the expansion that
    shares the most co-authors, linked papers, journals and title words, provided the score is high enough
    and they never appear on the same paper. Picking only one expansion avoids merging different people.

    ``matched_by`` is 'self', 'spelling' or 'evidence'. ``paper_count`` is computed per spelling;
    ``spelling_count`` and ``person_mentions`` are computed per person.
    """
    mentions = materialize(
        _extract_author_mentions(papers).withColumn("form", name_form("spelling"))
    )
    forms = materialize(
        mentions.select("form")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )

    candidates, candidate_count = materialize_and_count(_find_abbreviations(forms))
    matches = (
        _select_best_expansions(candidates, mentions, papers, known_links)
        if candidate_count
        else candidates
    )
    edges = attach_endpoints(
        matches.selectExpr("short AS src", "long AS dst"), forms, key="form"
    )
    people = label_components(
        forms, edges.selectExpr("src_node AS src", "dst_node AS dst")
    )

    spellings = mentions.groupBy("spelling", "form").agg(
        F.count("*").alias("paper_count")
    )
    spellings_with_stats = with_group_aggregates(
        lookup(spellings, people, "form"),
        usual=F.min(F.struct(-F.col("paper_count"), "spelling", "form")),
        spelling_count=F.count("*"),
        person_mentions=F.sum("paper_count"),
    )
    matched_by = (
        F.when(F.col("spelling") == F.col("usual.spelling"), "self")
        .when(F.col("form") == F.col("usual.form"), "spelling")
        .otherwise("evidence")
    )
    return spellings_with_stats.select(
        "spelling",
        F.col("usual.spelling").alias("person"),
        matched_by.alias("matched_by"),
        "paper_count",
        "spelling_count",
        "person_mentions",
    )


def with_resolved_authors(papers: DataFrame, people: DataFrame) -> DataFrame:
    """Replace ``authors`` with canonical names from :func:`resolve_names`, so author features match across spellings."""
    resolved_authors = (
        lookup(
            _extract_author_mentions(papers),
            people.select("spelling", "person"),
            "spelling",
        )
        .groupBy("paper_id")
        .agg(F.array_join(F.sort_array(F.collect_set("person")), ",").alias("authors"))
    )
    return (
        papers.drop("authors")
        .join(resolved_authors, "paper_id", "left")
        .select(papers.columns)
    )


def _extract_author_mentions(papers: DataFrame) -> DataFrame:
    authors = repartition_if_small(papers.select("paper_id", "authors"))
    return authors.select(
        "paper_id", F.explode(author_names("authors")).alias("spelling")
    )


def _find_abbreviations(forms: DataFrame) -> DataFrame:
    """Return pairs of existing forms where ``short`` abbreviates or omits given names of ``long``."""
    abbreviations = forms.select(
        F.col("form").alias("long"), F.explode(shortened_forms("form")).alias("short")
    )
    return lookup(
        abbreviations, forms.selectExpr("form AS short"), "short", "left_semi"
    )


def _select_best_expansions(
    candidates: DataFrame,
    mentions: DataFrame,
    papers: DataFrame,
    known_links: DataFrame,
) -> DataFrame:
    """Return the highest-scoring long form for each short form, if it meets the minimum evidence score."""
    candidate_forms = candidates.select(
        F.explode(F.array("short", "long")).alias("form")
    ).distinct()
    candidate_papers = lookup(mentions, candidate_forms, "form", "left_semi").select(
        "form", "paper_id"
    )
    attributes = tiled_join(
        candidate_papers,
        _extract_paper_attributes(papers, mentions, known_links),
        "paper_id",
    )
    attributes = materialize(attributes.drop("paper_id").distinct())

    # A long form has at most three short forms, so join through the candidates to avoid a self-join on attributes.
    long_form_attributes = lookup(
        attributes.withColumnRenamed("form", "long"), candidates, "long"
    )
    shared_attributes = lookup(
        long_form_attributes,
        attributes.withColumnRenamed("form", "short"),
        ["short", "kind", "trait"],
        "left_semi",
    )
    frequencies = attributes.groupBy("kind", "trait").agg(F.count("*").alias("holders"))
    rarity_weight = F.least(F.lit(1.0), MAX_ATTRIBUTE_FREQUENCY / F.col("holders"))
    scored_candidates = (
        lookup(shared_attributes, frequencies, ["kind", "trait"])
        .groupBy("short", "long")
        .agg(
            F.round(
                F.sum(constant_map(EVIDENCE_WEIGHTS)[F.col("kind")] * rarity_weight), 6
            ).alias("evidence"),
            F.bool_or(F.col("kind") == "byline").alias("on_one_paper"),
        )
    )
    valid_matches = scored_candidates.filter(
        (F.col("evidence") >= MIN_EVIDENCE_SCORE) & ~F.col("on_one_paper")
    )
    return top_k(valid_matches, ["short"], [F.desc("evidence"), "long"], 1)


def _extract_paper_attributes(
    papers: DataFrame, mentions: DataFrame, known_links: DataFrame
) -> DataFrame:
    """Return ``paper_id, trait, kind`` rows. A paper's network includes itself, so a direct link counts twice."""
    self_links = papers.select("paper_id", F.col("paper_id").alias("trait"))
    attributes_by_kind = {
        "byline": self_links,
        "coauthor": mentions.select("paper_id", "form"),
        "network": self_links.union(symmetrize_pairs(known_links)),
        "journal": papers.select("paper_id", F.trim(F.lower("journal"))),
        "subject": papers.select("paper_id", F.explode(text.words("title", ()))),
    }
    attributes = union_with_source(
        "kind",
        **{
            kind: df.toDF("paper_id", "trait")
            for kind, df in attributes_by_kind.items()
        },
    )
    return attributes.filter("trait <> ''")
