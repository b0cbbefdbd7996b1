"""Discovery job: predict links from the raw paper file alone and compute F1."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.text import is_blank
from citeweave.operators.discovery import TitleRule
from citeweave.operators.discovery_quality import score_rule
from citeweave.operators.eras import ERA_COUNT, fit_year_centres
from citeweave.operators.tfidf import BUCKETS
from citeweave.operators.titles import MAX_DISTANCE, title_sets
from citeweave.runtime import materialize
from citeweave.sources import text_files


def discover_links(
    spark: SparkSession,
    papers_path: str,
    citations_path: str,
    output_path: str | None = None,
    clusters: int = ERA_COUNT,
    max_distance: float = MAX_DISTANCE,
    buckets: int = BUCKETS,
    skip_blank: bool = False,
) -> DataFrame:
    """Cluster papers by year, link similar titles within each cluster, and evaluate the links.

    Papers without a title all match each other unless ``skip_blank`` excludes them. The citation file
    is used only for evaluation. If ``output_path`` is given, the links are written there as Parquet; it
    must not exist yet. The result is one row: the centres, ``predicted``, ``truth``, ``hits`` and the metrics.
    """
    papers = text_files.read_papers(spark, papers_path)
    # Hash all fields so identical rows can be deduplicated without shuffling the abstracts.
    extra_cols = {
        "digest": F.unhex(F.sha2(F.to_json(F.struct(*papers.columns)), 256)),
        "blank": is_blank("title"),
    }
    all_titles = title_sets(papers.withColumns(extra_cols), list(extra_cols), buckets)
    rule = TitleRule(fit_year_centres(all_titles, clusters), max_distance)

    eligible_titles = all_titles.dropna(subset=["paper_id", "pub_year"])
    if skip_blank:
        eligible_titles = eligible_titles.filter(~F.col("blank"))
    titles = materialize(
        eligible_titles.select("digest", "paper_id", "pub_year", "terms")
        .distinct()
        .drop("digest")
    )
    if output_path:
        rule.links(titles).write.parquet(output_path)

    metrics = score_rule(
        rule, titles, text_files.read_citations(spark, citations_path), unique_ids=False
    )
    centre_cols = (
        F.lit(centre).cast("double").alias(f"centre_{cluster}")
        for cluster, centre in zip_longest(range(clusters), rule.centres)
    )
    return metrics.drop("counting").select(*centre_cols, "*")
