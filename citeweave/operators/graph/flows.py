"""Citation counts aggregated by year pair and by journal pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.columns import total
from citeweave.functions.pairs import nearest_centre
from citeweave.operators.joins import attach_endpoints, lookup
from citeweave.runtime import materialize_measured


def _count_links_by_attribute(
    citations: DataFrame, attributes: DataFrame, attribute_col: str
) -> DataFrame:
    links = attach_endpoints(citations.filter("src <> dst").distinct(), attributes)
    return links.groupBy(f"src_{attribute_col}", f"dst_{attribute_col}").agg(
        F.count("*").alias("link_count")
    )


def citation_age_distribution(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Count links per citing and cited year, with their share of the citing year's links.

    ``cumulative_share`` accumulates in descending order of cited year.
    """
    years = papers.select("paper_id", "pub_year").dropna()
    counts = _count_links_by_attribute(citations, years, "pub_year").toDF(
        "citing_year", "cited_year", "link_count"
    )
    year_window = Window.partitionBy("citing_year")
    year_total = F.sum("link_count").over(year_window)
    return counts.withColumns(
        {
            "share": F.col("link_count") / year_total,
            "cumulative_share": F.sum("link_count").over(
                year_window.orderBy(F.desc("cited_year"))
            )
            / year_total,
            "same_era": nearest_centre("citing_year") == nearest_centre("cited_year"),
        }
    )


def journal_flows(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Count links per journal pair, with their ``share`` of the citing journal's links and its ``lift`` over chance."""
    journals = papers.select(
        "paper_id", F.trim(F.lower("journal")).alias("journal")
    ).filter("journal <> ''")
    flows, metrics = materialize_measured(
        _count_links_by_attribute(citations, journals, "journal"),
        links=total("link_count"),
    )
    outgoing_totals = flows.groupBy("src_journal").agg(
        F.sum("link_count").alias("leaving")
    )
    incoming_totals = flows.groupBy("dst_journal").agg(
        F.sum("link_count").alias("entering")
    )
    share = F.col("link_count") / F.col("leaving")
    lift = share * metrics["links"] / F.col("entering")
    return lookup(
        lookup(flows, outgoing_totals, "src_journal"), incoming_totals, "dst_journal"
    ).select(
        "src_journal",
        "dst_journal",
        "link_count",
        share.alias("share"),
        lift.alias("lift"),
    )
