"""Link prediction on the training graph and analytics on the full citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import authorship, evaluation, people
from citeweave.operators.comparison import with_shared_authors
from citeweave.operators.graph import (
    communities,
    components,
    cycles,
    embeddings,
    flows,
    influence,
    neighbourhood,
    pagerank,
    related,
    suggestions,
)
from citeweave.operators.graph.neighbourhood import Neighbourhoods
from citeweave.operators.graph.numbering import CitationGraph
from citeweave.operators.links import (
    directed_links,
    label_from_truth,
    positive_pairs,
    unlisted,
)
from citeweave.operators.titles import nearest_titles
from citeweave.runtime import releases_scratch
from citeweave.sources.catalog import Catalog


def neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test pairs with unsupervised common-neighbour heuristics on the training graph."""
    catalog = Catalog(spark, data_dir)
    return _build_known_network(catalog).scores(
        directed_links(catalog.test_pairs, catalog.papers)
    )


def path_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test pairs by counting short walks between their endpoints in the training graph."""
    catalog = Catalog(spark, data_dir)
    return _build_known_network(catalog).walks(
        directed_links(catalog.test_pairs, catalog.papers)
    )


@releases_scratch
def network_score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each neighbourhood heuristic on the test pairs against the ground truth."""
    labeled = label_from_truth(
        neighbour_scores(spark, data_dir), Catalog(spark, data_dir).citations
    )
    return evaluation.feature_auc(
        labeled, ("common_neighbours", "jaccard", "adamic_adar", "degree_product")
    )


@releases_scratch
def paper_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32-dimensional node embeddings from the training graph; dot products score candidate links."""
    return embeddings.embed(_build_known_network(Catalog(spark, data_dir)))


def two_step_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top five unlinked papers for each paper, ranked by the number of two-hop citation paths."""
    catalog = Catalog(spark, data_dir)
    return suggestions.two_step_suggestions(
        directed_links(positive_pairs(catalog.train_pairs), catalog.papers)
    )


def suggestion_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for title-based and two-hop suggestions, excluding links in the training graph."""
    catalog = Catalog(spark, data_dir)
    by_title = nearest_titles(catalog.papers).selectExpr(
        "'title'", "place", "paper_id", "neighbour_id"
    )
    by_path = two_step_suggestions(spark, data_dir).selectExpr(
        "'two_step'", "place", "paper_id", "suggested_id"
    )
    unseen_pairs = unlisted(
        by_title.union(by_path).toDF("method", "place", "src", "dst"),
        positive_pairs(catalog.train_pairs),
    )
    return evaluation.hit_rates(
        label_from_truth(unseen_pairs, catalog.citations), ["method"]
    )


def author_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test pairs by how often the source's authors cite the target's authors in the training graph."""
    catalog = Catalog(spark, data_dir)
    return authorship.link_history(
        catalog.test_pairs, positive_pairs(catalog.train_pairs), catalog.papers
    )


@releases_scratch
def resolve_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution on author name variants using names, co-authors, topics and training links."""
    catalog = Catalog(spark, data_dir)
    return people.resolve_names(
        catalog.papers,
        directed_links(positive_pairs(catalog.train_pairs), catalog.papers),
    )


def shared_people_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared authors of each training pair after entity resolution."""
    catalog = Catalog(spark, data_dir)
    papers = people.with_resolved_authors(
        catalog.papers, resolve_author_names(spark, data_dir)
    )
    shared_counts = with_shared_authors(catalog.train_pairs, papers)
    return shared_counts.selectExpr(
        "src", "dst", "label", "shared_clean AS shared_people"
    )


def author_citation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's paper count, citation count, self-citation count and h-index."""
    catalog = Catalog(spark, data_dir)
    return authorship.citation_profiles(catalog.papers, catalog.citations)


def co_citation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper pairs that are co-cited at least twice."""
    catalog = Catalog(spark, data_dir)
    return related.co_citation(directed_links(catalog.citations, catalog.papers))


def bibliographic_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper pairs that share at least three references."""
    catalog = Catalog(spark, data_dir)
    return related.bibliographic_coupling(
        directed_links(catalog.citations, catalog.papers)
    )


def degrees_and_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's degrees, triangle count and local clustering coefficient."""
    catalog = Catalog(spark, data_dir)
    return neighbourhood.degrees_and_triangles(catalog.papers, catalog.citations)


def citation_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citations by citing and cited year to show whether papers cite earlier work from the same era."""
    catalog = Catalog(spark, data_dir)
    return flows.citation_age_distribution(catalog.papers, catalog.citations)


def journal_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citation counts between journals and their lift over a random baseline."""
    catalog = Catalog(spark, data_dir)
    return flows.journal_flows(catalog.papers, catalog.citations)


@releases_scratch
def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's PageRank as a measure of influence."""
    return pagerank.pagerank(_load_citation_graph(spark, data_dir))


@releases_scratch
def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paper to its weakly connected component in the citation graph."""
    return components.connected_components(_load_citation_graph(spark, data_dir))


@releases_scratch
def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components that contain citation cycles."""
    return cycles.citation_cycles(_load_citation_graph(spark, data_dir))


@releases_scratch
def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each paper's research community; missing links are most likely within a community."""
    return communities.detect_communities(_load_citation_graph(spark, data_dir))


def approx_citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many papers cite each paper, directly or transitively, within three hops."""
    return influence.approximate_reach(_load_citation_graph(spark, data_dir))


def approx_most_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-cited papers (heavy hitters) with approximate citation counts."""
    return influence.most_cited(Catalog(spark, data_dir).citations)


def _build_known_network(catalog: Catalog) -> Neighbourhoods:
    return Neighbourhoods(positive_pairs(catalog.train_pairs), catalog.papers)


def _load_citation_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    catalog = Catalog(spark, data_dir)
    return CitationGraph.of(catalog.papers, catalog.citations)
