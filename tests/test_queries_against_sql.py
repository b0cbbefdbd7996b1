"""Compare every query expressible in SQL with its reference SQL, on generated and edge-case data."""

from __future__ import annotations

import pytest

from citeweave.plans import (
    classification,
    classification_sql,
    delivery,
    delivery_sql,
    discovery,
    discovery_sql,
    network,
    network_sql,
    pairs,
    pairs_sql,
    text,
    text_sql,
    updates,
    updates_sql,
)
from tests.helpers import assert_matches_sql, only_scalable_plans

QUERY_SQL_CASES = [
    (delivery.read_papers, delivery_sql.PARSED_PAPERS),
    (delivery.read_labeled_pairs, delivery_sql.PARSED_LABELED_PAIRS),
    (delivery.read_candidate_pairs, delivery_sql.PARSED_CANDIDATE_PAIRS),
    (delivery.read_citations, delivery_sql.PARSED_CITATIONS),
    (delivery.cast_fields, delivery_sql.INTEGER_FIELDS),
    (delivery.ingest_delivery, delivery_sql.LINE_OUTCOMES),
    (text.normalize_papers, text_sql.NORMALIZED_PAPERS),
    (text.fill_missing_text, text_sql.FILLED_PAPERS),
    (text.tokenize, text_sql.TOKENS),
    (text.remove_stop_words, text_sql.TOKENS_WITHOUT_STOP_WORDS),
    (text.paper_tokens, text_sql.MARKED_TOKENS),
    (text.hashed_term_frequency, text_sql.TERM_COUNTS),
    (text.fit_idf, text_sql.INVERSE_DOCUMENT_FREQUENCIES),
    (text.apply_idf, text_sql.FILTERED_WEIGHTS),
    (text.tfidf_filtered, text_sql.FILTERED_WEIGHTS),
    (text.tfidf_plain, text_sql.PLAIN_TITLE_WEIGHTS),
    (text.coarse_abstract_vectors, text_sql.COARSE_ABSTRACT_WEIGHTS),
    (text.vectorize_new_papers, text_sql.WEIGHTS_FOR_UPSERTS),
    (text.hash_collision_report, text_sql.HASH_COLLISIONS),
    (pairs.pair_key, pairs_sql.KEYED_PAIRS),
    (pairs.drop_self_pairs, pairs_sql.PAIRS_OF_DIFFERENT_IDS),
    (pairs.attach_endpoints, pairs_sql.PAIRS_WITH_RECORDS),
    (pairs.project_pair_columns, pairs_sql.PAIRS_WITH_YEAR_AND_JOURNAL),
    (pairs.pair_features, pairs_sql.PAIR_FEATURES),
    (pairs.assemble_features, pairs_sql.FEATURE_SLOTS),
    (pairs.text_dot_product, pairs_sql.TEXT_DOT_PRODUCTS),
    (pairs.pair_cosine, pairs_sql.PAIR_COSINES),
    (pairs.same_author, pairs_sql.SAME_AUTHOR_FLAGS),
    (pairs.same_journal, pairs_sql.SAME_JOURNAL_FLAGS),
    (pairs.same_cluster, pairs_sql.SAME_CLUSTER_FLAGS),
    (pairs.shared_author_count, pairs_sql.SHARED_AUTHOR_COUNTS),
    (pairs.year_gap_and_direction, pairs_sql.GAPS_AND_DIRECTIONS),
    (pairs.year_gap, pairs_sql.YEAR_GAPS),
    (pairs.citing_paper, pairs_sql.CITING_PAPERS),
    (pairs.cited_paper, pairs_sql.CITED_PAPERS),
    (pairs.label_from_truth, pairs_sql.TRUE_LABELS),
    (pairs.audit_pairs, pairs_sql.PAIR_QUALITY_ISSUES),
    (pairs.audit_papers, pairs_sql.PAPER_QUALITY_ISSUES),
    (discovery.assign_year_clusters, discovery_sql.STANDARD_ERAS),
    (discovery.similar_titles, discovery_sql.SIMILAR_TITLES),
    (discovery.similar_pairs, discovery_sql.TITLE_SELF_JOIN),
    (discovery.nearest_titles, discovery_sql.NEAREST_TITLES),
    (discovery.discover_links, discovery_sql.LINK_DECISIONS),
    (discovery.positive_links, discovery_sql.POSITIVE_LINKS),
    (discovery.discovered_link_families, discovery_sql.LINK_FAMILIES),
    (discovery.discover_by_authors, discovery_sql.LINKS_BY_AUTHORS),
    (discovery.match_ground_truth, discovery_sql.TRUE_LINK_MATCHES),
    (discovery.link_counts, discovery_sql.LINK_COUNTS),
    (discovery.link_metrics, discovery_sql.LINK_METRICS),
    (discovery.metrics_report, discovery_sql.METRIC_ROWS),
    (discovery.discovery_threshold_sweep, discovery_sql.THRESHOLD_SWEEP),
    (discovery.missed_citation_reasons, discovery_sql.MISSED_REASONS),
    (discovery.blocking_quality, discovery_sql.BLOCKING_QUALITY),
    (classification.rule_baseline_metrics, classification_sql.RULE_BASELINES),
    (classification.binary_metrics, classification_sql.TITLE_RULE_BINARY_SCORES),
    (classification.weighted_f1, classification_sql.TITLE_RULE_WEIGHTED_F1),
    (classification.feature_separation, classification_sql.FEATURE_SEPARATION),
    (network.neighbour_scores, network_sql.NEIGHBOUR_SCORES),
    (network.path_scores, network_sql.PATH_SCORES),
    (network.network_score_separation, network_sql.NETWORK_SCORE_SEPARATION),
    (network.two_step_suggestions, network_sql.TWO_STEP_SUGGESTIONS),
    (network.suggestion_hit_rates, network_sql.SUGGESTION_HIT_RATES),
    (network.author_link_history, network_sql.AUTHOR_LINK_HISTORY),
    (network.author_citation_profile, network_sql.AUTHOR_PROFILES),
    (network.co_citation_pairs, network_sql.CO_CITATIONS),
    (network.bibliographic_coupling, network_sql.BIBLIOGRAPHIC_COUPLING),
    (network.degrees_and_triangles, network_sql.DEGREES_AND_TRIANGLES),
    (network.citation_age_profile, network_sql.CITATION_AGES),
    (network.journal_citation_flows, network_sql.JOURNAL_FLOWS),
    (network.citation_components, network_sql.COMPONENTS),
    (network.citation_cycles, network_sql.CYCLES),
    (updates.merge_paper_changes, updates_sql.MERGED_PAPERS),
    (updates.refresh_idf, updates_sql.WEIGHT_CHANGES),
    (updates.refresh_discovered_links, updates_sql.LINK_CHANGES),
    (updates.stream_document_frequency, updates_sql.WORD_STATISTICS),
    (updates.stream_title_matches, updates_sql.TITLE_MATCHES),
    (updates.stream_citation_network, updates_sql.CURRENT_NETWORK),
    (updates.stream_daily_citations, updates_sql.DAILY_CITATIONS),
    (updates.stream_reference_arrivals, updates_sql.ARRIVING_CITATIONS),
    (updates.stream_discovery_recall, updates_sql.DAILY_RECALL),
]
QUERY_NAMES = [query.__name__ for query, _ in QUERY_SQL_CASES]
parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERY_SQL_CASES, ids=QUERY_NAMES
)


@parametrize_queries
def test_query_matches_sql_on_generated_catalog(spark, small_catalog, query, sql):
    with only_scalable_plans():
        assert_matches_sql(query(spark, small_catalog), sql, small_catalog)


@parametrize_queries
def test_query_matches_sql_on_edge_case_catalog(spark, awkward_catalog, query, sql):
    assert_matches_sql(query(spark, awkward_catalog), sql, awkward_catalog)


@pytest.mark.parametrize(
    "query",
    [
        pairs.audit_pairs,
        discovery.link_metrics,
        discovery.discovery_threshold_sweep,
        discovery.blocking_quality,
        classification.rule_baseline_metrics,
        classification.feature_separation,
    ],
)
def test_report_matches_sql_on_empty_catalog(spark, empty_catalog, query):
    assert_matches_sql(
        query(spark, empty_catalog), dict(QUERY_SQL_CASES)[query], empty_catalog
    )
