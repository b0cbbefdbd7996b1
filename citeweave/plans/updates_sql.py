"""DuckDB reference queries that fully recompute the results of the incremental and streaming queries."""

from __future__ import annotations

from citeweave.plans.shared_sql import (
    SPACE,
    ABSTRACT_WORDS,
    filtered_tokens,
    similar_title_pairs,
    tokens,
)

_CHANGE_DAY = "make_timestamp(epoch_us(changed_at))::DATE"

MERGED_PAPERS = """
WITH deciding AS (
    SELECT * FROM paper_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT paper_id, pub_year, title, authors, journal, abstract, change_id AS last_change_id
FROM deciding WHERE op = 'upsert'
UNION ALL SELECT *, NULL FROM papers ANTI JOIN deciding USING (paper_id)"""


def _abstract_frequencies(papers: str) -> str:
    return f"""(
    SELECT bucket::INT AS bucket, count(DISTINCT paper_id) AS doc_freq,
           ln(((SELECT count(*) FROM {papers}) + 1) / (count(DISTINCT paper_id) + 1)) AS idf
    FROM range(1000) buckets(bucket) LEFT JOIN {filtered_tokens(papers, ("abstract",))} USING (bucket) GROUP BY bucket)"""


def _discovered_links(papers: str) -> str:
    return f"""(
    SELECT id_a AS src, id_b AS dst FROM {similar_title_pairs(papers)}
    WHERE id_a <> id_b AND cluster_a = cluster_b AND year_a >= year_b)"""


WEIGHT_CHANGES = f"""
WITH merged AS MATERIALIZED ({MERGED_PAPERS})
SELECT bucket, o.doc_freq AS old_doc_freq, n.doc_freq AS new_doc_freq, o.idf AS old_idf, n.idf AS new_idf
FROM {_abstract_frequencies("papers")} o JOIN {_abstract_frequencies("merged")} n USING (bucket)"""

LINK_CHANGES = f"""
WITH merged AS MATERIALIZED ({MERGED_PAPERS}),
old_links AS MATERIALIZED {_discovered_links("papers")}, new_links AS MATERIALIZED {_discovered_links("merged")}
SELECT *, 'added' AS status FROM (FROM new_links EXCEPT FROM old_links)
UNION ALL SELECT *, 'removed' FROM (FROM old_links EXCEPT FROM new_links)"""

WORD_STATISTICS = f"""
SELECT word, count(DISTINCT paper_id) AS doc_freq, count(*) AS occurrences, min(pub_year) AS first_year
FROM {ABSTRACT_WORDS} GROUP BY word"""


def _title_buckets(papers: str, key: str) -> str:
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size
    FROM (SELECT DISTINCT {key}, bucket FROM {tokens(papers, ("title",), key)}))"""


TITLE_MATCHES = f"""
WITH upserts AS (SELECT DISTINCT * FROM paper_changes WHERE op = 'upsert' AND NOT regexp_full_match(title, '{SPACE}*')),
titled AS (SELECT * FROM papers WHERE NOT regexp_full_match(title, '{SPACE}*')),
pairs AS (
    SELECT change_id, paper_id AS match_id, count(*) AS shared, a.size + b.size - count(*) AS combined
    FROM {_title_buckets("upserts", "change_id")} a JOIN {_title_buckets("titled", "paper_id")} b USING (bucket)
    GROUP BY change_id, paper_id, a.size, b.size)
SELECT change_id, match_id, u.paper_id, 1 - shared / combined AS jaccard_distance,
       p.pub_year < u.pub_year AS match_is_older
FROM pairs JOIN upserts u USING (change_id) JOIN papers p ON p.paper_id = match_id
WHERE shared * 10 > combined * 3 AND u.paper_id <> match_id"""

CURRENT_NETWORK = """
WITH deciding AS (
    SELECT * FROM citation_changes WHERE op IN ('add', 'remove')
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM (
    SELECT src, dst, change_id AS last_change_id FROM deciding WHERE op = 'add'
    UNION SELECT src, dst, NULL FROM citations ANTI JOIN deciding USING (src, dst))
WHERE src NOT LIKE '#%' AND dst IS NOT NULL"""

DAILY_CITATIONS = f"""
SELECT {_CHANGE_DAY} AS change_day, dst, count(*) FILTER (op = 'add') AS adds,
       count(*) FILTER (op = 'remove') AS removes,
       count(*) FILTER (received_at > changed_at + INTERVAL 48 HOURS) AS late_changes
FROM (SELECT DISTINCT * FROM citation_changes) WHERE op IN ('add', 'remove') AND dst IS NOT NULL GROUP BY ALL"""

ARRIVING_CITATIONS = """
SELECT u.change_id, paper_id, count(DISTINCT dst) AS reference_count,
       make_timestamp(epoch_us(min(c.changed_at))) AS first_reference_at
FROM paper_changes u LEFT JOIN (SELECT * FROM citation_changes WHERE op = 'add' AND dst IS NOT NULL) c
    ON src = paper_id AND c.changed_at BETWEEN u.changed_at AND u.changed_at + INTERVAL 24 HOURS
WHERE u.op = 'upsert' GROUP BY u.change_id, paper_id"""

DAILY_RECALL = f"""
WITH adds AS (
    SELECT {_CHANGE_DAY} AS change_day,
           c.src <> c.dst AND a.paper_id IS NOT NULL AND b.paper_id IS NOT NULL AS can_check,
           d.src IS NOT NULL AS was_found
    FROM (SELECT DISTINCT * FROM citation_changes WHERE op = 'add') c
    LEFT JOIN papers a ON a.paper_id = c.src LEFT JOIN papers b ON b.paper_id = c.dst
    LEFT JOIN {_discovered_links("papers")} d ON d.src = c.src AND d.dst = c.dst)
SELECT change_day, count(*) AS adds, count(*) FILTER (can_check) AS checkable, count(*) FILTER (was_found) AS found,
       found / nullif(checkable, 0) AS recall
FROM adds GROUP BY change_day"""
