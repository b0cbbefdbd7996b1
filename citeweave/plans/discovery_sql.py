"""DuckDB reference SQL for testing the link discovery queries."""

from __future__ import annotations

from citeweave.plans.shared_sql import (
    LINKED_PAIRS,
    AUTHOR_NAMES,
    RETRIEVAL_SCORES,
    era,
    similar_title_pairs,
)

_SIMILAR_PAIRS = similar_title_pairs("papers")

STANDARD_ERAS = f"""
SELECT paper_id, pub_year, {era("pub_year")} AS cluster, [1994, 1997.5, 2001.5][{era("pub_year")} + 1]::DOUBLE AS centre
FROM papers WHERE pub_year IS NOT NULL"""

SIMILAR_TITLES = f"""
SELECT id_a, id_b, shared AS shared_buckets, combined AS all_buckets, jaccard_distance
FROM {_SIMILAR_PAIRS} WHERE id_a < id_b"""

TITLE_SELF_JOIN = f"SELECT id_a, id_b, jaccard_distance FROM {_SIMILAR_PAIRS}"

NEAREST_TITLES = f"""
WITH titled AS (SELECT paper_id FROM papers WHERE title <> '')
SELECT id_a AS paper_id, (row_number() OVER (PARTITION BY id_a ORDER BY jaccard_distance, id_b))::INT AS place,
       id_b AS neighbour_id, jaccard_distance
FROM {_SIMILAR_PAIRS} WHERE id_a <> id_b AND year_b <= year_a AND id_a IN (FROM titled) AND id_b IN (FROM titled)
QUALIFY place <= 5"""

LINK_DECISIONS = f"""
SELECT id_a, id_b, jaccard_distance, year_a, year_b, cluster_a, cluster_b, (cluster_a = cluster_b)::INT AS prediction,
       if(year_a >= year_b, id_a, id_b) AS src, if(year_a >= year_b, id_b, id_a) AS dst
FROM {_SIMILAR_PAIRS} WHERE id_a <> id_b AND year_a IS NOT NULL AND year_b IS NOT NULL"""

POSITIVE_LINKS = f"SELECT * FROM ({LINK_DECISIONS}) WHERE prediction = 1"

LINK_FAMILIES = f"""
WITH RECURSIVE joins AS MATERIALIZED (SELECT id_a, id_b FROM ({POSITIVE_LINKS})),
reached(paper_id, root) AS (
    SELECT id_a, id_a FROM joins GROUP BY id_a HAVING id_a < min(id_b)
    UNION SELECT id_b, root FROM reached JOIN joins ON id_a = paper_id WHERE root < id_b)
SELECT paper_id, family, count(*) OVER (PARTITION BY family) AS family_size,
       first_value(paper_id) OVER (PARTITION BY family ORDER BY pub_year, paper_id) AS origin
FROM (SELECT paper_id, min(root) AS family FROM reached GROUP BY paper_id) JOIN papers USING (paper_id)"""

LINKS_BY_AUTHORS = f"""
WITH bylines AS (SELECT paper_id, name, pub_year::BIGINT AS pub_year FROM {AUTHOR_NAMES} JOIN papers USING (paper_id))
SELECT a.paper_id AS src, b.paper_id AS dst, count(*) AS shared_authors, (a.pub_year - b.pub_year)::INT AS year_gap
FROM bylines a JOIN bylines b USING (name)
WHERE a.pub_year - b.pub_year IN (1, 2) OR (a.pub_year = b.pub_year AND a.paper_id < b.paper_id) GROUP BY ALL"""

TRUE_LINK_MATCHES = (
    f"SELECT src, dst FROM ({POSITIVE_LINKS}) JOIN citations USING (src, dst)"
)

LINK_METRICS = f"""
WITH proposed AS MATERIALIZED (SELECT src, dst FROM ({POSITIVE_LINKS})),
unique_proposed AS (SELECT DISTINCT * FROM proposed),
unique_truth AS (SELECT DISTINCT * FROM citations WHERE dst IS NOT NULL AND src NOT LIKE '#%'),
counts(counting, predicted, truth, hits) AS (
    SELECT 'rows', (SELECT count(*) FROM proposed), (SELECT count(*) FROM citations),
           (SELECT count(*) FROM proposed JOIN citations USING (src, dst))
    UNION ALL
    SELECT 'distinct', (SELECT count(*) FROM unique_proposed), (SELECT count(*) FROM unique_truth),
           (SELECT count(*) FROM unique_proposed JOIN unique_truth USING (src, dst)))
SELECT *, {RETRIEVAL_SCORES} FROM counts"""

LINK_COUNTS = (
    f"SELECT predicted, truth, hits FROM ({LINK_METRICS}) WHERE counting = 'rows'"
)

METRIC_ROWS = f"""
SELECT counting, unnest(['predicted', 'truth', 'hits', 'precision', 'recall', 'f1']) AS metric,
       unnest([predicted, truth, hits, "precision", recall, f1]) AS value
FROM ({LINK_METRICS})"""

THRESHOLD_SWEEP = f"""
WITH linked AS {LINKED_PAIRS},
pairs AS MATERIALIZED (
    SELECT s.*, src IS NOT NULL AS hit
    FROM {_SIMILAR_PAIRS} s LEFT JOIN linked ON src = id_a AND dst = id_b WHERE id_a < id_b),
counts AS (
    SELECT tenths::INT AS tenths, era_rule, count(hit) AS predicted, (SELECT count(*) FROM linked) AS truth,
           count(*) FILTER (hit) AS hits
    FROM (SELECT tenths, unnest([true, false]) AS era_rule FROM range(1, 8) steps(tenths))
    LEFT JOIN pairs ON (combined - shared) * 10 < tenths * combined AND (NOT era_rule OR cluster_a = cluster_b)
    GROUP BY tenths, era_rule)
SELECT *, {RETRIEVAL_SCORES} FROM counts"""

MISSED_REASONS = f"""
WITH reasons AS (
    SELECT CASE WHEN a.paper_id IS NULL OR b.paper_id IS NULL THEN 'unknown_paper' WHEN src = dst THEN 'self_citation'
        WHEN a.pub_year IS NULL OR b.pub_year IS NULL THEN 'no_year' WHEN id_a IS NULL THEN 'titles_differ'
        WHEN cluster_a <> cluster_b THEN 'different_era' WHEN year_a < year_b THEN 'cites_newer'
        ELSE 'found' END AS reason
    FROM (SELECT DISTINCT * FROM citations)
    LEFT JOIN papers a ON a.paper_id = src LEFT JOIN papers b ON b.paper_id = dst
    LEFT JOIN {_SIMILAR_PAIRS} ON id_a = src AND id_b = dst)
SELECT reason, count(*) AS citation_count, count(*) / sum(count(*)) OVER () AS share FROM reasons GROUP BY reason"""

BLOCKING_QUALITY = f"""
WITH traits AS (
    SELECT paper_id, pub_year::BIGINT AS year, {era("pub_year")} AS era, lower(journal) AS journal FROM papers),
rules AS (
    SELECT unnest(['all', 'same_year', 'within_two_years', 'same_era', 'same_journal', 'same_era_and_journal']) AS rule,
           unnest(range(1, 7)) AS number),
kinds AS (
    SELECT [true, a.year = b.year, abs(a.year - b.year) <= 2, a.era = b.era, a.journal = b.journal,
            a.era = b.era AND a.journal = b.journal] AS passes, count(*) AS pairs, count(src) AS links
    FROM traits a JOIN traits b ON a.paper_id < b.paper_id
    LEFT JOIN {LINKED_PAIRS} ON src = a.paper_id AND dst = b.paper_id
    GROUP BY ALL)
SELECT rule, coalesce(sum(pairs), 0)::BIGINT AS candidate_pairs, coalesce(sum(links), 0)::BIGINT AS links_kept,
       candidate_pairs / (SELECT sum(pairs) FROM kinds) AS pair_share,
       links_kept / (SELECT nullif(sum(links), 0) FROM kinds) AS link_share
FROM rules LEFT JOIN kinds ON passes[number] GROUP BY rule"""
