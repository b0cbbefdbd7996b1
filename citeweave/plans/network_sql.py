"""DuckDB reference SQL for testing the exact graph queries."""

from __future__ import annotations

from citeweave.plans.discovery_sql import NEAREST_TITLES
from citeweave.plans.pairs_sql import TRUE_LABELS
from citeweave.plans.shared_sql import (
    KNOWN_LINKS,
    LINKED_PAIRS,
    LINKS,
    AUTHOR_NAMES,
    links,
)


def _network_ctes(edges_sql: str) -> str:
    return f"""links AS MATERIALIZED {edges_sql},
    arcs AS MATERIALIZED (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
    degrees AS (SELECT paper_id, count(src) AS degree FROM papers LEFT JOIN arcs ON src = paper_id GROUP BY paper_id)"""


_CANDIDATES = links("test_pairs")
_PATH_CTES = f"""{_network_ctes(KNOWN_LINKS)}, pairs AS {_CANDIDATES},
    one_step AS MATERIALIZED (SELECT p.src, p.dst, arcs.dst AS here FROM pairs p JOIN arcs ON arcs.src = p.src),
    common AS (SELECT s.* FROM one_step s JOIN arcs ON arcs.src = here AND arcs.dst = s.dst)"""

NEIGHBOUR_SCORES = f"""
WITH {_PATH_CTES}
SELECT src, dst, count(here) AS common_neighbours,
       coalesce(count(here) / nullif(a.degree + b.degree - count(here), 0), 0) AS jaccard,
       coalesce(sum(1 / ln(middle.degree)), 0) AS adamic_adar, a.degree * b.degree AS degree_product
FROM pairs JOIN degrees a ON a.paper_id = src JOIN degrees b ON b.paper_id = dst
LEFT JOIN common USING (src, dst) LEFT JOIN degrees middle ON middle.paper_id = here
GROUP BY src, dst, a.degree, b.degree"""

NETWORK_SCORE_SEPARATION = f"""
WITH cells AS (
    SELECT label, unnest(['common_neighbours', 'jaccard', 'adamic_adar', 'degree_product']) AS feature,
           round(unnest([common_neighbours, jaccard, adamic_adar, degree_product]), 6) AS value
    FROM ({NEIGHBOUR_SCORES}) JOIN (SELECT DISTINCT * FROM ({TRUE_LABELS})) USING (src, dst)),
counts AS MATERIALIZED (SELECT *, count(*) AS n FROM cells GROUP BY label, feature, value)
SELECT a.feature, sum(a.n * b.n * (1 + sign(a.value - b.value)) / 2) / sum(a.n * b.n) AS auc
FROM counts a LEFT JOIN counts b ON a.feature = b.feature AND a.label = b.label + 1 GROUP BY a.feature"""

PATH_SCORES = f"""
WITH {_PATH_CTES},
two_steps AS MATERIALIZED (SELECT s.src, s.dst, arcs.dst AS here FROM one_step s JOIN arcs ON arcs.src = here),
walks AS (
    SELECT src, dst, 1 AS steps FROM one_step WHERE here = dst
    UNION ALL SELECT src, dst, 2 FROM common
    UNION ALL SELECT s.src, s.dst, 3 FROM two_steps s JOIN arcs ON arcs.src = here AND arcs.dst = s.dst)
SELECT src, dst, count(*) FILTER (steps = 1) AS walks_1, count(*) FILTER (steps = 2) AS walks_2,
       count(*) FILTER (steps = 3) AS walks_3, min(steps) AS hops,
       (0.05 * walks_1 + 0.0025 * walks_2 + 0.000125 * walks_3)::DOUBLE AS katz
FROM pairs LEFT JOIN walks USING (src, dst) GROUP BY src, dst"""

TWO_STEP_SUGGESTIONS = f"""
WITH {_network_ctes(KNOWN_LINKS)},
paths AS (
    SELECT a.src, b.dst, count(*) AS support
    FROM links a JOIN links b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)
SELECT src AS paper_id, (row_number() OVER (PARTITION BY src ORDER BY support DESC, dst))::INT AS place,
       dst AS suggested_id, support
FROM paths ANTI JOIN arcs USING (src, dst) QUALIFY place <= 5"""

SUGGESTION_HIT_RATES = f"""
WITH suggested(method, place, src, dst) AS (
    SELECT 'title', place, paper_id, neighbour_id FROM ({NEAREST_TITLES})
    UNION ALL SELECT 'two_step', place, paper_id, suggested_id FROM ({TWO_STEP_SUGGESTIONS})),
{_network_ctes(KNOWN_LINKS)},
counts AS (
    SELECT method, place, count(*) AS suggestions, count(t.src) AS hits
    FROM suggested s ANTI JOIN arcs USING (src, dst)
    LEFT JOIN {LINKED_PAIRS} t ON t.src = least(s.src, s.dst) AND t.dst = greatest(s.src, s.dst) GROUP BY ALL)
SELECT *, sum(hits) OVER so_far / sum(suggestions) OVER so_far AS precision_so_far
FROM counts WINDOW so_far AS (PARTITION BY method ORDER BY place)"""

AUTHOR_LINK_HISTORY = f"""
WITH names AS {AUTHOR_NAMES},
history AS (
    SELECT x.name AS citing, y.name AS cited, count(*) AS h
    FROM {KNOWN_LINKS} JOIN names x ON x.paper_id = src JOIN names y ON y.paper_id = dst GROUP BY ALL)
SELECT src, dst, coalesce(sum(h), 0)::BIGINT AS history_sum, coalesce(max(h), 0) AS history_max, count(h) AS name_pairs
FROM {_CANDIDATES} LEFT JOIN names x ON x.paper_id = src LEFT JOIN names y ON y.paper_id = dst
LEFT JOIN history ON citing = x.name AND cited = y.name GROUP BY src, dst"""

AUTHOR_PROFILES = f"""
WITH names AS {AUTHOR_NAMES},
per_paper AS (
    SELECT cited.name, cited.paper_id, count(src) AS n, count(citing.name) AS own,
           row_number() OVER (PARTITION BY cited.name ORDER BY count(src) DESC) AS place
    FROM names cited LEFT JOIN {LINKS} ON dst = cited.paper_id
    LEFT JOIN names citing ON citing.paper_id = src AND citing.name = cited.name GROUP BY cited.name, cited.paper_id)
SELECT name AS author, count(*) AS paper_count, sum(n)::BIGINT AS citation_count, sum(own)::BIGINT AS self_citations,
       count(*) FILTER (n >= place) AS h_index
FROM per_paper GROUP BY name"""


def _overlaps_sql(paper_col: str, join_key: str, min_overlap: int) -> str:
    return f"""(
    WITH {_network_ctes(LINKS)}, sized AS (SELECT *, count(*) OVER (PARTITION BY {paper_col}) AS size FROM links),
    pairs AS (
        SELECT a.{paper_col} AS id_a, b.{paper_col} AS id_b, a.size AS size_a, b.size AS size_b, count(*) AS shared
        FROM sized a JOIN sized b USING ({join_key}) WHERE a.{paper_col} < b.{paper_col} GROUP BY ALL HAVING shared >= {min_overlap})
    SELECT pairs.*, src IS NOT NULL AS linked FROM pairs LEFT JOIN arcs ON src = id_a AND dst = id_b)"""


CO_CITATIONS = f"""
SELECT id_a, id_b, shared AS co_citations, shared / sqrt(size_a * size_b) AS strength, linked
FROM {_overlaps_sql("dst", "src", 2)}"""

BIBLIOGRAPHIC_COUPLING = f"""
SELECT id_a, id_b, shared AS shared_references, shared / (size_a + size_b - shared) AS jaccard, linked
FROM {_overlaps_sql("src", "dst", 3)}"""

DEGREES_AND_TRIANGLES = f"""
WITH {_network_ctes(LINKS)},
up AS (SELECT * FROM arcs WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM up a JOIN up b ON a.dst = b.src JOIN up c ON c.src = a.src AND c.dst = b.dst),
counts AS (
    SELECT paper_id, (SELECT count(*) FROM links WHERE src = paper_id) AS out_degree,
           (SELECT count(*) FROM links WHERE dst = paper_id) AS in_degree, degree AS neighbours,
           (SELECT count(*) FROM corners WHERE corner = paper_id) AS triangles
    FROM degrees)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering FROM counts"""

CITATION_AGES = f"""
WITH counts AS (
    SELECT a.pub_year AS citing_year, b.pub_year AS cited_year, count(*) AS link_count
    FROM {LINKS} JOIN papers a ON a.paper_id = src JOIN papers b ON b.paper_id = dst
    WHERE a.pub_year IS NOT NULL AND b.pub_year IS NOT NULL GROUP BY ALL)
SELECT *, link_count / sum(link_count) OVER citing AS share,
       sum(link_count) OVER (citing ORDER BY cited_year DESC) / sum(link_count) OVER citing AS cumulative_share,
       (citing_year > 1995) = (cited_year > 1995) AND (citing_year > 1999) = (cited_year > 1999) AS same_era
FROM counts WINDOW citing AS (PARTITION BY citing_year)"""

JOURNAL_FLOWS = f"""
WITH journals AS (SELECT paper_id, trim(lower(journal), ' ') AS name FROM papers),
counts AS (
    SELECT a.name AS src_journal, b.name AS dst_journal, count(*) AS link_count
    FROM {LINKS} JOIN journals a ON a.paper_id = src JOIN journals b ON b.paper_id = dst
    WHERE a.name <> '' AND b.name <> '' GROUP BY ALL)
SELECT *, link_count / sum(link_count) OVER (PARTITION BY src_journal) AS share,
       share / (sum(link_count) OVER (PARTITION BY dst_journal) / sum(link_count) OVER ()) AS lift
FROM counts"""

COMPONENTS = f"""
WITH RECURSIVE {_network_ctes(LINKS)},
reached(paper_id, root) AS (
    SELECT paper_id, paper_id FROM papers WHERE paper_id NOT IN (SELECT src FROM arcs WHERE dst < src)
    UNION SELECT dst, root FROM reached JOIN arcs ON src = paper_id WHERE root < dst)
SELECT paper_id, min(root) AS component, count(*) OVER (PARTITION BY min(root)) AS component_size
FROM reached GROUP BY paper_id"""

CYCLES = f"""
WITH RECURSIVE links AS MATERIALIZED {LINKS},
reaches(src, dst) AS (FROM links UNION SELECT r.src, l.dst FROM reaches r JOIN links l ON r.dst = l.src),
members AS (
    SELECT a.src AS paper_id, min(a.dst) AS group_id
    FROM reaches a JOIN reaches b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src)
SELECT paper_id, group_id, count(*) OVER whole AS group_size, min(pub_year) OVER whole AS first_year,
       max(pub_year) OVER whole AS last_year
FROM members JOIN papers USING (paper_id) WINDOW whole AS (PARTITION BY group_id)"""
