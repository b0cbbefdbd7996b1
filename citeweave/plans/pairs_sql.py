"""DuckDB reference SQL for testing the pair queries."""

from __future__ import annotations

from citeweave.plans.shared_sql import AUTHOR_NAMES, SPACE, era, split_sql, join_papers
from citeweave.plans.text_sql import FILTERED_WEIGHTS

_ALL_PAIRS = "(SELECT 'train' AS fold, * FROM train_pairs UNION ALL SELECT 'test', *, NULL FROM test_pairs)"
_SAME_AUTHOR = f"coalesce(list_has_any({split_sql('lower(a.authors)', ',')}, {split_sql('lower(b.authors)', ',')})::INT, 0)"
_SAME_JOURNAL = "coalesce((lower(a.journal) = lower(b.journal))::INT, 0)"
_DOT_PRODUCTS = f"""
WITH w AS MATERIALIZED ({FILTERED_WEIGHTS}),
from_source AS MATERIALIZED (SELECT * FROM (SELECT DISTINCT src, dst FROM {_ALL_PAIRS}) JOIN w ON paper_id = src),
dots AS (
    SELECT src, dst, sum(x.weight * y.weight) FILTER (x.field = 'abstract') AS abstract_dot,
           sum(x.weight * y.weight) FILTER (x.field = 'title') AS title_dot
    FROM from_source x JOIN w y ON y.paper_id = dst AND y.field = x.field AND y.bucket = x.bucket GROUP BY src, dst)"""

KEYED_PAIRS = "SELECT *, concat_ws(' ', src, dst) AS pair_id FROM train_pairs"

PAIRS_OF_DIFFERENT_IDS = "SELECT * FROM train_pairs WHERE src <> dst"

_ENDPOINT_COLUMNS = ", ".join(
    f"{table_alias}.{column} AS {endpoint}_{column}"
    for table_alias, endpoint in (("a", "src"), ("b", "dst"))
    for column in ("pub_year", "title", "authors", "journal", "abstract")
)

PAIRS_WITH_RECORDS = f"SELECT p.*, {_ENDPOINT_COLUMNS} FROM {join_papers('test_pairs')}"

PAIRS_WITH_YEAR_AND_JOURNAL = f"""
SELECT p.*, a.pub_year AS src_year, a.journal AS src_journal, b.pub_year AS dst_year, b.journal AS dst_journal
FROM {join_papers("train_pairs")}"""

PAIR_FEATURES = f"""{_DOT_PRODUCTS}
SELECT fold, src, dst, src || ' ' || dst AS pair_id, label, coalesce(abstract_dot, 0) AS abstract_dot,
       coalesce(title_dot, 0) AS title_dot, {_SAME_AUTHOR} AS same_author, {_SAME_JOURNAL} AS same_journal
FROM {join_papers(_ALL_PAIRS)} LEFT JOIN dots USING (src, dst)"""

FEATURE_SLOTS = f"""
SELECT fold, pair_id, label, abstract_dot AS x0, title_dot AS x1, same_author::DOUBLE AS x2, same_journal::DOUBLE AS x3
FROM ({PAIR_FEATURES})"""

TEXT_DOT_PRODUCTS = f"SELECT src, dst, abstract_dot, title_dot FROM ({PAIR_FEATURES}) WHERE fold = 'train'"

PAIR_COSINES = f"""{_DOT_PRODUCTS},
lengths AS (
    SELECT paper_id, sqrt(sum(weight * weight) FILTER (field = 'title')) AS title_length,
           sqrt(sum(weight * weight) FILTER (field = 'abstract')) AS abstract_length
    FROM papers LEFT JOIN w USING (paper_id) GROUP BY paper_id)
SELECT src, dst, coalesce(title_dot / nullif(a.title_length * b.title_length, 0), 0) AS title_cosine,
       coalesce(abstract_dot / nullif(a.abstract_length * b.abstract_length, 0), 0) AS abstract_cosine
FROM (SELECT DISTINCT src, dst FROM train_pairs) JOIN lengths a ON a.paper_id = src JOIN lengths b ON b.paper_id = dst
LEFT JOIN dots USING (src, dst)"""

SAME_AUTHOR_FLAGS = (
    f"SELECT src, dst, {_SAME_AUTHOR} AS same_author FROM {join_papers('train_pairs')}"
)

SAME_JOURNAL_FLAGS = f"SELECT src, dst, {_SAME_JOURNAL} AS same_journal FROM {join_papers('train_pairs')}"

SAME_CLUSTER_FLAGS = f"""
SELECT src, dst, coalesce(({era("a.pub_year")} = {era("b.pub_year")})::INT, 0) AS same_cluster
FROM {join_papers("train_pairs")}"""

SHARED_AUTHOR_COUNTS = f"""
WITH entries AS (SELECT paper_id, unnest({split_sql("authors", ",")}) AS name FROM papers), names AS {AUTHOR_NAMES},
pairs AS (SELECT DISTINCT src, dst FROM train_pairs),
written AS (
    SELECT src, dst, count(*) AS n FROM pairs JOIN entries x ON x.paper_id = src
    JOIN entries y ON y.paper_id = dst AND x.name = y.name GROUP BY ALL),
cleaned AS (
    SELECT src, dst, count(*) AS n FROM pairs JOIN names x ON x.paper_id = src
    JOIN names y ON y.paper_id = dst AND x.name = y.name GROUP BY ALL)
SELECT src, dst, label, coalesce(written.n, 0) AS shared_raw, coalesce(cleaned.n, 0) AS shared_clean
FROM {join_papers("train_pairs")} LEFT JOIN written USING (src, dst) LEFT JOIN cleaned USING (src, dst)"""

GAPS_AND_DIRECTIONS = f"""
SELECT src, dst, a.pub_year AS src_year, b.pub_year AS dst_year, abs(a.pub_year::BIGINT - b.pub_year) AS year_gap,
       CASE WHEN a.pub_year >= b.pub_year THEN src WHEN a.pub_year < b.pub_year THEN dst END AS citing,
       CASE WHEN a.pub_year >= b.pub_year THEN dst WHEN a.pub_year < b.pub_year THEN src END AS cited
FROM {join_papers("test_pairs")}"""

YEAR_GAPS = f"SELECT src, dst, year_gap FROM ({GAPS_AND_DIRECTIONS})"

CITING_PAPERS = f"SELECT src, dst, citing FROM ({GAPS_AND_DIRECTIONS})"

CITED_PAPERS = f"SELECT src, dst, cited FROM ({GAPS_AND_DIRECTIONS})"

TRUE_LABELS = """
WITH cited AS (SELECT DISTINCT src, dst FROM citations)
SELECT p.src, p.dst, (forward.src IS NOT NULL OR backward.src IS NOT NULL)::INT AS label,
       (forward.src IS NOT NULL)::INT AS directed_label
FROM test_pairs p LEFT JOIN cited forward ON forward.src = p.src AND forward.dst = p.dst
LEFT JOIN cited backward ON backward.src = p.dst AND backward.dst = p.src"""


def _pair_quality_sql(
    table: str,
    invalid_labels: str = "NULL",
    conflicting_pairs: str = "NULL",
    leaked_rows: str = "NULL",
) -> str:
    return f"""
    SELECT '{table}' AS source_table, count(*) AS row_count, count(*) FILTER (src IS NULL OR dst IS NULL) AS null_ids,
           count(*) FILTER (src IS DISTINCT FROM a.paper_id OR dst IS DISTINCT FROM b.paper_id) AS unknown_ids,
           count(*) FILTER (src = dst) AS self_pairs,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM {table})) AS repeats,
           ({invalid_labels})::BIGINT AS bad_labels, ({conflicting_pairs})::BIGINT AS disputed_pairs,
           ({leaked_rows})::BIGINT AS leaked_rows
    FROM {table} LEFT JOIN papers a ON a.paper_id = src LEFT JOIN papers b ON b.paper_id = dst"""


_INVALID_LABEL_COUNT = "count(*) FILTER (label IS NULL OR label NOT IN (0, 1))"
_CONFLICTING_PAIR_COUNT = """
    SELECT count(*) FROM (
        SELECT 1 FROM train_pairs WHERE src IS NOT NULL AND dst IS NOT NULL
        GROUP BY least(src, dst), greatest(src, dst) HAVING bool_or(label = 0) AND bool_or(label = 1))"""
_LEAKED_ROW_COUNT = """
    SELECT count(*) FROM test_pairs
    JOIN (SELECT src, dst FROM train_pairs UNION SELECT dst, src FROM train_pairs) USING (src, dst)"""

PAIR_QUALITY_ISSUES = f"""
{_pair_quality_sql("train_pairs", _INVALID_LABEL_COUNT, _CONFLICTING_PAIR_COUNT)}
UNION ALL {_pair_quality_sql("test_pairs", leaked_rows=_LEAKED_ROW_COUNT)}
UNION ALL {_pair_quality_sql("citations")}"""

_BLANK_COUNTS = ", ".join(
    f"count(*) FILTER (regexp_full_match(coalesce({field}, ''), '{SPACE}*')) AS blank_{field.removesuffix('s')}s"
    for field in ("title", "authors", "journal", "abstract")
)

PAPER_QUALITY_ISSUES = f"""
SELECT pub_year, coalesce(pub_year BETWEEN 1993 AND 2003, false) AS in_range, count(*) AS paper_count, {_BLANK_COUNTS},
       count(*) FILTER (
           abstract <> lower(abstract)
           OR list_has_any(regexp_split_to_array(abstract, '{SPACE}'), (SELECT list(word) FROM stop_words))
       ) AS unclean_abstracts
FROM papers GROUP BY pub_year"""
