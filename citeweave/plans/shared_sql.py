"""Shared DuckDB SQL fragments for building the reference queries used in tests.

The fragments favor readability over scalability and are implemented independently of the
Spark code.
"""

from __future__ import annotations

SPACE = r"[ \t\n\x0B\f\r]"


def split_sql(text: str, separator: str) -> str:
    """Build an expression that splits on a regex and drops trailing empty strings; empty text yields ``['']``."""
    return f"""CASE WHEN regexp_full_match({text}, '{separator}+') THEN []::VARCHAR[]
               ELSE regexp_split_to_array(regexp_replace({text}, '{separator}+$', ''), '{separator}') END"""


def era(year: str) -> str:
    """Build an expression that maps a year to its default era."""
    return f"CASE WHEN {year} <= 1995 THEN 0 WHEN {year} <= 1999 THEN 1 WHEN {year} >= 2000 THEN 2 END"


def tokens(
    papers: str, fields: tuple[str, ...] = ("title", "abstract"), key: str = "paper_id"
) -> str:
    """Build a subquery of ``key, field, token_index, token, hash, bucket``, implementing MurmurHash3 in SQL."""
    texts = " UNION ALL ".join(
        f"SELECT {key}, '{name}' AS field, lower(coalesce({name}, '')) AS text FROM {papers}"
        for name in fields
    )
    return f"""(
    WITH lists AS (SELECT {key}, field, {split_sql("text", SPACE)} AS list FROM ({texts})),
    found AS (
        SELECT {key}, field, (generate_subscripts(list, 1) - 1)::INT AS token_index, unnest(list) AS token FROM lists),
    bytes AS (SELECT DISTINCT token, strlen(token) AS n, hex(encode(token)) || '00000000' AS x FROM found),
    blocks AS (
        SELECT token, n, list_transform(range(n // 4 + 1), lambda i:
            ('0x' || substr(x, 8*i+7, 2) || substr(x, 8*i+5, 2) || substr(x, 8*i+3, 2) || substr(x, 8*i+1, 2))
            ::BIGINT::HUGEINT * 3432918353 % 4294967296) AS ks
        FROM bytes),
    mixed AS (
        SELECT token, n,
               list_transform(ks, lambda k: (k * 32768 % 4294967296 + (k >> 17)) * 461845907 % 4294967296) AS ks
        FROM blocks),
    folded AS (
        SELECT token, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1:n // 4]), lambda a, k:
            ((xor(a, k) * 8192 % 4294967296 + (xor(a, k) >> 19)) * 5 + 3864292196) % 4294967296),
            ks[n // 4 + 1]), n::HUGEINT) AS h
        FROM mixed),
    finished AS (
        SELECT token, xor(h, h >> 16) * 2246822507 % 4294967296 AS h1,
               xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2, xor(h2, h2 >> 16) AS h3,
               (h3 - (h3 >> 31) * 4294967296)::BIGINT AS hash
        FROM folded)
    SELECT found.*, hash, ((hash % 1000 + 1000) % 1000)::INT AS bucket FROM found JOIN finished USING (token))"""


def filtered_tokens(
    papers: str, fields: tuple[str, ...] = ("title", "abstract"), key: str = "paper_id"
) -> str:
    """Build the :func:`tokens` subquery with stop words removed."""
    return f"(SELECT * FROM {tokens(papers, fields, key)} WHERE token NOT IN (SELECT word FROM stop_words))"


def weights(tokens_sql: str) -> str:
    """Build a TF-IDF subquery of ``paper_id, field, bucket, term_count, weight`` over all papers."""
    return f"""(
    SELECT paper_id, field, bucket, count(*) AS term_count,
           count(*) * ln(((SELECT count(*) FROM papers) + 1)
                         / (count(*) OVER (PARTITION BY field, bucket) + 1)) AS weight
    FROM {tokens_sql} GROUP BY paper_id, field, bucket)"""


def title_overlaps(papers: str) -> str:
    """Build a subquery of ``id_a, id_b, shared, combined`` for ordered pairs sharing a bucket, including self-pairs."""
    return f"""(
    WITH used AS (SELECT DISTINCT paper_id, bucket FROM {tokens(papers, ("title",))}),
    telling AS (SELECT * FROM used QUALIFY count(*) OVER (PARTITION BY bucket) < (SELECT count(*) FROM {papers})),
    sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY paper_id) AS size FROM telling)
    SELECT a.paper_id AS id_a, b.paper_id AS id_b, count(*)::INT AS shared,
           (a.size + b.size - count(*))::INT AS combined
    FROM sized a JOIN sized b USING (bucket) GROUP BY a.paper_id, b.paper_id, a.size, b.size)"""


def similar_title_pairs(papers: str) -> str:
    """Build a subquery of :func:`title_overlaps` with ``jaccard_distance`` below 0.7, adding years and eras."""
    return f"""(
    SELECT o.*, 1 - shared / combined AS jaccard_distance, a.pub_year AS year_a, b.pub_year AS year_b,
           {era("a.pub_year")} AS cluster_a, {era("b.pub_year")} AS cluster_b
    FROM {title_overlaps(papers)} o JOIN {papers} a ON a.paper_id = id_a JOIN {papers} b ON b.paper_id = id_b
    WHERE shared * 10 > combined * 3)"""


def links(pairs: str) -> str:
    """Build a subquery of distinct ``src, dst`` links between known papers, excluding self-loops."""
    return f"""(
    SELECT DISTINCT src, dst FROM {pairs}
    WHERE src <> dst AND src IN (SELECT paper_id FROM papers) AND dst IN (SELECT paper_id FROM papers))"""


def join_papers(pairs: str) -> str:
    """Build a join of pairs ``p`` to their source paper ``a`` and destination paper ``b``."""
    return f"{pairs} p JOIN papers a ON a.paper_id = p.src JOIN papers b ON b.paper_id = p.dst"


LINKS = links("citations")
KNOWN_LINKS = links("(SELECT * FROM train_pairs WHERE label = 1)")
LINKED_PAIRS = (
    f"(SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM {LINKS})"
)
AUTHOR_NAMES = """(
    SELECT DISTINCT paper_id, trim(name, ' ') AS name
    FROM (SELECT paper_id, unnest(string_split(lower(authors), ',')) AS name FROM papers)
    WHERE trim(name, ' ') <> '')"""
ABSTRACT_WORDS = f"""(
    SELECT *
    FROM (SELECT paper_id, pub_year, unnest(regexp_split_to_array(lower(abstract), '{SPACE}')) AS word FROM papers)
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words))"""
RETRIEVAL_SCORES = """hits / nullif(predicted, 0) AS precision, hits / nullif(truth, 0) AS recall,
    CASE WHEN hits = 0 THEN 0 ELSE 2 / (predicted / hits + truth / hits) END AS f1"""
