"""DuckDB reference queries that the text queries are tested against."""

from __future__ import annotations

from citeweave.plans.shared_sql import filtered_tokens, tokens, weights

_FIELDS = "(VALUES ('title'), ('abstract')) fields(field)"

NORMALIZED_PAPERS = """
SELECT * REPLACE (lower(title) AS title, lower(authors) AS authors, lower(journal) AS journal) FROM papers"""

FILLED_PAPERS = "SELECT * REPLACE (coalesce(title, '') AS title, coalesce(abstract, '') AS abstract) FROM papers"

TOKENS = f"SELECT paper_id, field, token_index, token FROM {tokens('papers')}"

TOKENS_WITHOUT_STOP_WORDS = f"""
SELECT paper_id, field, (row_number() OVER (PARTITION BY paper_id, field ORDER BY token_index) - 1)::INT AS token_index,
       token
FROM {filtered_tokens("papers")}"""

MARKED_TOKENS = f"""
SELECT paper_id, field, token_index, token, token IN (SELECT word FROM stop_words) AS is_stop_word, bucket
FROM {tokens("papers")}"""

TERM_COUNTS = f"SELECT paper_id, field, bucket, count(*) AS term_count FROM {filtered_tokens('papers')} GROUP BY ALL"

INVERSE_DOCUMENT_FREQUENCIES = f"""
SELECT field, bucket::INT AS bucket, count(DISTINCT paper_id) AS doc_freq,
       ln(((SELECT count(*) FROM papers) + 1) / (count(DISTINCT paper_id) + 1)) AS idf
FROM (SELECT field, unnest(range(1000)) AS bucket FROM {_FIELDS})
LEFT JOIN {filtered_tokens("papers")} USING (field, bucket)
GROUP BY field, bucket"""

FILTERED_WEIGHTS = f"SELECT * FROM {weights(filtered_tokens('papers'))}"

PLAIN_TITLE_WEIGHTS = (
    f"SELECT * EXCLUDE (field) FROM {weights(tokens('papers', ('title',)))}"
)

_COARSE_TOKENS = f"(SELECT * REPLACE (bucket % 10 AS bucket) FROM {filtered_tokens('papers', ('abstract',))})"
_COARSE_COLUMNS = ", ".join(
    f"coalesce(sum(weight) FILTER (bucket = {n}), 0) AS w{n}" for n in range(10)
)

COARSE_ABSTRACT_WEIGHTS = f"""
SELECT paper_id, {_COARSE_COLUMNS}
FROM papers LEFT JOIN {weights(_COARSE_TOKENS)} USING (paper_id) GROUP BY paper_id"""

WEIGHTS_FOR_UPSERTS = f"""
WITH upserts AS (SELECT DISTINCT * FROM paper_changes WHERE op = 'upsert')
SELECT change_id, field, bucket, paper_id, count(*) * idf AS weight
FROM {filtered_tokens("upserts", key="change_id")} JOIN upserts USING (change_id)
JOIN ({INVERSE_DOCUMENT_FREQUENCIES}) USING (field, bucket)
GROUP BY change_id, field, bucket, paper_id, idf"""

HASH_COLLISIONS = f"""
WITH sizes AS (SELECT field, unnest([10, 1000, 262144, 16777216]) AS bucket_count FROM {_FIELDS}),
loads AS (
    SELECT field, bucket_count, count(DISTINCT token) AS n FROM sizes JOIN {filtered_tokens("papers")} USING (field)
    GROUP BY field, bucket_count, (hash % bucket_count + bucket_count) % bucket_count)
SELECT field, bucket_count, coalesce(sum(n), 0)::BIGINT AS terms, count(n) AS used_buckets,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_terms, coalesce(max(n), 0) AS fullest_bucket
FROM sizes LEFT JOIN loads USING (field, bucket_count) GROUP BY field, bucket_count"""
