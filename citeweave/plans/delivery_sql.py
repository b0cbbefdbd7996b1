"""DuckDB reference SQL for testing the raw-file ingestion queries."""

from __future__ import annotations

_NOT_BLANK = r"regexp_matches(line, '[^ \t]')"
_NOT_ONLY_CONTROLS = r"regexp_matches(line, '[^\x00-\x20]')"
_CSV_FIELD = r',("(?:[^"\\]|\\.)*"|[^,]*)'


def _parse_int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS INT) END"


def _split_lines_sql(table: str, separator: str) -> str:
    return f"(SELECT line, string_split(line, {separator}) AS f FROM {table})"


_PAPER_FIELDS = rf"""(
    SELECT line, list_transform(regexp_extract_all(',' || line, '{_CSV_FIELD}', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')) AS f
    FROM paper_lines)"""

PARSED_PAPERS = f"""
SELECT f[1] AS paper_id, {_parse_int_sql("f[2]")} AS pub_year, f[3] AS title, f[4] AS authors, f[5] AS journal,
       f[6] AS abstract
FROM {_PAPER_FIELDS} WHERE {_NOT_ONLY_CONTROLS}"""

PARSED_LABELED_PAIRS = f"""
SELECT f[1] AS src, f[2] AS dst, {_parse_int_sql("f[3]")} AS label FROM {_split_lines_sql("train_lines", "' '")} WHERE {_NOT_BLANK}"""

PARSED_CANDIDATE_PAIRS = f"""
SELECT f[1] AS src, f[2] AS dst, {_parse_int_sql("f[3]")} AS label, f[1] || coalesce(' ' || f[2], '') AS pair_id
FROM {_split_lines_sql("test_lines", "' '")} WHERE {_NOT_BLANK}"""

PARSED_CITATIONS = f"""
SELECT f[1] AS src, f[2] AS dst, line LIKE '#%' AS is_comment
FROM {_split_lines_sql("citation_lines", "chr(9)")} WHERE {_NOT_BLANK}"""

INTEGER_FIELDS = f"""
SELECT *, {_parse_int_sql("text")} AS value FROM (
    SELECT 'pub_year' AS field, f[2] AS text FROM {_PAPER_FIELDS} WHERE {_NOT_ONLY_CONTROLS}
    UNION ALL SELECT 'label', f[3] FROM {_split_lines_sql("train_lines", "' '")} WHERE {_NOT_BLANK})"""

LINE_OUTCOMES = f"""
WITH paper_flaws AS (
    SELECT line, f[1] AS paper_id, CASE WHEN NOT {_NOT_BLANK} THEN 'blank' WHEN line LIKE '#%' THEN 'comment'
        WHEN f[1] IS NULL OR {_parse_int_sql("f[2]")} IS NULL THEN 'malformed' END AS flaw
    FROM {_PAPER_FIELDS}),
known AS (SELECT paper_id FROM paper_flaws WHERE flaw IS NULL),
pair_lines AS (
    SELECT 'train_lines' AS source_table, 3 AS width, * FROM {_split_lines_sql("train_lines", "' '")}
    UNION ALL SELECT 'test_lines', 2, * FROM {_split_lines_sql("test_lines", "' '")}
    UNION ALL SELECT 'citation_lines', 2, * FROM {_split_lines_sql("citation_lines", "chr(9)")}),
flaws AS (
    SELECT 'paper_lines' AS source_table, paper_id AS identity, flaw FROM paper_flaws
    UNION ALL
    SELECT source_table, line, CASE WHEN NOT {_NOT_BLANK} THEN 'blank' WHEN line LIKE '#%' THEN 'comment'
        WHEN len(f) <> width OR list_contains(f, '') OR (width = 3 AND f[3] NOT IN ('0', '1')) THEN 'malformed'
        WHEN f[1] NOT IN (FROM known) OR f[2] NOT IN (FROM known) THEN 'unknown_paper'
        WHEN f[1] = f[2] THEN 'self_pair' END
    FROM pair_lines),
outcomes AS (
    SELECT source_table,
           coalesce(flaw,
               if(row_number() OVER (PARTITION BY source_table, identity, flaw) = 1, 'accepted', 'repeat')) AS outcome
    FROM flaws)
SELECT source_table, outcome, count(*) AS line_count FROM outcomes GROUP BY ALL"""
