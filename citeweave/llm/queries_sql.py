"""DuckDB reference SQL for testing the corpus queries. It enumerates every line and window by brute force."""

from __future__ import annotations

import string

from citeweave.llm.quality import STOP_WORDS

_SPACE = r"\x20\x09-\x0D"
_SEPARATOR = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

_TEXTS = """
texts AS MATERIALIZED (SELECT row_number() OVER () AS serial, doc_id, ifnull(text, '') AS text FROM documents)"""


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _unnest_with_position_sql(list_expr: str, alias: str) -> str:
    """Build a subquery that unnests ``list_expr`` for each text, with each element's 1-based position as ``place``."""
    return f"""(SELECT serial, doc_id, unnest(items) AS {alias}, generate_subscripts(items, 1) AS place
                FROM (SELECT serial, doc_id, {list_expr} AS items FROM texts))"""


_LINES = _unnest_with_position_sql("string_split(text, chr(10))", "line")
_WORDS = _unnest_with_position_sql(f"regexp_extract_all(text, '[^{_SPACE}]+')", "word")


def _mark_repeated_words_sql(window_words: int, same: str) -> str:
    """Build a subquery of all words, flagging as ``repeated`` those in a ``passage`` duplicated on columns ``same``."""
    return f"""(
    WITH passages AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = {window_words} AS whole
        FROM {_WORDS}
        WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_words - 1} FOLLOWING)),
    judged AS (SELECT serial, place, word, whole AND count(*) OVER (PARTITION BY {same}) > 1 AS twice FROM passages)
    SELECT *, bool_or(twice) OVER (PARTITION BY serial ORDER BY place ROWS {window_words - 1} PRECEDING) AS repeated
    FROM judged)"""


BENCHMARK_HITS = f"""
WITH {_TEXTS},
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^{_SEPARATOR}]+') AS words
    FROM benchmark),
item_windows AS (
    SELECT item_id, unnest([words[place:place + 9] FOR place IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM items),
words AS (
    SELECT serial, place, regexp_extract(piece, '[^{_SEPARATOR}]+') AS word,
           sum(length(piece)) OVER (PARTITION BY serial ORDER BY place)::BIGINT AS word_end
    FROM {_unnest_with_position_sql(f"regexp_extract_all({_ascii_lower_sql('text')}, '[{_SEPARATOR}]*[^{_SEPARATOR}]+')", "piece")}),
runs AS (
    SELECT serial, place, unnest([ahead[1:size] FOR size IN generate_series(1, len(ahead))]) AS run
    FROM (SELECT *, list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) ahead
          FROM words)),
matches AS MATERIALIZED (SELECT serial, place, item_id, len(run) AS size FROM runs JOIN item_windows USING (run)),
hits AS (
    SELECT *, place - row_number() OVER (PARTITION BY serial ORDER BY place) AS stretch
    FROM words SEMI JOIN (SELECT serial, unnest(range(place, place + size)) place FROM matches) USING (serial, place)),
stretches AS (
    SELECT serial, count(*) AS size, {{'first_word': min(place) - 1, 'end_word': max(place),
                                      'start': min(word_end - length(word)), 'end': max(word_end)}} AS span
    FROM hits GROUP BY serial, stretch),
spans AS (SELECT serial, sum(size)::BIGINT AS size, list(span ORDER BY span) AS spans FROM stretches GROUP BY serial),
found AS (
    SELECT serial, count(DISTINCT item_id) AS items, string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM matches GROUP BY serial)
SELECT doc_id, len(regexp_extract_all({_ascii_lower_sql("text")}, '[^{_SEPARATOR}]+')) AS n_words, ifnull(size, 0) AS n_hit,
       ifnull(items, 0) AS n_items, sha256(ifnull(item_ids, '')) AS items_sha256, n_hit > 0 AS contaminated,
       ifnull(to_json(spans.spans)::VARCHAR, '[]') AS spans
FROM texts LEFT JOIN spans USING (serial) LEFT JOIN found USING (serial)"""

KEPT_LINES = f"""
WITH {_TEXTS},
keyed AS (SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS key FROM {_LINES}),
shared AS (
    SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 2),
judged AS (
    SELECT *, shared.key IS NOT NULL AND doc_id IS DISTINCT FROM first_id AS dropped
    FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(ifnull(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY serial, doc_id"""

KEPT_WORDS = f"""
WITH {_TEXTS}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (repeated) AS n_removed,
       sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT repeated), '')) AS kept_sha256
FROM texts LEFT JOIN {_mark_repeated_words_sql(35, same="passage")} USING (serial)
GROUP BY serial, doc_id"""

QUALITY_VERDICTS = rf"""
WITH {_TEXTS},
word_counts AS (
    SELECT serial, count(word) AS n_words, ifnull(sum(length(word)), 0)::BIGINT AS word_chars,
           ifnull(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
           count(*) FILTER (lower(word) IN {tuple(sorted(STOP_WORDS))}) AS n_stop_words,
           count(*) FILTER (repeated) AS n_repeat_words
    FROM texts LEFT JOIN {_mark_repeated_words_sql(3, same="serial, passage")} USING (serial) GROUP BY serial),
line_counts AS (
    SELECT serial, count(line) AS n_lines, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (regexp_matches(line, '^[{_SPACE}]*[-*•‣◦]')) AS n_bullet_lines,
           count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[{_SPACE}]*$')) AS n_ellipsis_lines
    FROM texts LEFT JOIN (FROM {_LINES} WHERE regexp_matches(line, '[^{_SPACE}]')) USING (serial) GROUP BY serial),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetitive' END,
        CASE WHEN n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN n_words = 0 OR 100 * n_stop_words < 3 * n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_list' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'cut_off_lines' END) AS failed_rules
    FROM texts JOIN word_counts USING (serial) JOIN line_counts USING (serial))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged"""
