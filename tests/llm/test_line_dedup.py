"""Tests for line deduplication, which keeps a repeated line only in the first document containing it."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from citeweave.llm.line_dedup import remove_repeated_lines
from citeweave.llm.queries import deduplicated_lines
from tests.llm.corpora import ASCII_LOWER, to_multiset, make_df, read_rows


def compute_expected_line_dedup(documents):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, _ in documents:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    first_ids = {
        line: min(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 10 and len(ids) > 1
    }
    for doc_id, text, _ in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if first_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), sha256(
            "\n".join(kept_lines).encode()
        ).hexdigest()


def test_line_dedup_matches_reference(spark, corpus):
    assert to_multiset(deduplicated_lines(spark, corpus)) == to_multiset(
        compute_expected_line_dedup(read_rows(corpus))
    )


def test_matching_ignores_surrounding_whitespace_and_ascii_case(spark):
    first = "all rights reserved\nété à la mer\nnine char\nall rights reserved"
    second = "nine char\n\tALL Rights reserved\r\nÉTÉ À LA MER\n\nall rights reserved"
    result = (
        remove_repeated_lines(make_df(spark, [(2, second), (1, first)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.dropped_lines for row in result] == [[], [1, 4]]
    assert [row.kept_text for row in result] == [first, "nine char\nÉTÉ À LA MER\n"]


def test_keep_first_false_removes_all_copies_of_lines_meeting_threshold(spark):
    rows = [
        (doc_id, f"in every document\nin two documents {doc_id // 2}")
        for doc_id in range(4)
    ]
    deduped_df = remove_repeated_lines(
        make_df(spark, rows), min_documents=3, keep_first=False
    )
    assert to_multiset(deduped_df.select("kept_text")) == to_multiset(
        (text.split("\n")[1],) for _, text in rows
    )
