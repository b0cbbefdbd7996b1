"""Tests for each corpus pipeline stage on typical and edge-case input."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_pipeline_filters_deduplicates_decontaminates_mixes_and_shards(spark, tmp_path):
    clean_docs = [
        (doc_id, generate_text(doc_id, 100), "a" if doc_id < 40 else "b")
        for doc_id in range(60)
    ]
    # Deliberately low-quality, near-duplicate and contaminated documents.
    bad_docs = [
        (100, "too short", "a"),
        (101, generate_text(101, 100).replace(" ", " | "), "b"),
        (102, generate_text(50, 100).title(), "a"),
        (103, f"{generate_text(103, 80)} {generate_text(999, 20)}", "b"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=clean_docs + bad_docs,
        benchmark=[(0, generate_text(999, 20))],
    )
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row[:3] for row in result} <= set(clean_docs)
    assert Counter(row.source for row in result) == {"a": 20, "b": 40}
    assert Counter(row.doc_id for row in result if row.source == "b") == dict.fromkeys(
        range(40, 60), 2
    )
    assert {row.shard for row in result} == set(range(24)) and len(
        {(row.shard, row.slot) for row in result}
    ) == 60


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        ("quality_rules", [907, 908, 908, 908, None, -5]),
        ("simhash_near_dedup", [901, 904, 905, 906, 907, 908, 908, -5]),
        ("benchmark_decontamination", [901, 902, 903, 907, 908, None, None, -5]),
        ("source_mixing", None),
        ("sharding", [doc_id for doc_id, _, _ in EDGE_CASE_DOCUMENTS]),
    ],
)
def test_stage_does_not_modify_edge_case_rows_or_conflicting_columns(
    spark, odd_corpus, stage, kept_ids
):
    docs_df = with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCUMENTS),
        "kept",
        "n_words",
        "fingerprint",
        "epoch",
        "copies",
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, odd_corpus).drop(
        "size", "shard", "slot"
    )
    rows = result_df.collect()
    assert (
        result_df.columns == docs_df.columns
        and rows
        and set(rows) <= set(docs_df.collect())
    )
    assert kept_ids is None or Counter(row.doc_id for row in rows) == Counter(kept_ids)


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
