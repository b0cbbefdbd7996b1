"""Tests that benchmark contamination detection matches a brute-force n-gram lookup."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

from citeweave.llm.decontamination import drop_contaminated, find_contamination
from citeweave.llm.queries import benchmark_contamination
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    ASCII_LOWER,
    to_multiset,
    make_df,
    generate_text,
    read_rows,
    get_ngrams,
)


def compute_expected_contamination(documents, benchmark):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := tokenize(text):
            for ngram in get_ngrams(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, _ in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(get_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_ngram[ngram] - {None})
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def test_hits_match_brute_force_ngram_lookup(spark, corpus):
    expected = compute_expected_contamination(
        read_rows(corpus), read_rows(corpus, "benchmark")
    )
    assert to_multiset(
        benchmark_contamination(spark, corpus).drop("spans")
    ) == to_multiset(expected)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = spark.createDataFrame(
        [("q", "What is six times seven?", "Forty-two")], ["key", "question", "answer"]
    )
    text = "Été 😀 -- WHAT is\n six  times seven... forty twofold? Forty, two."
    result = find_contamination(
        make_df(spark, [(1, text)]),
        benchmark,
        item_id_column="key",
        item_text_columns=("question", "answer"),
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT is\n six  times seven",
        "Forty, two",
    ]
    assert [(span.first_word, span.end_word) for span in result.spans] == [
        (2, 7),
        (9, 11),
    ]
    assert (result.n_hit, result.item_ids) == (7, ["q"])


def test_splitting_benchmark_across_automata_gives_same_result(spark):
    benchmark = make_df(
        spark, [(seed, generate_text(seed, 20)) for seed in range(4)], "benchmark"
    )
    documents = make_df(
        spark,
        [
            (seed, f"{generate_text(seed, 15)} x {generate_text(seed + 1, 30)}")
            for seed in range(6)
        ],
    )
    chunked_result = find_contamination(documents, benchmark, max_automaton_bytes=1000)
    assert sorted(chunked_result.collect()) == sorted(
        find_contamination(documents, benchmark).collect()
    )


def test_filtering_keeps_clean_rows_without_shuffle(spark):
    clean_rows = [(1, generate_text(1, 9), "a"), (2, None, None), (2, None, None)]
    documents = make_df(spark, [*clean_rows, (3, generate_text(1, 10), "a")])
    filtered_df = drop_contaminated(
        documents, make_df(spark, [(0, generate_text(1, 30))], "benchmark")
    )
    assert to_multiset(filtered_df) == to_multiset(clean_rows)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert drop_contaminated(documents, make_df(spark, [], "benchmark")).count() == 4
