"""Tests that substring deduplication matches brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeweave.llm import passage_routing
from citeweave.llm.queries import deduplicated_passages
from citeweave.llm.substring_dedup import remove_repeated_passages
from citeweave.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    to_multiset,
    make_df,
    generate_text,
    read_rows,
    get_ngrams,
    words_of,
)


def compute_expected_substring_dedup(documents, min_words):
    """Yield each document's ID, original word count and words remaining after deduplication."""
    ngram_counts = Counter(
        ngram
        for _, text, *_ in documents
        for ngram in get_ngrams(words_of(text), min_words)
    )
    for doc_id, text, *_ in documents:
        words = words_of(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words, min_words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(min_words)
        }
        yield doc_id, len(words), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


def generate_near_duplicates(n_docs, n_words):
    rng = random.Random(0)
    original = generate_text(0, n_words).split()
    for doc_id in range(n_docs):
        edit_pos = rng.randrange(n_words)
        yield doc_id, " ".join(
            [
                *original[:edit_pos],
                f"edit{rng.randrange(n_docs // 100)}",
                *original[edit_pos + 1 :],
            ]
        )


def test_substring_dedup_matches_reference(spark, corpus):
    expected = (
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in compute_expected_substring_dedup(
            read_rows(corpus), 35
        )
    )
    assert to_multiset(deduplicated_passages(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize("max_broadcast_words", [0, 5000])
def test_finds_all_duplicates_under_anchor_skew_with_and_without_broadcast(
    spark, max_broadcast_words
):
    rng = random.Random(1)
    random_docs = [
        (-doc_id, " ".join(rng.choices("abc", k=rng.randrange(90))))
        for doc_id in range(1, 80)
    ]
    documents = [*generate_near_duplicates(3000, 60), *random_docs]
    deduped_df = remove_repeated_passages(
        make_df(spark, documents),
        min_words=9,
        shard_words=300,
        max_broadcast_words=max_broadcast_words,
    )
    actual = [
        (row.doc_id, row.n_words, words_of(row.kept_text))
        for row in deduped_df.collect()
    ]
    assert sorted(actual) == sorted(compute_expected_substring_dedup(documents, 9))


def test_reference_size_is_bounded_for_large_near_duplicate_cluster(spark):
    texts_df = make_df(spark, generate_near_duplicates(3000, 100)).selectExpr(
        "doc_id AS id", "0L AS digest", "text"
    )
    passages = passage_routing.find_candidate_passages(texts_df, 35).toPandas()
    max_reference_words = (
        passages[passages.in_reference].groupby("group").n_words.sum().max()
    )
    assert passages.n_words.sum() > 250_000 and max_reference_words < 10_000


def test_applies_exact_threshold_and_preserves_remaining_whitespace(spark):
    docs_df = make_df(
        spark,
        [(1, " Start\té a b\nc  End \n"), (2, "x y z A b c é a b c"), (3, "é a b")],
    )
    deduped_rows = (
        remove_repeated_passages(docs_df, min_words=4).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in deduped_rows] == [
        " Start\tEnd \n",
        "x y z A b c ",
        "é a b",
    ]
    assert [row.removed_spans for row in deduped_rows] == [[(1, 5)], [(6, 10)], []]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=15))
def test_matching_statistics_returns_longest_repeated_suffix_lengths(passages, query):
    counts = Counter(
        text[start:end]
        for text in passages
        for end in range(len(text) + 1)
        for start in range(end)
    )
    expected = [
        max(
            (end - start for start in range(end) if counts[query[start:end]] > 1),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton.of(passages).to_bytes())
    assert list(automaton.matching_statistics(query)) == expected
