"""Tests for training and scoring the suffix tree language model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from citeweave.llm import language_model
from citeweave.llm.language_model import SuffixTreeModel
from citeweave.llm.queries import language_model_scores
from citeweave.runtime import materialize
from tests.helpers import settings, shuffles
from tests.llm.corpora import make_df, read_rows, get_ngrams, words_of

END_TOKEN = ""


def tokenize(text):
    return [*words_of(text, lower=True), END_TOKEN]


class ReferenceTreeModel:
    """Dictionary-based reference implementation of SuffixTreeModel with default parameters."""

    def __init__(self, texts):
        self.counts = Counter(
            ngram
            for text in texts
            for n in (1, 2, 3, 4)
            for ngram in get_ngrams(tokenize(text), n)
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        self.successors = defaultdict(set)
        self.retained = {()}
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= 3:
                self.successors[ngram[:-1]].add(ngram[-1])
        for context, tokens in self.successors.items():
            observed = {token: self.counts[*context, token] for token in tokens}
            observed["never seen"] = self.counts[context] - sum(observed.values())
            lift = {
                token: self.chance(context, token) / self.chance(context[1:], token)
                for token in observed
            }
            if sum(observed[token] * math.log(lift[token]) for token in observed) > len(
                tokens
            ) * math.log(self.tokens):
                self.retained.update(context[start:] for start in range(len(context)))

    @cache
    def chance(self, context, token):
        if not context:
            return (self.counts[token,] + 0.5) / self.total
        if token in self.successors[context]:
            return (
                self.counts[*context, token] + 20 * self.chance(context[1:], token)
            ) / (self.counts[context] + 20)
        return (
            self.chance(context[1:], token)
            * self.left_over(context, context)
            / self.left_over(context[1:], context)
        )

    @cache
    def left_over(self, state, context):
        return 1 - sum(self.chance(state, token) for token in self.successors[context])

    def score(self, text, depth):
        tokens, score = tokenize(text), 0
        for index, token in enumerate(tokens):
            contexts = (
                tuple(tokens[start:index])
                for start in range(max(index - depth, 0), index + 1)
            )
            score += math.log10(
                self.chance(next(filter(self.retained.__contains__, contexts)), token)
            )
        return score


def test_scores_match_reference_model(spark, corpus):
    documents = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text, _ in read_rows(corpus)
    ]
    reference = ReferenceTreeModel(
        [text for _, held_out, text in documents if not held_out]
    )
    expected = []
    for doc_id, held_out, text in documents:
        in_vocabulary = [(token,) in reference.counts for token in tokenize(text)]
        scores = reference.score(text, depth=0), reference.score(text, depth=3)
        expected.append(
            (
                doc_id,
                held_out,
                len(in_vocabulary),
                sum(in_vocabulary),
                reference.tokens,
                *scores,
            )
        )

    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (repr(row[:5]), row[5]))

    scored = language_model_scores(spark, corpus).collect()
    for actual_row, expected_row in zip(
        sort_rows(scored), sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_retains_long_contexts_only_when_predictive(spark):
    # The word after "then" is determined by the word before it, so two words of context are needed, but never three.
    rng = random.Random(0)
    texts = [
        " ".join(f"{word} then {word}s" for word in rng.choices("abcd", k=40))
        for _ in range(220)
    ]
    model = SuffixTreeModel.fit(make_df(spark, enumerate(texts[:200])))
    assert [level.retained.count() for level in model.levels] == [9, 4, 0]
    held_out = model.score(make_df(spark, enumerate(texts[200:]))).collect()
    first_score = math.log10(10 / 121)
    rest_score = 39 * math.log10(39 / 160)
    end_score = math.log10(1 / 40)
    assert [row.score for row in held_out] == pytest.approx(
        [first_score + rest_score + end_score] * 20, abs=1
    )
    assert all(row.base_score < -90 for row in held_out)


def test_prunes_uninformative_contexts_without_extra_shuffles(spark):
    def make_level(num_rows, context_expr, count):
        ngram_exprs = (
            f"binary({context_expr}) AS context",
            f"binary({context_expr} || ' x') AS gram",
        )
        stat_exprs = (
            f"{count}L AS count",
            "6L AS seen",
            "0.5D AS expected",
            f"({count} + 10) / 26D AS chance",
        )
        return materialize(spark.range(num_rows).selectExpr(*ngram_exprs, *stat_exprs))

    # Synthetic levels: 500 contexts that predict no better than their suffix, and two longer ones that do.
    level_dfs = [
        make_level(500, "'w' || id", 3),
        make_level(2, "'v' || id || ' w7'", 6),
    ]
    with shuffles(spark) as shuffle_stats:
        short_level, long_level = language_model._prune(
            level_dfs, smoothing=20.0, entry_cost=1.0
        )
    assert sorted(row.gram for row in long_level.retained.collect()) == [
        b"v0 w7",
        b"v1 w7",
    ]
    assert (short_level.retained.collect(), short_level.successors.collect()) == (
        [(b"w7", 6, 0)],
        [(b"w7 x", 3, 0)],
    )
    assert sum(count >= 500 for count, _ in shuffle_stats) <= 2


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase = "one rare telling phrase"
    texts = [" ".join(f"w{i}" for i in range(1000))] * 2000 + [phrase] * 3
    scored = (
        SuffixTreeModel.fit(make_df(spark, enumerate(texts)))
        .score(make_df(spark, [(1, phrase)]))
        .first()
    )
    assert scored.score > scored.base_score + 10
    assert scored.score == pytest.approx(
        ReferenceTreeModel(texts).score(phrase, depth=3), rel=1e-9
    )


def test_scores_match_reference_when_contexts_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BROADCAST_GRAMS", 5)
    monkeypatch.setattr(language_model, "MAX_SIEVE_SLOTS", 1)
    rng = random.Random(0)
    words = ["a", "b", "é", "x" * 500]
    texts = [
        " ".join(f"{word} then {word}s" for word in rng.choices(words, k=20))
        for _ in range(50)
    ]
    docs_df = make_df(spark, enumerate(texts))
    reference = ReferenceTreeModel(texts[:40])
    scored = sorted(
        SuffixTreeModel.fit(docs_df.where("doc_id < 40")).score(docs_df).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(text, depth=3) for text in texts], rel=1e-9
    )


def test_rare_ngram_lookups_are_batched_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_GRAMS", 0)
    monkeypatch.setattr(language_model, "GRAMS_PER_BUCKET", 2000)
    # Synthetic texts of consecutively numbered words, starting at different offsets.
    texts = [
        " ".join(f"w{(start + i) % 150}" for i in range(100)) for start in range(300)
    ] + [None]
    docs_df = materialize(make_df(spark, enumerate(texts)))
    reference = ReferenceTreeModel(texts[:30])
    model = SuffixTreeModel.fit(docs_df.where("doc_id < 30"))
    with shuffles(spark) as shuffle_stats:
        scored = sorted(materialize(model.score(docs_df)).collect())
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(text, depth=3) for text in texts], rel=1e-9
    )
    assert max(count for count, _ in shuffle_stats) < 300 * 100 / 4


def test_partial_sums_do_not_shuffle_one_row_per_document_and_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "BROADCAST_GRAMS", 0)
    # Synthetic texts with words in every bucket.
    texts = [
        " ".join(f"w{i}" for i in range(40 + doc_id % 20)) for doc_id in range(1000)
    ]
    docs_df = materialize(make_df(spark, enumerate(texts)))
    reference = ReferenceTreeModel(texts)
    model = SuffixTreeModel.fit(docs_df, max_depth=0)
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        shuffles(spark) as shuffle_stats,
    ):
        scored = sorted(materialize(model.score(docs_df)).collect())
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(text, depth=0) for text in texts], rel=1e-9
    )
    assert max(count for count, _ in shuffle_stats) <= len(texts)


def test_scores_large_partition_in_small_batches(spark, monkeypatch):
    def check_batch_size(texts, step_bytes):
        assert texts.nbytes < 2 * step_bytes
        return [slice(None)]

    # Synthetic 1 kB texts in a single partition.
    text = "one two three " * 70
    docs_df = materialize(make_df(spark, enumerate([text] * 200)).coalesce(1))
    model = SuffixTreeModel.fit(docs_df, max_depth=0)
    monkeypatch.setattr(language_model, "STEP_BYTES", 10_000)
    monkeypatch.setattr(language_model, "steps", check_batch_size)
    expected = ReferenceTreeModel([text] * 200).score(text, depth=0)
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [expected] * 200, rel=1e-9
    )


def test_fit_tokenizes_each_text_once_for_all_levels(spark, monkeypatch):
    original_split = language_model.split_words
    tokenized_count = spark.sparkContext.accumulator(0)

    def count_and_split(texts):
        tokenized_count.add(len(texts))
        return original_split(texts)

    monkeypatch.setattr(language_model, "split_words", count_and_split)
    model = SuffixTreeModel.fit(
        make_df(spark, enumerate(["one two three four five"] * 30))
    )
    assert (len(model.levels), model.train_tokens, tokenized_count.value) == (
        3,
        180,
        30,
    )


def test_lookup_weights_are_shuffled_in_batches(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_GRAMS", 0)
    # Synthetic texts in which every word is unique.
    texts = [" ".join(f"w{doc_id}x{i}" for i in range(500)) for doc_id in range(10)]
    docs_df = materialize(make_df(spark, enumerate(texts)))
    reference = ReferenceTreeModel(texts)
    model = SuffixTreeModel.fit(docs_df, max_depth=0)
    with shuffles(spark) as shuffle_stats:
        scored = sorted(materialize(model.score(docs_df)).collect())
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(text, depth=0) for text in texts], rel=1e-9
    )
    assert max(count for count, _ in shuffle_stats) < model.distinct_tokens / 2


def test_hash_collisions_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(
        language_model,
        "_token_hashes",
        lambda tokens: np.zeros(len(tokens.codes), np.uint64),
    )
    rng = random.Random(0)
    texts = [
        " ".join(f"{word} then {word}s" for word in rng.choices("abcd", k=20))
        for _ in range(50)
    ]
    docs_df = make_df(spark, enumerate(texts))
    reference = ReferenceTreeModel(texts)
    scored = sorted(SuffixTreeModel.fit(docs_df).score(docs_df).collect())
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(text, depth=3) for text in texts], rel=1e-9
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_catalog):
    held_out = language_model_scores(spark, medium_catalog).where("held_out").toPandas()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_very_long_words_are_counted_and_untrained_model_scores_zero(spark):
    docs_df = make_df(spark, [(1, f"{'x' * 500} " * 5)])
    scored = SuffixTreeModel.fit(docs_df).score(docs_df).first()
    assert scored.n_known == 6 and scored.score == pytest.approx(
        5 * math.log10(5.5 / 7.5) + math.log10(1.5 / 7.5)
    )
    untrained = SuffixTreeModel.fit(make_df(spark, [])).score(docs_df).first()
    assert (untrained.n_known, untrained.score) == (0, 0)
