"""Tests for document quality metrics and filtering rules."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

from citeweave.llm.quality import (
    PROSE_RULES,
    QualityRule,
    assess_quality,
    drop_low_quality,
)
from citeweave.llm.queries import quality_verdicts
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    to_multiset,
    make_df,
    generate_text,
    read_rows,
    get_ngrams,
    words_of,
)


def compute_expected_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(ngrams := get_ngrams(words, 3))
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_quality_metrics_match_reference(spark, corpus):
    results = quality_verdicts(spark, corpus).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        compute_expected_quality_metrics(doc_id, text)
        for doc_id, text, _ in read_rows(corpus)
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_each_rule_flags_only_its_own_violation(spark):
    # Each bad text deliberately violates exactly one rule.
    clean_text = generate_text(1, 60)
    bad_texts = {
        "too_short": generate_text(1, 49),
        "repetitive": f"{generate_text(2, 30, 30)} {generate_text(2, 30, 30)}",
        "odd_word_length": f"{clean_text} {'x' * 400}",
        "many_symbols": f"{clean_text} #*$%&|<>",
        "few_stop_words": re.sub(r"\b(the|of|and|to)\b", "word", clean_text),
        "duplicate_lines": "".join(
            f"{line}\nhome\nback\n" for line in clean_text.split("\n")
        ),
        "bullet_list": "- " + clean_text.replace("\n", "\n  • "),
        "cut_off_lines": clean_text.replace("\n", "...\n"),
    }
    assert list(bad_texts) == [rule.name for rule in PROSE_RULES]
    result_df = assess_quality(
        make_df(
            spark,
            [
                (0, generate_text(1, 50), ""),
                *((0, text, name) for name, text in bad_texts.items()),
            ],
        )
    )
    assert {row.source: row.failed_rules for row in result_df.collect()} == {
        "": [],
        **{name: [name] for name in bad_texts},
    }


def test_custom_rule_thresholds_are_inclusive(spark):
    docs_df = make_df(spark, [(1, "da b"), (2, "da da b"), (3, None)])
    rules = [QualityRule("chatty", "n_stop_words", per="n_words", at_most=0.5)]
    assert to_multiset(
        drop_low_quality(docs_df, rules=rules, stop_words=["da"]).select("doc_id")
    ) == to_multiset([(1,), (3,)])
    assert drop_low_quality(docs_df, rules=[], stop_words=[]).count() == 3


def test_quality_verdicts_match_labels(spark, medium_catalog):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_catalog}/labels.parquet").to_pylist()
    }
    eligible_rows = (
        quality_verdicts(spark, medium_catalog).filter("n_words >= 50").collect()
    )
    labeled_rows = [row for row in eligible_rows if row.doc_id in labels]
    assert (
        sum(row.kept == labels[row.doc_id] for row in labeled_rows)
        >= 0.99 * len(labeled_rows)
        > 300
    )


def test_plan_has_no_shuffle_or_python_udf(spark, medium_catalog):
    plan = get_physical_plan(
        drop_low_quality(spark.read.parquet(f"{medium_catalog}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert (
        plan.count("xxhash64") == 1
    ), "the counts are evaluated once, however many rules use them"
