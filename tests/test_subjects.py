"""Test search, clustering, topics, sketches and name resolution against brute force or synthetic ground truth."""

from __future__ import annotations

import math
import random
from itertools import batched, pairwise

import numpy as np
import pytest
from citeweave.operators.subjects import topic_mixtures
from citeweave.plans import network, text, text_sql
from citeweave.plans.shared_sql import AUTHOR_NAMES, ABSTRACT_WORDS
from tests.helpers import run_sql, fetch_sql_rows, write_catalog

ABSTRACT_COSINES_SQL = f"""
WITH weights AS (
    SELECT paper_id, pub_year, word,
           count(*) * ln(((SELECT count(*) FROM papers) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
    FROM {ABSTRACT_WORDS} GROUP BY paper_id, pub_year, word),
units AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY paper_id)) AS x FROM weights WHERE weight > 0)
SELECT a.paper_id, b.paper_id AS neighbour_id, sum(a.x * b.x) AS exact FROM units a JOIN units b USING (word)
WHERE a.paper_id <> b.paper_id AND b.pub_year <= a.pub_year GROUP BY ALL"""

POSITIVE_ABSTRACT_WEIGHTS_SQL = f"""
SELECT paper_id, bucket, weight FROM ({text_sql.FILTERED_WEIGHTS}) JOIN papers USING (paper_id)
WHERE field = 'abstract' AND abstract <> '' AND weight > 0"""


def compute_top_k_cosine_ratio(recommendations_df, catalog_dir):
    exact = run_sql(ABSTRACT_COSINES_SQL, catalog_dir).to_pandas()
    actual = (
        recommendations_df.toPandas()
        .merge(exact, how="left", validate="1:1")
        .sort_values(["paper_id", "place"])
    )
    assert np.allclose(actual.cosine, actual.exact)
    assert (
        actual.groupby("paper_id").cumcount() + 1 == actual.place
    ).all() and actual.place.max() == 5
    assert not (actual.groupby("paper_id").cosine.diff() > 0).any()
    return (
        actual.cosine.sum()
        / exact.sort_values("exact").groupby("paper_id").tail(5).exact.sum()
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    abstracts = [
        " ".join(f"s{i % 6}w{rng.randrange(15)}" for _ in range(30)) for i in range(300)
    ]
    papers_df = spark.createDataFrame(
        list(enumerate([*abstracts, None, "the"])), "paper_id int, abstract string"
    )
    *text_rows, null_row, stop_word_row = (
        topic_mixtures(papers_df, ["the"], topics=12).orderBy("paper_id").collect()
    )

    assert (
        null_row.topic is stop_word_row.topic is None
        and null_row.mixture == pytest.approx([1 / 12] * 12)
    )
    assert all(
        sum(row.mixture) == pytest.approx(1)
        and row.mixture[row.topic] == row.topic_share
        for row in text_rows
    )
    assert (
        np.mean(
            [np.dot(a.mixture, b.mixture) for a, b in zip(text_rows, text_rows[6:])]
        )
        > 0.6
    )
    assert np.mean([np.dot(a.mixture, b.mixture) for a, b in pairwise(text_rows)]) < 0.2
    assert (
        np.mean(
            [row.topic_words[0].startswith(f"s{row.paper_id % 6}") for row in text_rows]
        )
        > 0.8
    )


def test_topic_model_recovers_rare_word_topic_in_large_vocabulary(spark):
    """All 36,000 words of the other topics are more frequent than any word of the rare topic."""
    rng = random.Random(2)

    def generate_abstracts(topic, vocab_size, frequency):
        tokens = rng.sample(
            [f"{topic}w{i}" for i in range(vocab_size)] * frequency,
            vocab_size * frequency,
        )
        return [
            (topic, " ".join(abstract)) for abstract in batched(tokens, vocab_size // 2)
        ]

    papers = [
        row for topic in "abc" for row in generate_abstracts(topic, 12_000, 12)
    ] + generate_abstracts("rare", 12_000, 10)
    papers_df = spark.createDataFrame(papers, "paper_id string, abstract string")
    rows = topic_mixtures(papers_df, (), topics=14, buckets=1 << 17).collect()
    rare_mixtures = np.array([row.mixture for row in rows if row.paper_id == "rare"])
    other_mixtures = np.array([row.mixture for row in rows if row.paper_id != "rare"])
    assert (rare_mixtures @ rare_mixtures.T).mean() > 3 * (
        rare_mixtures @ other_mixtures.T
    ).mean()
    assert any(
        word.startswith("rare")
        for row in rows
        if row.paper_id == "rare"
        for word in row.topic_words
    )


def test_vocabulary_estimates_are_within_five_percent(spark, catalog):
    years = dict(
        fetch_sql_rows(
            "SELECT paper_id, pub_year FROM papers WHERE pub_year IS NOT NULL", catalog
        )
    )
    report = text.approx_vocabulary(spark, catalog).collect()
    assert sorted(
        year for row in report for year in [row.pub_year] * row.paper_count
    ) == sorted(years.values())
    for kind, sql in {
        "words": f"SELECT paper_id, word FROM {ABSTRACT_WORDS}",
        "names": f"FROM {AUTHOR_NAMES}",
    }.items():
        items = {
            (years[paper_id], item)
            for paper_id, item in fetch_sql_rows(sql, catalog)
            if paper_id in years
        }
        for row in report:
            yearly_count = len({item for year, item in items if year == row.pub_year})
            running_count = len({item for year, item in items if year <= row.pub_year})
            assert (row[kind], row[f"{kind}_so_far"]) == pytest.approx(
                (yearly_count, running_count), rel=0.05, abs=2
            )


def test_resolves_name_variants_to_canonical_authors(spark, tmp_path):
    # All names are made up for the test.
    authors_by_paper = {
        "1": "J.A. Vorn, K. Tesk",
        "2": "J.A. Vorn",
        "3": "J.A.Vorn",
        "4": "J. Vorn, K. Tesk",
        "5": "J.B. Vorn, M. Orlu",
        "6": "Émile Drax",
        "7": "E. Drax",
        "8": "P. Quell, P.R. Quell, M. Orlu",
        "9": "S. Ulm",
        "10": "S.T. Ulm",
        "11": None,
        "12": "???,",
    }
    papers = [
        (paper_id, 2000, None, authors)
        for paper_id, authors in authors_by_paper.items()
    ]
    catalog_dir = write_catalog(
        tmp_path,
        papers=papers,
        train_pairs=[("7", "6", 1), ("9", "10", 0), ("3", "4", 0)],
    )
    resolved = network.resolve_author_names(spark, catalog_dir).collect()
    matches = {row.spelling: (row.person, row.matched_by) for row in resolved}
    assert {
        spelling: match
        for spelling, match in matches.items()
        if match != (spelling, "self")
    } == {
        "j.a.vorn": ("j.a. vorn", "spelling"),
        "j. vorn": ("j.a. vorn", "evidence"),
        "émile drax": ("e. drax", "evidence"),
    }
    assert len(matches) == 13
    shared_author_counts = network.shared_people_count(spark, catalog_dir).collect()
    assert sorted(shared_author_counts) == [
        ("3", "4", 0, 1),
        ("7", "6", 1, 1),
        ("9", "10", 0, 0),
    ]


def test_name_matching_combines_journal_and_title_word_evidence(spark, tmp_path):
    # All names are made up for the test. Values are the journal and title word counts shared by both name variants.
    overlaps = {
        "Vorn": (4, 0),
        "Tesk": (3, 0),
        "Orlu": (0, 10),
        "Drax": (0, 9),
        "Ulm": (2, 5),
        "Quell": (2, 4),
    }
    papers = []
    for surname, (journal_count, word_count) in overlaps.items():
        for name in (f"A. {surname}", f"Ada {surname}"):
            papers.append(
                (2000, " ".join(f"{surname}{i}" for i in range(word_count)), name)
            )
            papers += [
                (2000, None, name, f"{surname} letters {i}")
                for i in range(journal_count)
            ]
    catalog_dir = write_catalog(
        tmp_path, papers=[(str(i), *paper) for i, paper in enumerate(papers)]
    )
    merged = (
        network.resolve_author_names(spark, catalog_dir)
        .where("matched_by = 'evidence'")
        .collect()
    )
    assert sorted(row.spelling for row in merged) == ["ada orlu", "ada ulm", "ada vorn"]
