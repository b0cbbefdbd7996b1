"""Test that topic inference runs in batches and matches MLlib's per-document inference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from citeweave.kernels import topics
from citeweave.kernels.lists import RaggedArray
from citeweave.operators import subjects


def test_mixtures_match_mllib_without_per_document_inference(spark, monkeypatch):
    original_materialize = subjects.materialize_measured
    materialized = []

    def materialize_spy(df, **metrics):
        materialized.append(original_materialize(df, **metrics))
        return materialized[-1]

    # Synthetic abstracts of widely varying lengths, drawn from four overlapping topics.
    rng = random.Random(3)
    abstracts = [
        " ".join(f"w{n % 4 * 15 + rng.randrange(25)}" for _ in range(n % 40))
        for n in range(240)
    ]
    papers_df = spark.createDataFrame(
        list(enumerate([*abstracts, None])), "paper_id int, abstract string"
    )
    with monkeypatch.context() as patch:
        patch.setattr(subjects, "materialize_measured", materialize_spy)
        patch.setattr(
            LDA, "fit", lambda *_: pytest.fail("Texts were inferred one at a time.")
        )
        mixtures_df = subjects.topic_mixtures(
            papers_df, (), topics=5, buckets=256, passes=3, max_doc_share=1.0, seed=7
        )

    ((counts_df, _),) = materialized
    lda = LDA(
        k=5,
        seed=7,
        maxIter=3,
        subsamplingRate=1.0,
        learningOffset=0.1,
        featuresCol="word_counts",
    )
    expected = {
        row.paper_id: row.topicDistribution
        for row in lda.fit(counts_df).transform(counts_df).collect()
    }
    actual = {row.paper_id: row.mixture for row in mixtures_df.collect()}
    assert actual.keys() == expected.keys()
    for paper_id, mixture in expected.items():
        assert actual[paper_id] == pytest.approx(
            list(mixture) if mixture.numNonzeros() else [0.2] * 5, abs=1e-8
        )


def test_long_document_does_not_increase_padding_of_short_documents(monkeypatch):
    monkeypatch.setattr(topics, "BLOCK_CELLS", 100)
    doc_lengths = np.array([2, 0, 500, *[5] * 20])
    documents = RaggedArray(np.arange(doc_lengths.sum()), doc_lengths)
    blocks = list(
        topics.blocks(
            documents, np.ones(doc_lengths.sum()), np.flatnonzero(doc_lengths), topics=2
        )
    )
    assert [word_ids.shape for _, word_ids, _ in blocks] == [
        (1, 500),
        (10, 5),
        (10, 5),
        (1, 2),
    ]
    assert all(
        (counts.sum(axis=1) == doc_lengths[doc_indices]).all()
        for doc_indices, _, counts in blocks
    )
