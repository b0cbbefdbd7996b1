"""Tests that one operator's text output can be chained directly into another. All dialogue turns are synthetic."""

from __future__ import annotations

import pytest

from citeweave.llm.chat import rotate_perspectives
from citeweave.llm.decontamination import drop_contaminated
from citeweave.llm.language_model import SuffixTreeModel
from citeweave.llm.line_dedup import remove_repeated_lines
from citeweave.llm.quality import drop_low_quality
from citeweave.llm.simhash import fingerprint
from citeweave.llm.substring_dedup import remove_repeated_passages
from citeweave.runtime import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpora import make_df, generate_text

DOCUMENTS = [
    (
        doc_id,
        f"{generate_text(doc_id, 60)}\n{generate_text(99, 40)}\n{generate_text(-doc_id, 5)}",
    )
    for doc_id in range(1, 5)
]


def kept_lines(spark):
    return remove_repeated_lines(make_df(spark, DOCUMENTS)).selectExpr(
        "doc_id", "kept_text AS text"
    )


def kept_passages(spark):
    return remove_repeated_passages(make_df(spark, DOCUMENTS)).selectExpr(
        "doc_id", "kept_text AS text"
    )


def rendered_dialogues(spark):
    turns = make_df(
        spark, [(doc_id, 0, "ana", text) for doc_id, text in DOCUMENTS], "conversations"
    )
    return rotate_perspectives(turns).selectExpr("conv_id AS doc_id", "text")


def filtered(texts):
    return drop_contaminated(
        drop_low_quality(texts),
        make_df(texts.sparkSession, [(1, generate_text(2, 12))], "benchmark"),
    )


def scored(texts):
    return SuffixTreeModel.fit(texts, max_depth=1).score(texts)


def fingerprinted(texts):
    return texts.select("doc_id", fingerprint(texts.text))


@pytest.fixture(scope="module", params=[kept_lines, kept_passages, rendered_dialogues])
def made_texts(spark, request):
    return request.param(spark)


@pytest.mark.parametrize("consumer", [filtered, scored, fingerprinted])
def test_lazy_and_materialized_inputs_give_same_result(made_texts, consumer):
    assert_same_rows(consumer(made_texts), consumer(materialize(made_texts)))
