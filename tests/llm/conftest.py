"""Shared corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    benchmark = [
        (1, generate_text(908, 15).title()),
        (1, "ONE!"),
        (20, "ha " * 12),
        (3, "ha, ha"),
    ]
    benchmark += [(4, None), (5, "?!"), (None, "😀")]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        benchmark=benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["medium_catalog", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
