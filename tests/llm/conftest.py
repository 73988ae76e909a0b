"""Fixtures that provide directories of corpus tables."""

from __future__ import annotations

import pytest

from tests.llm.corpus import edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample corpus and the edge-case corpus."""
    return request.getfixturevalue(request.param)
