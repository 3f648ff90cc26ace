"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import make_edge_case_corpus


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_corpus(spark)


@pytest.fixture(scope="session")
def nothing(odd):
    return odd.filter("false")
