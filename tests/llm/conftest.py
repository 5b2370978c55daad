"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import make_edge_case_documents, write_table


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory with a ``documents`` table of edge-case documents."""
    return write_table(
        tmp_path_factory.mktemp("odd"), "documents", make_edge_case_documents()
    )
