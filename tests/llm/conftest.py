"""Fixtures for small corpora, including edge-case rows."""

import pytest

from tests.llm.samples import DOCUMENTS_SCHEMA, edge_case_documents


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from (id, text) or (id, text, source) tuples."""

    def create_documents_df(rows):
        return frame(DOCUMENTS_SCHEMA, [(*row, "web")[:3] for row in rows])

    return create_documents_df


@pytest.fixture(scope="session")
def odd_docs(documents):
    return documents(edge_case_documents())
