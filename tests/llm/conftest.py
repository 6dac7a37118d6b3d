"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

pytest.register_assert_rewrite("tests.llm.support")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the data directory of the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample corpus texts, keyed and sorted by ``doc_id``."""
    documents = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
