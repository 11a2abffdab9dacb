"""Shared fixtures for the corpus tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.llm.bpe import ByteBpe
from tests.support import data_folder


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to the sample corpus: 1,000 documents with labels, a benchmark, pages and embeddings."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def corpus_table(corpus_dir):
    """Return a function that reads a sample corpus table as a list of dictionaries."""
    return lambda name: pq.read_table(Path(corpus_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="session")
def corpus(corpus_table) -> list[tuple[int, str]]:
    """Return the sample corpus as ``(doc_id, text)`` tuples."""
    return [(row["doc_id"], row["text"]) for row in corpus_table("documents")]


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    """Return the default tokenizer."""
    return ByteBpe()
