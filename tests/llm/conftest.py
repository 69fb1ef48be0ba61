import pyarrow.parquet as pq
import pytest

from shelfsmith.llm import queries


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """The ``(doc_id, text)`` rows of the sample corpus, sorted by id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_word_tokenizer()
