import pytest

from histomill.llm.corpus import read_table
from tests.llm import odd_corpus
from tests.support import shared_data_dir


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_folder):
    """A thousand documents in four languages, including duplicates, low-quality text and PII."""
    return read_table(spark, corpus_folder, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns whose names collide with those the operators use."""
    return odd_corpus.with_conflicting_columns(odd_corpus.documents(spark))


@pytest.fixture(scope="session")
def odd_folder(odd_docs, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_corpus")
    odd_docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def no_docs(spark):
    return odd_corpus.documents(spark, [])
