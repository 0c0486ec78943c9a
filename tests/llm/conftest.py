import pytest


@pytest.fixture(scope="session")
def sample_corpus(sample_wiki):
    """The folder of sample tables, which holds those of a corpus too."""
    return sample_wiki
