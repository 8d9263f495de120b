import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Makes a documents table from texts, numbered from 0, with columns whose names could clash."""
    def make(texts):
        rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, hash string, block int")
    return make
