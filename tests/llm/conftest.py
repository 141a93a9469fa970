import pytest

from chargegrid.session import run_dir


@pytest.fixture
def folder(spark):
    """A new folder in the shared storage for one test's tables."""
    return run_dir(spark, "tests")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source); the texts are made up for the tests."""
    def make(rows):
        rows = [(*r, None, None)[:4] for r in rows]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
