import pytest


@pytest.fixture(scope="session")
def documents_of(spark):
    """Build a documents table from (doc_id, text) rows, with a column that clashes with the operators' own."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "web", None, 7) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, row_hash int")

    return build
