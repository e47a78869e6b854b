import pytest


@pytest.fixture
def docs(spark):
    """Build documents from ``(doc_id, text, source)`` rows, with a column whose name clashes."""

    def build(rows):
        return spark.createDataFrame([(i, t, s, "en", "mine") for i, t, s in rows], "doc_id long, text string, source string, lang string, id string")

    return build
