import pytest

SCHEMA = "doc_id long, text string, lang string, source string, rank string"


@pytest.fixture()
def docs(spark):
    """Builds a documents table from (doc_id, text, lang, source); `rank` is a column no operator knows."""
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
