import pytest

from netpulse.llm.queries import send_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from a list of texts, with ids from 0 and an extra column named like internal ones."""
    send_package(spark)

    def make(texts, **columns):
        rows = [(i, t, columns.get("lang", {}).get(i), "made up", None, "clash") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA + ", component_id string").repartition(3)

    return make
