"""Small tables for the corpus operators."""

import pytest


@pytest.fixture()
def documents(spark):
    """Documents from (doc_id, text) pairs, with columns whose names operators use themselves."""

    def make(*rows):
        return spark.createDataFrame(
            [(i, t, "x", 7) for i, t in rows], "doc_id long, text string, node string, n_removed int"
        )

    return make
