import os

import pytest


@pytest.fixture()
def rows(spark):
    """Rows of documents made up for the tests, with a column named like ones the
    operators add."""

    def build(texts):
        data = [(i, t, "x", 1.0) for i, t in texts]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, score double")

    return build


@pytest.fixture(scope="session")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
