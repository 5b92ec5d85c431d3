import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; the texts in these tests are made up."""
    def build(*texts, start=0):
        rows = [(start + i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, "
                                     "source string, n_chars long, shard int")
    return build
