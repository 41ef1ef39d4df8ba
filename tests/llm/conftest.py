import os

import pytest

from crible.llm.batches import documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` pairs, in several partitions."""
    def make(rows):
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """NULLs, blanks, repeated rows and ids, a long text, and columns named like results."""
    from pyspark.sql import functions as F
    long_text = " ".join(f"word{i % 977} and more." for i in range(30_000))
    docs = make_docs([(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (None, "no id here"), (4, "twice told"),
                      (4, "twice told"), (4, "other text under one id"), (5, long_text), (6, "é ü 漢字 🤖 <|endoftext|>")])
    for name in ("score", "kept", "node", "component_id", "row_key", "words", "n_tokens", "surplus_id", "ids", "length"):
        docs = docs.withColumn(name, F.lit("clash"))
    assert documents(docs).columns == ["doc_id", "text"]
    return docs
