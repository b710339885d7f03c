import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture
def documents(spark):
    """Documents from texts, with ids from 0; other columns are null."""
    return lambda texts: spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, white space only, one word, control characters, repeated words, and a very long one."""
    return [None, "", " \t\n", "one", "a\x0bb\x0cc\x00d", "la " * 300, "la " * 300, "ä é　ß x " * 40, " ".join(f"w{i % 5000}" for i in range(60_000))]
