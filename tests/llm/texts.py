"""Rows that the tests of this folder build: all of it is made up."""

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])

WORDS = "the of and river stone lamp green walks seldom under bridge cold morning letters carry salt window quiet engine paper harbour slow".split()


def prose(seed: int, n: int) -> str:
    """``n`` words in a fixed but irregular order."""
    out, x = [], seed * 7919 + 13
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 8) % len(WORDS)] + ("" if x % 3 else str((x >> 16) % 50)))
    return " ".join(out)


def documents(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)
