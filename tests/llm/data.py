"""Small document tables with the odd rows every operator must take."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("removed", T.StringType()),  # columns named like an operator's own
        T.StructField("size", T.IntegerType()),
    ]
)


def words(seed: int, count: int) -> str:
    """Invented words; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmno", k=draw.randint(3, 8))) for _ in range(count))


def odd_documents(spark):
    """Null and empty texts, copies, near copies, shared passages, one long
    text, white space only, non-ASCII text and null sources."""
    passage = words(99, 60).capitalize() + "."
    texts = [None, "", " \n\t", "a", "a b", words(1, 40), words(1, 40), words(1, 39) + " end", "É " + words(3, 30)]
    texts += [words(4, 20) + ".\n" + passage + "\n" + words(5, 20), passage, words(6, 3000), "日本語 のテキスト。 " + words(7, 9)]
    texts += [words(8, 25) + ". " + passage + " " + words(9, 12).capitalize() + ".", "a b", None, words(10, 50)]
    rows = [(7 * i, t, None if i % 5 == 4 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
