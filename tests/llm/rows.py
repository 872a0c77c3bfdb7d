"""Small document tables built for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    """One document per text with ids from ``first_id``, over a few sources."""
    rows = [(first_id + i, t, "en", f"site{i % 7}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int, vocabulary: int = 500) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


#: Null, empty, blank, one word, non-ASCII, and one very long text.
ODD_TEXTS = [None, "", "   \n\t ", "word", "Größe ÄÖ 東京   x\u0000y", "é 🙂 ▁ a\r\nb",
             prose(1, 60_000)]
