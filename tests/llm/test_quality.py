import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotally.llm import quality, queries
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table


def area(labels, scores):
    """Share of (good, bad) pairs in the right order."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_sum_of_squares_equals_all_pairs():
    draw = np.random.default_rng(1)
    model = quality.FactorizationMachine(0.3, draw.normal(size=quality.SIZE),
                                         draw.normal(size=(quality.SIZE, quality.RANK)))
    docs = [quality.features("Some words, some WORDS!\nand more", 31.0)]
    _, index, value = quality.joined(docs)
    x = value.astype(float)
    pairs = sum(model.factor[index[i]] @ model.factor[index[j]] * x[i] * x[j]
                for i in range(len(x)) for j in range(i))
    margin = model.bias + model.weight[index] @ x + pairs
    assert model.score(docs)[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_pairs_of_words_are_learned():
    """Either word alone tells nothing; only together do they mark a text."""
    texts = ["alpha beta", "alpha delta", "gamma beta", "gamma delta"] * 60
    labels = np.array([1, 0, 0, 1] * 60, float)
    docs = [quality.features(t, len(t)) for t in texts]
    scores = quality.fit(docs, labels, epochs=60).score(docs)
    assert ((scores > 0.5) == (labels == 1)).all()


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert area(rows["quality"].to_numpy(), rows["score"].to_numpy()) > 0.95
    kept = rows[rows["quality"] == 1]["predicted"].mean()
    assert kept > 0.97


def test_odd_rows_get_scores(spark):
    docs = table(spark, ODD_TEXTS + [prose(i, 30) for i in range(60)]).withColumn(
        "label", F.lit("clash"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for known in (labels, labels.limit(0)):
        model = quality.train(docs, known)
        got = docs.select(quality.quality_score(spark, model).alias("s")).collect()
        assert len(got) == docs.count() and all(0 <= r.s <= 1 for r in got)
    none = spark.createDataFrame([], SCHEMA)
    assert none.select(quality.quality_score(spark, model)).count() == 0
