import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotally.llm import queries, toxicity
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table

LEXICON = toxicity.Lexicon({"zorgix ": 4.0, "biarf": 3.0}, frozenset({"mount zorgix"}), 1.0)


@pytest.mark.parametrize("text, weight", [
    ("you Zorgix!", 4.0), ("a z0rg1x here", 4.0), ("а zоrgіх", 4.0), ("blarfing blarf", 6.0),
    ("zorgixes", 0.0), ("on Mount Zorgix today", 0.0), ("mount zorgix, zorgix", 4.0), ("1057 0", 0.0)])
def test_hits_after_folding(text, weight):
    assert sum(toxicity.hits(toxicity.fold(text), LEXICON.automaton()).values()) == weight


def test_longer_texts_dilute_a_hit():
    found = LEXICON.automaton()
    assert toxicity.density("zorgix", found) > toxicity.density("zorgix " + prose(1, 50), found) > 0


def test_stems_exceptions_and_weights_are_learned(spark):
    """Made-up insults: one word, one stem with changing ends, one harmless phrase."""
    texts, bad = [], []
    for i in range(600):
        toxic = i % 5 == 0
        end = ["", f"zorgix {prose(i, 3)}", f"blarf{'aeiou'[i // 5 % 5]}{i % 3}"][toxic * (1 + i // 5 % 2)]
        texts.append(f"{prose(i, 25)} {end} {'river flark' if i % 7 == 0 else ''} "
                     f"{'flark' if toxic and i % 3 == 0 else ''} {prose(i + 999, 25)}")
        bad.append(int(toxic))
    docs = table(spark, texts)
    labels = spark.createDataFrame(list(enumerate(bad)), "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert {"zorgix ", "biarf"} <= set(lexicon.stems)
    got = docs.select("doc_id", toxicity.toxicity_score(lexicon).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(bad[r.doc_id]) for r in got]) > 0.98


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert rows[rows["toxic"] == 1]["predicted"].mean() > 0.9
    assert rows[rows["toxic"] == 0]["predicted"].mean() < 0.02


def test_odd_rows_and_missing_labels(spark):
    docs = table(spark, ODD_TEXTS).withColumn("label", F.lit("clash"))
    none = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, none)
    assert lexicon == toxicity.Lexicon()
    for known in (lexicon, LEXICON):
        got = docs.select(toxicity.toxicity_score(known).alias("s")).collect()
        assert [r.s for r in got] == [0.0] * len(ODD_TEXTS)
    assert toxicity.learn_lexicon(spark.createDataFrame([], SCHEMA), none) == lexicon
