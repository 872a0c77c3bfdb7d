"""From raw documents to token ids for training, in five stages.

Poor documents go first, since every later stage then has less to do; then exact
copies, near duplicates and documents that hold benchmark items.  What is left is
encoded.  Each stage gets all documents that the stage before it kept, and its
result is stored before the next one reads it.

A null text is an empty one: it is scored, and of all empty texts one is kept at most.
Repeated rows are equal texts, of which one stays.  Columns beside those of documents
are carried along to the last stage, whatever their names.  An empty table gives an
empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import decontamination, exactdedup, quality, sentencepieces, simhash
from geotally.llm.queries import QUALITY_THRESHOLD
from geotally.llm.shared import stored
from geotally.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(spark, model) >= QUALITY_THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exactdedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with a check that they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encoded(docs, model)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_distinct),
    ("near_dedup", keep_dissimilar),
    ("decontamination", keep_unleaked),
    ("encoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the last result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
