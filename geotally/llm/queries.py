"""The document operators applied to a folder of tables, with their standard settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm import (decontamination, exactdedup, linededup, mixing, quality,
                          sentencepieces, sharding, simhash, surrogates, tokenfiles, toxicity)
from geotally.outputs import run_folder
from geotally.sources.tables import read_table

#: Documents that score lower are rejected.
QUALITY_THRESHOLD = 0.3
#: Documents that score as much are toxic.
TOXICITY_THRESHOLD = 0.5
#: Shards of equal weight.
SHARD_WEIGHTS = (1.0,) * 24
#: Weights of the sources in a mix, dealt in turn in order of their names.
MIX_WEIGHTS = (5.0, 2.0, 1.0)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exactdedup.mark_copies(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score and the decision it leads to."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", quality.held_out_fold("doc_id").alias("held_out"),
        quality.quality_score(spark, model).alias("score")).withColumn(
            "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard, its slot there, and its shard after growth."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARD_WEIGHTS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score and the decision it leads to."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", quality.held_out_fold("doc_id").alias("held_out"),
        toxicity.toxicity_score(lexicon).alias("score")).withColumn(
            "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def token_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read every document back.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{run_folder(spark, 'token_files')}/tokens"
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), path, vocabulary)
    return tokenfiles.read_documents(spark, path).withColumnRenamed("id", "doc_id")


def personal_data_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with personal data and secrets replaced.

    ``key`` is the secret that surrogates are drawn with, SURROGATE_KEY by default; without
    either each run draws a key of its own.
    """
    return surrogates.replace_personal_data(
        read_table(spark, folder, "documents"),
        key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark"))


def boilerplate_free(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return linededup.drop_boilerplate(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether they decode to its exact text.

    ``tokenizers`` is the folder of vocabulary files, TOKENIZER_DIR by default.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.encoded(read_table(spark, folder, "documents"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a weighted mix of all sources takes from it."""
    docs = read_table(spark, folder, "documents")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(MIX_WEIGHTS)
    weights = docs.select("source").distinct().withColumn(
        "weight", F.array(*map(F.lit, MIX_WEIGHTS))[turn])
    return mixing.plan_mix(docs, weights).withColumn("taken", F.col("size") * F.size("shards")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")
