"""Quality classifier: a factorisation machine over words, structure and metadata.

A document is a sparse vector: its words hashed into buckets, binned figures of
its structure (share of capitals, symbols, digits and repeated words, word and
line length), and its recorded length.  The machine gives every feature a weight
and a short vector; a pair of features interacts by the product of their
vectors.  All pairs together cost no more than one pass over the features, since
their sum is half of (square of the sum - sum of squares).

The model is fitted on at most ``sample_rows`` labelled documents, drawn by a hash
of their id, and scores every whole text where it lies.  Null and empty texts
have structure features only and get a score too.  Repeated rows get equal scores, and an
empty table gives none.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.shared import text_of

WORD_BUCKETS = 2 ** 15
#: Bins of each structure figure, and the buckets they take after the words.
BINS = 12
FIGURES = 10
SIZE = WORD_BUCKETS + BINS * FIGURES
RANK = 4
SAMPLE_ROWS = 12_000

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?")


def _structure(text: str, words: list[str], counts: Counter, recorded: float) -> list[float]:
    """Figures between 0 and 1, in a fixed order."""
    raw = text.encode("utf-8", "surrogatepass")
    size, n = max(1, len(raw)), max(1, len(words))
    share = lambda chars: (size - len(raw.translate(None, chars))) / size
    log = lambda x: min(1.0, np.log2(1 + max(0.0, x)) / 20)
    top = max(counts.values(), default=0)
    return [share(_CAPITALS), share(_SYMBOLS), share(_DIGITS), len(counts) / n, top / n,
            min(1.0, len(text) / n / 20), log(n), log(n / (1 + text.count("\n"))),
            1 - len(set(text.splitlines())) / max(1, len(text.splitlines())),
            0.0 if np.isnan(recorded) else log(recorded)]


def features(text: str, recorded: float) -> np.ndarray:
    """Indices of a document's features: its words, then its figures."""
    words = text.lower().split()
    counts = Counter(words)
    hashed = np.unique(np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % WORD_BUCKETS
                                    for w in counts), np.int32, len(counts)))
    figures = np.array(_structure(text, words, Counter(text.split()), recorded))
    # Square roots spread small shares, where most documents lie, over more bins.
    bins = np.minimum(BINS - 1, np.sqrt(figures) * BINS).astype(np.int32)
    return np.r_[hashed, WORD_BUCKETS + np.arange(FIGURES) * BINS + bins].astype(np.uint16)


def joined(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and value of all features; the words of a document share a length of one."""
    sizes = np.array([len(index) for index in docs])
    row, index = np.repeat(np.arange(len(docs)), sizes), np.concatenate(docs).astype(np.int32)
    word = np.maximum(sizes - FIGURES, 1) ** -0.5
    value = np.where(index < WORD_BUCKETS, word[row], FIGURES ** -0.5)
    return row, index, value.astype(np.float32)


@dataclass
class FactorizationMachine:
    """Bias, weights and low-rank factors of the features."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def margins(self, row: np.ndarray, index: np.ndarray, value: np.ndarray, rows: int):
        """Scores before the logistic function, and the factor sums of each row."""
        part = self.factor[index] * value[:, None]
        sums = np.stack([np.bincount(row, part[:, f], rows) for f in range(part.shape[1])], 1)
        squares = np.bincount(row, (part ** 2).sum(1), rows)
        linear = np.bincount(row, self.weight[index] * value, rows)
        return self.bias + linear + ((sums ** 2).sum(1) - squares) / 2, sums

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        if not docs:
            return np.zeros(0)
        margin, _ = self.margins(*joined(docs), len(docs))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(docs: list[np.ndarray], labels: np.ndarray, epochs: int = 12,
        batch: int = 128, rate: float = 0.1, decay: float = 1e-5) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss."""
    draw = np.random.default_rng(7)
    start = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = FactorizationMachine(float(np.log(start / (1 - start))), np.zeros(SIZE),
                                 draw.normal(0, 0.05, (SIZE, RANK)))
    past_w, past_f = np.full(SIZE, 1e-2), np.full((SIZE, RANK), 1e-2)
    for _ in range(epochs if len(docs) else 0):
        order = draw.permutation(len(docs))
        for begin in range(0, len(docs), batch):
            chosen = order[begin:begin + batch]
            part = [docs[i] for i in chosen]
            row, index, value = joined(part)
            value = value.astype(float)
            margin, sums = model.margins(row, index, value, len(part))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen])[row]
            seen, at = np.unique(index, return_inverse=True)
            slope_w = np.bincount(at, error * value) + decay * model.weight[seen]
            pull = (error * value)[:, None] * (sums[row] - model.factor[index] * value[:, None])
            slope_f = np.stack([np.bincount(at, pull[:, f]) for f in range(RANK)], 1)
            slope_f += decay * model.factor[seen]
            past_w[seen] += slope_w ** 2
            past_f[seen] += slope_f ** 2
            model.weight[seen] -= rate * slope_w / np.sqrt(past_w[seen])
            model.factor[seen] -= rate * slope_f / np.sqrt(past_f[seen])
            model.bias -= rate * 0.1 * error.sum() / len(row)
    return model


def training_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str,
                    held_out: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out part, with column ``label``."""
    chosen = (labels.where(~held_out & F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(id_col, F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(rows))
    return docs.join(F.broadcast(chosen.withColumnRenamed(id_col, "labelled_id")),
                     F.col(id_col) == F.col("labelled_id"))


def held_out_fold(id_col: str) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          length_col: str = "n_chars", label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit the classifier on labelled documents outside the held-out fold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, n).tobytes() for t, n in zip(batch["text"], batch["length"], strict=True)]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "index": found})

    docs = docs.select(id_col, text_col, length_col)
    sample = training_sample(docs, labels, label, id_col, held_out_fold(id_col), sample_rows)
    rows = sample.select(
        F.col(id_col).alias("id"), "label", text_of(text_col).alias("text"),
        F.col(length_col).cast("double").alias("length")).mapInPandas(
            run, "id long, label double, index binary").toPandas().sort_values("id")
    return fit([np.frombuffer(index, np.uint16) for index in rows["index"]], rows["label"].to_numpy())


def quality_score(spark, model: FactorizationMachine, text_col: str = "text",
                  length_col: str = "n_chars") -> Column:
    """Column with the score (0 to 1, higher is better) of each row's text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(
            [features(t, n) for t, n in zip(texts, lengths.astype(float), strict=True)]))

    return score(text_of(text_col), F.col(length_col).cast("double"))
