"""Toxicity scores from a weighted lexicon.

The lexicon holds word stems with weights.  Texts are folded first, so that
look-alike letters of other scripts and digits written for letters do not hide
a word; an Aho-Corasick automaton then finds every stem at the start of a word in
one pass, however many there are.  Hits inside an exception phrase (a word pair
in which the stem is harmless) do not count.  The weights found are divided by
the logarithm of the text's length, and the score is 0.5 where that figure equals
the lexicon's cut-off.

``learn_lexicon`` derives stems, weights, exceptions and cut-off from labelled
documents: at most ``sample_rows`` of them, drawn by a hash of their id.  Null and
empty texts score 0, repeated rows score alike, and an empty table gives no scores.
Without labelled toxic rows the lexicon is empty and every text scores 0.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.quality import held_out_fold, training_sample
from geotally.llm.shared import text_of

SAMPLE_ROWS = 12_000
#: A stem needs so many toxic documents, else thousands of rare words would pass by
#: chance, and so large a log odds ratio.
MIN_DOCS, MIN_WEIGHT = 6, 3.0
MIN_STEM, MAX_STEM = 4, 12

#: Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOKALIKES = str.maketrans("авеіјкмнорѕстухԁαβεικνορτυχ", "abeijkmhopsctyxdabeiknoptux")
#: Digits and signs written for letters.  One, i and l all stand for each other.
DIGITS = str.maketrans("013457@$", "oieastas")
_DIGIT_IN_WORD = re.compile(r"(?<=[^\W\d_])[013457@$]+|[013457@$]+(?=[^\W\d_])")
_HAS_DIGIT = re.compile(r"[013457@$]")
_SPACED = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Lower-case words between single spaces, with look-alikes and digits as letters."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    if _HAS_DIGIT.search(text):
        text = _DIGIT_IN_WORD.sub(lambda m: m[0].translate(DIGITS), text)
    return f" {_SPACED.sub(' ', text.replace('l', 'i'))} "


@dataclass(frozen=True)
class Lexicon:
    """Folded stems with weights, harmless word pairs, and the cut-off of the score."""

    stems: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    cutoff: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Stems and exceptions, each from the space before its first word."""
        if not self.stems:
            return None
        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found


def hits(folded: str, automaton: ahocorasick.Automaton) -> dict[int, float]:
    """Start of each matched word, outside exceptions, with its highest weight."""
    found: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            harmless.append((start, end))
        else:
            found[start] = max(weight, found.get(start, weight))
    for first, last in harmless:
        for start in [s for s in found if first <= s < last]:
            del found[start]
    return found


def density(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Weights found, divided by the logarithm of the number of words."""
    if automaton is None or not text:
        return 0.0
    folded = fold(text)
    return sum(hits(folded, automaton).values()) / np.log2(1 + folded.count(" "))


def _stems(folded: str) -> set[str]:
    """All beginnings of the text's words; a whole word ends in a space."""
    return {w[:n] for w in {f"{x} " for x in folded.split()}
            for n in range(MIN_STEM, min(MAX_STEM, len(w)) + 1)}


def _counts(sample: DataFrame, terms) -> pd.DataFrame:
    """Toxic and other documents that hold each of a document's ``terms``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {True: Counter(), False: Counter()}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[label > 0].update(terms(fold(text)))
            yield pd.DataFrame([(t, seen[True][t], seen[False][t]) for t in seen[True] | seen[False]],
                               columns=["term", "toxic", "other"])

    return (sample.mapInPandas(run, "term string, toxic long, other long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def choose_stems(counts: Iterable[tuple[str, int, int]], toxic: int, other: int) -> dict[str, float]:
    """The shortest telling stems that no longer stem replaces with as many documents."""
    known = {t: (a, np.log((a + 0.5) / (toxic + 1)) - np.log((b + 0.5) / (other + 1)))
             for t, a, b in counts}
    longest = Counter()
    for term, (docs, _) in known.items():
        longest[term[:-1]] = max(longest[term[:-1]], docs)
    chosen: dict[str, float] = {}
    for term in sorted(known, key=len):
        docs, weight = known[term]
        if (weight >= MIN_WEIGHT and longest[term] < 0.9 * docs
                and not any(term[:n] in chosen for n in range(MIN_STEM, len(term)))):
            chosen[term] = float(weight)
    return chosen


def _pairs_with(stems: dict[str, float]):
    """Terms of a document: word pairs that hold a stem."""
    def terms(folded: str) -> set[str]:
        words = folded.split()
        hit = [any(f"{w} "[:n] in stems for n in range(MIN_STEM, min(MAX_STEM, len(w) + 1) + 1))
               for w in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], hit, hit[1:], strict=False)
                if x or y}

    return terms


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label: str = "toxic",
                  sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn a lexicon from labelled documents outside the held-out fold."""
    sample = training_sample(docs.select(id_col, text_col), labels, label, id_col,
                             held_out_fold(id_col), sample_rows).select(
                                 text_of(text_col).alias("text"), "label")
    sizes = {r["bad"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("bad"))
             .count().collect()}
    toxic, other = sizes.get(True, 0), sizes.get(False, 0)
    telling = _counts(sample, _stems).where(
        (F.col("toxic") >= MIN_DOCS) & (F.col("toxic") * other >= F.col("other") * toxic * 10))
    stems = choose_stems(telling.toPandas().itertuples(index=False), toxic, other)
    if not stems:
        return Lexicon()
    harmless = _counts(sample, _pairs_with(stems)).where(
        (F.col("other") >= MIN_DOCS) & (F.col("other") * toxic >= F.col("toxic") * other))
    exceptions = frozenset(r.term for r in harmless.select("term").collect())
    draft = Lexicon(stems, exceptions)
    found = sample.select((F.col("label") > 0).alias("bad"),
                          toxic_density(draft)("text").alias("density")).toPandas()
    return Lexicon(stems, exceptions, best_cutoff(found["density"].to_numpy(),
                                                  found["bad"].to_numpy()))


def best_cutoff(density: np.ndarray, bad: np.ndarray) -> float:
    """The density that separates the labels with the fewest errors."""
    order = np.argsort(-density, kind="stable")
    density, bad = density[order], bad[order]
    errors = np.cumsum(~bad) + bad.sum() - np.cumsum(bad)
    ends = np.flatnonzero((density > 0) & (density != np.r_[density[1:], 0]))
    if not len(ends):
        return 1.0
    best = ends[np.argmin(errors[ends])]
    below = density[best + 1] if best + 1 < len(density) else 0.0
    return float((density[best] + below) / 2)


@cache
def _automaton(lexicon: bytes) -> ahocorasick.Automaton | None:
    return pickle.loads(lexicon).automaton()


def toxic_density(lexicon: Lexicon):
    """Column function: the lexicon weight density of a text column."""
    data = pickle.dumps(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        automaton = _automaton(data)
        return pd.Series([density(t, automaton) for t in texts], dtype=float)

    return score


def toxicity_score(lexicon: Lexicon, text_col: str = "text") -> Column:
    """Score from 0 to 1 of each row's text; 0.5 at the lexicon's cut-off."""
    found = toxic_density(lexicon)(text_of(text_col))
    return found / (found + lexicon.cutoff)
