"""Periodic runs of words: passages that repeat the same words over and over.

A run is a stretch of words in which words ``period`` places apart are identical,
long enough to hold the period several times, and not extended by the word before
or after it.

Within a run each word occurs at least as often as the run repeats.  So a word that
occurs less often within a segment belongs to no run there and splits the segment.
Splitting goes on until nothing changes, for all texts of a batch at once; ordinary
prose falls apart completely.  Only the segments that survive are searched, lag by
lag.

Words are divided by the ASCII white space characters alone.  Null, empty and blank
texts have no words and no runs.  Each row is handled by itself, so repeated rows
give repeated results, and a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from geotally.llm.shared import text_of

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def frequent_segments(words: np.ndarray, text: np.ndarray, repeats: int,
                      least: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the segments in which every word occurs ``repeats`` times.

    ``words`` are the numbered words of many texts in a row, ``text`` says which text
    each belongs to.  Segments of fewer than ``least`` words are given up.
    """
    place, segment, size = np.arange(len(words)), text.astype(np.int64), -1
    kinds = int(words.max(initial=0)) + 1
    while len(place) and len(place) != size:
        size = len(place)
        _, which, count = np.unique(segment * kinds + words[place],
                                    return_inverse=True, return_counts=True)
        keep = count[which] >= repeats
        place, segment = place[keep], segment[keep]
        # What is left of a segment falls into parts wherever words are missing.
        new = np.r_[True, (np.diff(place) > 1) | (np.diff(segment) != 0)][:len(place)]
        segment = np.cumsum(new) - 1
        keep = np.bincount(segment)[segment] >= least
        place, segment = place[keep], segment[keep]
    first = np.flatnonzero(np.r_[True, np.diff(segment) != 0][:len(place)])
    last = np.r_[first[1:], len(place)][:len(first)] - 1
    yield from zip(place[first].tolist(), (place[last] + 1).tolist(), strict=True)


def runs_within(words: np.ndarray, repeats: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a segment, by start and period."""
    size = len(words)
    found: dict[tuple[int, int], int] = {}
    # The period and end of a known run at each place: its multiples need no search.
    known, until = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for lag in range(1, size // repeats + 1):
        need = max(least, repeats * lag) - lag
        # ``need`` equal pairs in a row include one of these, with more of them on one side.
        at = np.arange(need - 1, size - lag, need)
        at = at[words[at] == words[at + lag]]
        at = at[(known[at] == 0) | (lag % np.maximum(known[at], 1) != 0) | (at + lag >= until[at])]
        if not len(at):
            continue
        side = min(3, (need - 1) // 2)
        near = (at[:, None] + np.arange(-side, side + 1)).clip(0, size - lag - 1)
        equal = words[near] == words[near + lag]
        if not (equal[:, :side].all(1) | equal[:, side + 1:].all(1)).any():
            continue
        same = np.r_[False, words[:-lag] == words[lag:], False]
        edge = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
            if end - start >= need and (start, end + lag) not in found:
                found[start, end + lag] = lag
                known[start:end + lag], until[start:end + lag] = lag, end + lag
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def _search(texts: pa.Array, repeats: int, least: int) -> pa.Array:
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    real = pc.not_equal(words, "")  # white space around a text gives empty words
    words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
    codes = words.dictionary_encode().indices.to_numpy()
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    keep = np.ones(len(words), bool)
    for start, end in frequent_segments(codes, text, repeats, least):
        row = int(text[start])
        for at, length, period in runs_within(codes[start:end], repeats, least):
            runs[row].append((start + at - int(first[row]), length, period))
            keep[start + at + period:start + at + length] = False
    sizes = np.bincount(text[keep], minlength=len(texts))
    left = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()),
                                    words.filter(pa.array(keep)))
    kinds = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    return pa.StructArray.from_arrays(
        [pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in found]
                   for found in runs], kinds), pc.binary_join(left, " ")], ["runs", "collapsed"])


def periodic_runs(text_col: str = "text", repeats: int = 3, least: int = 24) -> Column:
    """Column struct(runs, collapsed) for each text.

    ``runs`` has the first word (from 0), length and smallest period of every run that
    holds at least ``least`` words and ``repeats`` periods, by start and period.
    ``collapsed`` is the text with each run cut down to its first period and with
    single spaces between words.
    """
    @F.arrow_udf(RUNS)
    def run(texts: pa.Array) -> pa.Array:
        return _search(texts, repeats, least)

    return run(text_of(text_col))


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often, the first of equal ones; null if none."""
    better = lambda best, run: best.isNull() | (
        run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(runs, none, lambda best, run: F.when(better(best, run), run).otherwise(best))
