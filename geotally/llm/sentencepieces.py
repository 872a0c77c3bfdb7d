"""SentencePiece encoding and decoding with a unigram model.

Each piece has a log probability, and a text is cut into the pieces with the
highest sum, found by the Viterbi algorithm.  A double-array trie yields all pieces
that start at a position.  Characters outside the vocabulary are spelled in byte
pieces.  A space is written as the marker that starts a word; decoding turns
markers back into spaces and drops the one put before the text.

No piece runs on past the end of a word, so each distinct word of some texts is
encoded once.  The Viterbi search runs over many words side by side.  Nothing is kept
from one slice to the next, so memory is bounded by the size of a slice of texts.

Decoding gives back every text exactly, also one that holds the marker character
itself: it is spelled in bytes.  Null and empty texts have no ids.  Repeated rows give
equal ids, and a table without rows gives none.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from geotally.llm.shared import text_of
from geotally.llm.wordtable import gathered, in_slices, marked_bytes, numbered_words

MARKER = "▁"
#: How much less likely a character in bytes is than the rarest piece.
BYTE_PENALTY = 10.0
#: Places tried from the first hole of the trie before later searches start further on.
HOLES = 16
#: Bytes of distinct words that are searched side by side.
SEARCHED = 200_000


class DoubleArrayTrie:
    """Byte strings with numbers; state ``s`` goes on byte ``b`` to ``base[s] + b + 1``."""

    def __init__(self, entries: dict[bytes, int]):
        self.base, self.check, self.value = array("i", [0]), array("i", [-1]), array("i", [-1])
        prefixes = {key[:n] for key in entries for n in range(1, len(key) + 1)}
        links: dict[bytes, list[int]] = {}
        for key in prefixes:
            links.setdefault(key[:-1], []).append(key[-1])
        self._place(links, entries)

    def _place(self, links: dict[bytes, list[int]], entries: dict[bytes, int]) -> None:
        free, queue = 1, [(b"", 0)]
        for key, state in queue:
            self.value[state] = entries.get(key, -1)
            follow = links.get(key)
            if not follow:
                continue
            follow.sort()
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            first = base = max(0, free - follow[0] - 1)
            while any(base + b + 1 < len(self.check) and self.check[base + b + 1] >= 0
                      for b in follow):
                base += 1
            if base - first > HOLES:  # too crowded here to be worth another search
                free = base + follow[0] + 1
            grow = base + follow[-1] + 2 - len(self.check)
            if grow > 0:
                self.base.extend([0] * grow)
                self.check.extend([-1] * grow)
                self.value.extend([-1] * grow)
            self.base[state] = base
            for b in follow:
                self.check[base + b + 1] = state
                queue.append((key + bytes([b]), base + b + 1))

    def matches(self, data: bytes, start: int) -> Iterable[tuple[int, int]]:
        """(end, number) of every entry that begins at ``start``."""
        state, base, check, value = 0, self.base, self.check, self.value
        for at in range(start, len(data)):
            to = base[state] + data[at] + 1
            if to >= len(check) or check[to] != state:
                return
            state = to
            if value[state] >= 0:
                yield at + 1, value[state]


class PieceModel:
    """Pieces with log scores."""

    def __init__(self, path: str):
        source = SentencePieceProcessor(model_file=path)
        size = source.get_piece_size()
        pieces = [source.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (
            source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        if any(MARKER in pieces[i].lstrip(MARKER) for i in plain):
            raise ValueError("a piece goes on after the end of a word")
        self.bytes = {int(pieces[i][3:-1], 16): i for i in range(size) if source.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces")
        stored = [source.get_score(i) for i in plain]
        # A merge model stores ranks (0, -1, -2, ...) in place of log probabilities; by
        # Zipf's law the likelihood of a piece falls with its rank.
        ranks = all(s == int(s) for s in stored)
        self.score = dict(zip(plain, (-math.log(2 - s) for s in stored) if ranks else stored,
                              strict=True))
        self.text = [b""] * size
        for i in plain:
            self.text[i] = pieces[i].replace(MARKER, " ").encode()
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.trie = DoubleArrayTrie({self.text[i]: i for i in plain})
        # Padded so that any byte can be looked up from any state.
        self.base, self.value = np.array(self.trie.base), np.array(self.trie.value)
        self.check = np.r_[np.array(self.trie.check), np.full(257, -1)]
        self.log = np.array([self.score.get(i, 0.0) for i in self.trie.value])
        self.spelled = min(self.score.values()) - BYTE_PENALTY
        self.byte_ids = np.array([self.bytes[b] for b in range(256)], np.int32)
        self.text_ends = np.cumsum([len(t) for t in self.text])
        self.text_bytes = np.frombuffer(b"".join(self.text), np.uint8)

    def _pieces(self, data: np.ndarray, until: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """(start, end, piece, score) of every piece that begins at one of ``starts``."""
        at, state, size, found = starts, np.zeros(len(starts), np.int64), 0, []
        while len(at):
            inside = at + size < until[at]
            at, state = at[inside], state[inside]
            to = self.base[state] + data[at + size] + 1
            inside = self.check[to] == state
            at, state, size = at[inside], to[inside], size + 1
            whole = self.value[state] >= 0
            found.append((at[whole], at[whole] + size, self.value[state[whole]], self.log[state[whole]]))
        start, end, piece, log = (np.concatenate(c) for c in zip(*found, strict=True))
        # A character that is no piece of its own can be spelled in bytes.
        after = np.zeros(len(data), np.int64)
        after[starts] = np.r_[starts[1:], len(data)]
        after[start[end == after[start]]] = 0
        spelled = np.flatnonzero(after)
        return [np.r_[start, spelled], np.r_[end, after[spelled]], np.r_[piece, np.full(len(spelled), -1)],
                np.r_[log, np.full(len(spelled), self.spelled)]]

    def best_pieces(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most likely pieces of the words in ``data``, and where those of each word end.

        Word i takes the bytes up to ``ends[i]``; no word is empty.
        """
        first = np.r_[0, ends[:-1]]
        begin, until = np.repeat(first, ends - first), np.repeat(ends, ends - first)
        lead = data & 0xC0 != 0x80
        lead[first] = True
        start, end, piece, log = self._pieces(data, until, np.flatnonzero(lead))
        # For each byte the best sum of pieces that end with it, and the last of them.
        best, came, last = np.full(len(data), -np.inf), np.zeros(len(data), np.int64), np.full(len(data), -1)
        depth = start - begin[start]
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 2 ** 16 else depth, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            # The same depth in all words: no two of these pieces end in one place.
            at, to = start[some], end[some] - 1
            total = log[some] + (best[at - 1] if depth[some[0]] else 0.0)
            better = total > best[to]
            some, to = some[better], to[better]
            best[to], came[to], last[to] = total[better], start[some], piece[some]
        used, at = np.zeros(len(data), bool), ends - 1
        while len(at):
            used[at] = True
            at = came[at][came[at] > begin[at]] - 1
        at = np.flatnonzero(used)
        spelled = last[at] < 0
        sizes = np.where(spelled, at - came[at] + 1, 1)
        byte = np.repeat(came[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        ids = np.where(np.repeat(spelled, sizes), self.byte_ids[data[byte]], np.repeat(last[at], sizes))
        return ids.astype(np.int32), np.cumsum(sizes)[np.searchsorted(at, ends) - 1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where those of each text end."""
        some = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        data, first = marked_bytes(texts.filter(pa.array(some)), " ")
        # Spaces go with the word after them.
        start = data == 32
        start[1:] &= data[:-1] != 32
        start[first[:-1]] = True
        starts = np.flatnonzero(start)
        codes, words = numbered_words(data, starts)
        offsets = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
        known = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        ids, ends, done = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
        cuts = np.flatnonzero(np.diff(offsets[1:] // SEARCHED)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(words)], strict=True):
            if high > low:
                found, until = self.best_pieces(known[offsets[low]:offsets[high]],
                                                offsets[low + 1:high + 1].astype(np.int64) - offsets[low])
                ids.append(found)
                ends.append(until + done)
                done += len(found)
        flat, sizes = gathered(np.concatenate(ids), np.concatenate(ends), codes)
        counts = np.zeros(len(texts), np.int64)
        counts[some] = np.diff(np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, first)])
        return flat, np.cumsum(counts)

    def encoded_lists(self, texts: pa.Array) -> pa.Array:
        ids, ends = self.encode(texts)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))

    def decoded_lists(self, lists: pa.Array) -> pa.Array:
        return self.decode(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy()))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of ids made by ``encode``."""
        data, sizes = gathered(self.text_bytes, self.text_ends, ids)
        until = np.r_[0, np.cumsum(sizes)][np.r_[0, ends]]
        keep = np.ones(len(data), bool)
        keep[until[:-1][np.diff(until) > 0]] = False  # the space put before each text
        until -= np.r_[0, np.cumsum(np.diff(until) > 0)]
        return pa.Array.from_buffers(pa.string(), len(ends), [
            None, pa.py_buffer(until.astype(np.int32)), pa.py_buffer(data[keep])])


_models: dict[str, PieceModel] = {}


def load_model(path: str) -> PieceModel:
    """The model of a file, built once in each worker."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def encode_pieces(path: str, text_col: str = "text") -> Column:
    """Column with the piece ids of each text."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _joined([load_model(path).encoded_lists(part) for part in in_slices(texts)], pa.list_(pa.int32()))

    return run(text_of(text_col))


def decode_pieces(path: str, ids: Column) -> Column:
    """Column with the text of each array of piece ids."""
    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        return _joined([load_model(path).decoded_lists(part) for part in in_slices(lists)], pa.string())

    return run(ids)


def encoded(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, piece_ids, n_pieces, and ``exact``: they decode to its text."""
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    rows = rows.withColumn("piece_ids", encode_pieces(path))
    return rows.select(F.col("id").alias(id_col), "piece_ids", F.size("piece_ids").alias("n_pieces"),
                       (decode_pieces(path, F.col("piece_ids")) == F.col("text")).alias("exact"))
