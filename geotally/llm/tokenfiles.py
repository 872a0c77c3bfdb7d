"""Token ids stored as directly addressable codes.

An id is cut into chunks of eight bits.  All lowest chunks of a file segment form
level 0; a bitmap says which ids continue in level 1, and so on.  A directory of
ranks (set bits before each block of the bitmap) finds an id's next chunk without
reading the codes before it, so any token can be fetched alone.

``write_token_files`` encodes a document table and stores segments in ascending
order of document id as Parquet rows, each with its levels, bitmaps, rank
directories and the token counts of its documents.  ``read_documents`` decodes all
documents; ``read_tokens`` fetches single tokens by their position in the corpus.

Each document ends with ``end_id``; null and empty texts consist of it alone.  Rows
with a null id come first; rows with equal ids follow each other in any order.  An
empty table gives a file without rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotally.llm.shared import text_of
from geotally.llm.wordtable import gathered, in_slices, marked_bytes, numbered_words

#: Bits of the bitmap between two entries of its rank directory.
RANK_BLOCK = 512
#: A segment is closed at the first document end after so many tokens.
SEGMENT_TOKENS = 1_000_000
LEVEL = "struct<codes: binary, more: binary, ranks: binary>"
SEGMENT = f"part int, segment int, ids array<long>, lengths array<long>, levels array<{LEVEL}>"

#: Distinct words, in bytes, that are encoded at a time.
JOINED_BYTES = 1_000_000


class TextEncoder:
    """Ids of whole texts, with each distinct word of a slice of texts encoded once.

    The tokenizer never joins a character with a space or line end after it, so a text
    with plain spacing has the ids of its words in turn, each with the space or line end
    before it.  Plain are single spaces, single line ends and empty lines between words.
    Other texts, and those that hold a special token's string, are encoded in one piece.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.starts = {mark: np.zeros(max(vocabulary.values()) + 1, bool) for mark in " \n"}
        for token, number in vocabulary.items():
            self.starts[" "][number] = token.startswith("\u0120")  # how a space is written
        self.starts["\n"][self._ids("\n")] = True
        white = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join(["^ ", "  ", "\n ", " \n", "\n\n\n", "^\n\n", "\n\n$", " $", f"[{white}]",
                             *(re.escape(t) for t in special)])

    def _ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, np.uint32)

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and where those of each word end."""
        lines = pc.starts_with(words, "\n").to_numpy(zero_copy_only=False)
        ids, sizes, done = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for mark, some in (("\n", np.flatnonzero(lines)), (" ", np.flatnonzero(~lines))):
            length = np.cumsum(pc.binary_length(words).to_numpy()[some].astype(np.int64))
            for part in np.split(some, np.flatnonzero(np.diff(length // JOINED_BYTES)) + 1):
                if len(part):  # joined words are cut where a space or line end begins
                    found = self._ids(b"".join(words.take(pa.array(part)).to_pylist()).decode())
                    cuts = np.flatnonzero(self.starts[mark][found])
                    ids.append(found)
                    sizes.append(np.diff(np.r_[cuts, len(found)]))
                    done.append(part)
        order = np.concatenate(done)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ends = np.cumsum(np.concatenate(sizes))
        flat, sizes = gathered(np.concatenate(ids), ends, place)
        return flat, np.cumsum(sizes)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        odd = pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)
        plain = texts.filter(pa.array(~odd))
        data, first = marked_bytes(plain, "\n")
        starts = np.flatnonzero((data == 32) | (data == 10))
        codes, words = numbered_words(data, starts)
        ids, sizes = gathered(*self._word_ids(words), codes)
        ends = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, first)]
        ids = ids.astype("<u4").tobytes()
        # The line end put before each text is cut off again.
        found = (ids[4 * low + 4:4 * high] for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
        return [self._ids(text.as_py()).astype("<u4").tobytes() if whole else next(found)
                for text, whole in zip(texts, odd.tolist(), strict=True)]


_encoders: dict[str, TextEncoder] = {}


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of directly addressable codes for unsigned ids."""
    levels = []
    while True:
        more = ids > 255
        block = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.int64)
        ranks = np.r_[0, np.cumsum(block)[:-1]]
        levels.append({"codes": (ids & 255).astype(np.uint8).tobytes(),
                       "more": np.packbits(more).tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        if not more.any():
            return levels
        ids = ids[more] >> 8


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(codes)).astype(bool)
        codes[more] |= ids << np.uint32(8)
        ids = codes
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place`` of a segment, from one code, one bit and one rank a level."""
    token = shift = 0
    for level in levels:
        token |= level["codes"][place] << shift
        more = level["more"]
        if not more[place >> 3] >> (7 - (place & 7)) & 1:
            break
        block = place // RANK_BLOCK
        before = int.from_bytes(more[block * RANK_BLOCK // 8:place >> 3], "big").bit_count()
        before += (more[place >> 3] >> (8 - (place & 7))).bit_count()
        place = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before
        shift += 8
    return token


def _segments(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode sorted documents and cut them into segments."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        if path not in _encoders:
            _encoders[path] = TextEncoder(path)
        encode = _encoders[path].encode
        schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()),
                            ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("levels", pa.list_(pa.struct([(n, pa.binary()) for n in
                                                           ("codes", "more", "ranks")])))])
        ids, held, size = [], [], 0

        def closed() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "ids": ids,
                "lengths": [len(h) // 4 for h in held], "levels": pack(tokens)}], schema)

        for batch in batches:
            encoded = chain.from_iterable(map(encode, in_slices(batch.column("text"))))
            for key, tokens in zip(batch.column("id").to_pylist(), encoded, strict=True):
                ids.append(key)
                held.append(tokens + end)
                size += len(held[-1])
                if size >= 4 * SEGMENT_TOKENS:
                    yield closed()
                    ids, held, size, segment = [], [], 0, segment + 1
        if held:
            yield closed()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode every text and store its ids under ``path`` in order of document id."""
    (docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_segments(tokenizer_file, end_id), SEGMENT).write.parquet(path))


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, segment, start, tokens): where each segment begins in the corpus."""
    sizes = spark.read.parquet(path).select(
        "part", "segment",
        F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("tokens"))
    rows_before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per written file in the unpartitioned window.
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(rows_before(Window.orderBy("part"))),
                           F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("tokens").over(
        rows_before(Window.partitionBy("part").orderBy("segment"))), F.lit(0))
    return sizes.withColumn("inside", inside).join(F.broadcast(parts), "part").select(
        "part", "segment", (F.col("part_start") + F.col("inside")).alias("start"), "tokens")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = unpack(row["levels"]).astype("<u4").tobytes()
                sizes = np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(tokens[4 * (e - n):4 * e])
                        for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                same = np.ones(len(sizes), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["part"] * same), pa.array(row["segment"] * same),
                     pa.array(row["ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes),
                     pa.array(sums, pa.int64())],
                    ["part", "segment", "id", "inside", "n_tokens", "ids_crc32"])

    found = spark.read.parquet(path).mapInArrow(
        run, "part int, segment int, id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(segment_starts(spark, path), ["part", "segment"]).select(
        "id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """(position, token) for each corpus ``position`` asked for; others give no row."""
    @F.udf("long")
    def fetch(levels, place):
        return token_at(levels, place)

    starts = segment_starts(spark, path)
    inside = ((F.col("position") >= F.col("start"))
              & (F.col("position") < F.col("start") + F.col("tokens")))
    found = positions.select("position").join(F.broadcast(starts), inside)
    return (spark.read.parquet(path).select("part", "segment", "levels")
            .join(found, ["part", "segment"])
            .select("position", fetch("levels", F.col("position") - F.col("start")).alias("token")))
