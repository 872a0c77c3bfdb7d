"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit shingle hash: set when more
than half of the document's shingles have it set.  Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked documents form
groups, also by way of others.

Equal fingerprints are merged first, so thousands of copies cost as much as
one.  Two fingerprints within ``max_bits`` agree on at least one of
``max_bits + 1`` segments; each fingerprint goes to the tasks of its segments,
where a Gray-order index (``grayindex``) finds the links.  A task reports one
row per linked fingerprint, never all pairs, and ``components`` joins the
groups of all tasks.

Null and empty texts, and those of white space alone, have fingerprint zero and
are linked like any other.  Texts shorter than a shingle are one shingle.  Rows
with a null id get a fingerprint and share their group's component id.  Rows with equal
ids get a fingerprint each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.components import connected_components
from geotally.llm.grayindex import gray_rank, link_groups
from geotally.llm.shared import stored, text_of

HASH_SEED = 42
#: Shingle hashes counted at a time, so that long texts take bounded memory.
HASH_BLOCK = 65_536
#: Fingerprints gathered for one index; a larger segment group is cut by its other bits.
INDEX_ROWS = 500_000


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for begin in range(0, total, HASH_BLOCK):
        part = words[begin:begin + HASH_BLOCK + shingle_words - 1]
        shingles = (map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
                    if len(words) >= shingle_words else [b" ".join(words)])
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, print) per document; ``print`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words)
                                  for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, print long")


def _indexed(frames: list[pd.DataFrame], max_bits: int) -> pd.DataFrame:
    rows = pd.concat(frames, ignore_index=True)
    prints = rows["print"].to_numpy().view(np.uint64)
    order = np.lexsort((gray_rank(prints), rows["segment"].to_numpy()))
    node = rows["node"].to_numpy()[order]
    label = link_groups(rows["segment"].to_numpy()[order], prints[order], max_bits)
    hub = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(hub, label, node)
    linked = hub[label] != node
    return pd.DataFrame({"a": node[linked], "b": hub[label][linked]})


def _pieces(width: int, parts: int) -> list[tuple[int, int]]:
    """(lowest bit, bits) of ``parts`` segments that divide ``width`` bits."""
    bounds = [width * i // parts for i in range(parts + 1)]
    return [(low, high - low) for low, high in zip(bounds, bounds[1:], strict=False)]


def _bits(value: Column, low: int, size: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND((1 << size) - 1)


def _segments(nodes: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """``nodes`` once for each of its segments; fingerprints with a link share one at least.

    A segment that more than ``group_rows`` fingerprints share is cut again by their other
    bits, in which linked ones agree on a segment, too.
    """
    parts = max_bits + 1
    pieces = _pieces(64, parts)
    value = F.col("print")
    whole = F.array(*[_bits(value, low, size) * 64 + i for i, (low, size) in enumerate(pieces)])
    rows = nodes.select("node", "print", F.explode(whole).alias("segment"))
    # Few and stored, so that Spark can send them to the rows rather than gather those.
    large = stored(rows.groupBy("segment").count().where(F.col("count") > group_rows).select(
        F.col("segment").alias("large")), "fingerprints")
    again = F.lit(None).cast("array<bigint>")
    for i, (low, size) in enumerate(pieces):
        end = low + size
        # Turned so that the segment's own bits come last.
        others = value if end == 64 else F.shiftrightunsigned(value, end).bitwiseOR(F.shiftleft(value, 64 - end))
        again = F.when(F.col("segment") % 64 == i, F.array(*[
            F.xxhash64("segment", F.lit(j), _bits(others, *piece))
            for j, piece in enumerate(_pieces(64 - size, parts))])).otherwise(again)
    return rows.join(large, F.col("segment") == F.col("large"), "left").select("node", "print", F.explode(
        F.when(F.col("large").isNull(), F.array("segment")).otherwise(again)).alias("segment"))


def fingerprint_links(nodes: DataFrame, max_bits: int, group_rows: int = INDEX_ROWS) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (node, print) within ``max_bits`` of each other."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:  # sorted by segment: cut only between segment values
            held.append(batch)
            count += len(batch)
            if count >= INDEX_ROWS:
                rows = pd.concat(held, ignore_index=True)
                last = rows["segment"].iloc[-1]
                whole = rows[rows["segment"] != last]
                if len(whole):
                    yield _indexed([whole], max_bits)
                held = [rows[rows["segment"] == last]]
                count = len(held[0])
        if count:
            yield _indexed(held, max_bits)

    return (_segments(nodes, max_bits, group_rows)
            .repartition("segment").sortWithinPartitions("segment")
            .mapInPandas(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id in the document's group.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("node")), "fingerprints")
    parts = connected_components(fingerprint_links(nodes.where("node is not null"), max_bits))
    groups = nodes.join(parts.withColumnRenamed("vertex", "node"), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
