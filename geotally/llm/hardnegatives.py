"""Hard negatives: rows of another label that score nearly as high as a true match.

Each anchor row gets its best rows of the same label, the positives.  For each positive
it gets the best rows of other labels whose score is at most the positive's and at
least a given part of it.  A score is the inner product of vectors made of integers.

The vectors are stored as Parquet in the order of a Hilbert curve, which keeps similar
vectors together, in blocks with the least and greatest number of every dimension (a
zone map).  From these, interval arithmetic bounds what a block can score with an
anchor, and only blocks that can reach one of the anchor's windows are read for it.
The first window of an anchor is found in its own block: a positive must beat the best
ones there.  How many blocks are left depends on the data: vectors in clusters leave
few, vectors that fill the space evenly leave nearly all.

Anchors are sliced and meet the blocks slice by slice.  A task holds one slice, one
block and the best rows so far.

Rows with a null id, label or vector, or with a null or non-finite component, take no
part.  Components beyond ``LIMIT`` count as that limit, and a short vector goes on in
zeros.  Equal scores rank by id.  Rows with equal ids all take part, but never as
partners of each other.  An empty table, or one without anchors, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.shared import stored

#: Greatest component: sums of 2,048 products of such numbers are exact.
LIMIT = 2 ** 21
#: Bits of each dimension in a vector's place on the curve.
CURVE_BITS = 4
#: Rows of a block (4,096 at most), anchors of a slice, and zone maps compared at a time.
BLOCK_ROWS = 4096
SLICE_ROWS = 1024
SHEET_ROWS = 512
#: Tasks that may share the blocks of one slice.
SLICE_TASKS = 64

FAR = 2 ** 62
BLOCK_PARTS = ("low", "high", "ids", "labels", "asked", "vectors")
BLOCK = "block long, " + ", ".join(f"{name} binary" for name in BLOCK_PARTS)
ANCHOR = "anchor long, id long, label int, vector binary, lows array<long>, highs array<long>"
SLICE_PARTS = ("anchors", "anchor_ids", "anchor_labels", "anchor_vectors", "windows", "lows", "highs")
SLICE = "slice long, " + ", ".join(f"{name} binary" for name in SLICE_PARTS)
FOUND = "anchor long, anchor_id long, window int, id long, score long"
Batches = Iterator[pa.RecordBatch]


def curve_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on a Hilbert curve as a row of bytes, most significant first.

    ``points`` has a row per point and a column per dimension, with numbers of ``bits``
    bits.  Points that follow each other on the curve are neighbours in space.
    """
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):  # turn and mirror the cells below each bit
        below = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(mirrored, below, swap)
            if axis is not axes[0]:
                axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)  # from Gray code to plain numbers
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flip
    planes = np.stack([axes >> bit & 1 for bit in range(bits - 1, -1, -1)])  # bit, dimension, point
    return np.packbits(planes.reshape(-1, axes.shape[1]).astype(np.uint8), axis=0).T


def _numbers(column: pa.Array, dims: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers: floor(scale * component)."""
    sizes = column.value_lengths().to_numpy()
    found = np.zeros((len(column), dims), np.int32)
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    with np.errstate(over="ignore"):
        found[row, place] = np.floor(values * scale).clip(-LIMIT, LIMIT)
    return found


def _placed(dims: int, scale: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            numbers = _numbers(batch.column("vector"), dims, scale)
            cells = ((numbers + scale) * 2 ** (CURVE_BITS - 1) // scale).clip(0, 2 ** CURVE_BITS - 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([n.tobytes() for n in numbers], pa.binary()),
                 pa.array([p.tobytes() for p in curve_place(cells, CURVE_BITS)], pa.binary())],
                ["id", "label", "asked", "vector", "place"])
    return run


def _matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(-1, dims)


def _regrouped(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows, the last one shorter."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - count)
            held.append(part)
            count += len(part)
            batch = batch.slice(len(part))
            if count == rows:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _packed(table: pa.Table, name: str, kind: type) -> bytes:
    return table.column(name).to_numpy().astype(kind).tobytes()


def _blocks(dims: int, rows: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        part = TaskContext.get().partitionId()
        for n, table in enumerate(_regrouped(batches, rows)):
            vectors = b"".join(table.column("vector").to_pylist())
            numbers = _matrix(vectors, dims)
            parts = [numbers.min(0).tobytes(), numbers.max(0).tobytes(), _packed(table, "id", np.int64),
                     _packed(table, "label", np.int32), _packed(table, "asked", np.int8), vectors]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + n], pa.int64()), *[pa.array([p], pa.binary()) for p in parts]],
                ["block", *BLOCK_PARTS])
    return run


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows."""
    length = lambda m: np.sqrt((m.astype(float) ** 2).sum(1).max(initial=0))
    # No partial sum exceeds the product of the lengths; short numbers are faster.
    kind = np.float32 if length(anchors) * length(rows) < 2 ** 24 else np.float64
    return anchors.astype(kind) @ rows.astype(kind).T


def _first_windows(dims: int, positives: int) -> Callable[[Batches], Batches]:
    """Each anchor with the scores that its positives can have, judged by its own block."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32)
                vectors = _matrix(row["vectors"], dims)
                asked = np.flatnonzero(np.frombuffer(row["asked"], np.int8))
                low = np.full(len(asked), -FAR)
                for first in range(0, len(asked), 256):
                    some = asked[first:first + 256]
                    score = _scores(vectors[some], vectors).astype(float)
                    score[(labels[some, None] != labels) | (ids[some, None] == ids)] = -FAR
                    if len(ids) >= positives:
                        low[first:first + 256] = np.partition(score, -positives, axis=1)[:, -positives]
                each = np.arange(len(asked) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((row["block"] << 12) + asked), pa.array(ids[asked]), pa.array(labels[asked]),
                     pa.array([v.tobytes() for v in vectors[asked]], pa.binary()),
                     pa.ListArray.from_arrays(each, low),
                     pa.ListArray.from_arrays(each, np.full(len(asked), FAR))],
                    ["anchor", "id", "label", "vector", "lows", "highs"])
    return run


def _slices(rows: int) -> Callable[[tuple[pa.Scalar, ...], Batches], Batches]:
    """Anchors with their windows, packed into slices of ``rows`` anchors."""
    def run(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        for n, table in enumerate(_regrouped(batches, rows)):
            lows, highs = (table.column(c).combine_chunks() for c in ("lows", "highs"))
            parts = [_packed(table, "anchor", np.int64), _packed(table, "id", np.int64),
                     _packed(table, "label", np.int32), b"".join(table.column("vector").to_pylist()),
                     lows.value_lengths().to_numpy().astype(np.int32).tobytes(),
                     lows.flatten().to_numpy().tobytes(), highs.flatten().to_numpy().tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(key[0].as_py() << 32) + n], pa.int64()), *[pa.array([p], pa.binary()) for p in parts]],
                ["slice", *SLICE_PARTS])
    return run


class _Slice:
    """The anchors and windows of a stored slice."""

    def __init__(self, row: dict, dims: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.anchors, self.ids = read("anchors", np.int64), read("anchor_ids", np.int64)
        self.labels, self.vectors = read("anchor_labels", np.int32), _matrix(row["anchor_vectors"], dims)
        windows = read("windows", np.int32)
        #: The anchor of each window, and which of the anchor's windows it is.
        self.owner = np.repeat(np.arange(len(windows)), windows)
        self.number = np.arange(len(self.owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.low, self.high = read("lows", np.int64).copy(), read("highs", np.int64)


def _reachable(dims: int) -> Callable[[Batches], Batches]:
    """(slice, block, wanted): the windows that a block may have rows for, by its zone map."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                part, zones = _Slice(row, dims), row["zones"]
                low, high = (np.stack([np.frombuffer(z[c], np.int32) for z in zones]).T.astype(float)
                             for c in ("low", "high"))
                up, down = part.vectors.clip(0).astype(float), part.vectors.clip(None, 0).astype(float)
                most, least = (up @ high + down @ low)[part.owner], (up @ low + down @ high)[part.owner]
                wanted = (most >= part.low[:, None]) & (least <= part.high[:, None])
                hit = np.flatnonzero(wanted.any(0)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["slice"]] * len(hit), pa.int64()),
                     pa.array([zones[b]["block"] for b in hit], pa.int64()),
                     pa.array([np.packbits(wanted[:, b]).tobytes() for b in hit], pa.binary())],
                    ["slice", "block", "wanted"])
    return run


def _best(window: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` best rows of each window, by window and rank."""
    order = np.lexsort((ids, -score, window))
    first = np.searchsorted(window[order], window[order])
    return order[np.arange(len(order)) - first < keep]


def _search(dims: int, same_label: bool, keep: int) -> Callable[[tuple[pa.Scalar, ...], Batches], Batches]:
    """The best rows for each window of a slice, over all blocks of a group."""
    def fitting(part: _Slice, row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(window, score, id) of a block's rows that lie in a window, ``keep`` a window at most."""
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32)
        vectors = _matrix(row["vectors"], dims)
        wanted = np.flatnonzero(np.unpackbits(np.frombuffer(row["wanted"], np.uint8), count=len(part.owner)))
        for some in np.split(wanted, range(256, len(wanted), 256)):
            who, place = np.unique(part.owner[some], return_inverse=True)
            scores = _scores(part.vectors[who], vectors)
            fits = ((labels == part.labels[who, None]) == same_label) & (ids != part.ids[who, None])
            for window, at in zip(some.tolist(), place.tolist(), strict=True):
                hit = np.flatnonzero(fits[at] & (scores[at] >= part.low[window]) & (scores[at] <= part.high[window]))
                if len(hit) > keep:
                    hit = hit[_best(np.zeros(len(hit)), scores[at, hit], ids[hit], keep)]
                yield np.full(len(hit), window), scores[at, hit].astype(np.int64), ids[hit]

    def run(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        part = None
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            for row in batch.to_pylist():
                part = part or _Slice(row, dims)
                best = [np.concatenate(c) for c in zip(best, *fitting(part, row), strict=True)]
                top = _best(*best, keep)
                window, score, _ = best = [c[top] for c in best]
                # Once a window is full, later rows must reach its last one.
                full = np.flatnonzero(np.bincount(window, minlength=len(part.low)) == keep)
                part.low[full] = score[np.searchsorted(window, full, "right") - 1]
        window, score, ids = best
        owner = part.owner[window]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.anchors[owner]), pa.array(part.ids[owner]),
             pa.array(part.number[window].astype(np.int32)), pa.array(ids), pa.array(score)],
            ["anchor", "anchor_id", "window", "id", "score"])
    return run


def _partners(anchors: DataFrame, blocks: DataFrame, dims: int, same_label: bool, keep: int,
              slice_rows: int) -> DataFrame:
    """The ``keep`` best rows in each window of each anchor, ranked from 1."""
    size = anchors.agg(F.count(F.lit(1)), F.max(F.shiftright("anchor", 44))).first()
    # Neighbouring parts of the curve share a slice.
    group = F.floor(F.shiftright("anchor", 44) * (size[0] // slice_rows + 1) / F.lit((size[1] or 0) + 1))
    slices = stored(anchors.groupBy(group.alias("group")).applyInArrow(_slices(slice_rows), SLICE), "negatives")
    sheets = blocks.count() // SHEET_ROWS + 1
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(sheets)).cast("int").alias("sheet")).agg(
        F.collect_list(F.struct("block", "low", "high")).alias("zones"))
    chosen = (slices.withColumn("sheet", F.explode(F.sequence(F.lit(0), F.lit(sheets - 1))))
              .join(zones, "sheet").mapInArrow(_reachable(dims), "slice long, block long, wanted binary"))
    read = (chosen.join(blocks.select("block", "ids", "labels", "vectors"), "block").join(slices, "slice")
            .withColumn("task", F.pmod(F.xxhash64("block"), F.lit(SLICE_TASKS))))
    found = read.groupBy("slice", "task").applyInArrow(_search(dims, same_label, keep), FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: float = 256.0, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label",
                   block_rows: int = BLOCK_ROWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` is true.

    One row per anchor, positive and negative: anchor_id, positive_id, rank (of the
    negative, from 1), negative_id, positive_score and negative_score.  A negative scores
    at least ``least_percent`` of the positive's score.  Components become
    floor(scale * component).
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                         F.coalesce(anchor, F.lit(False)).alias("asked"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    dims = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    placed = usable.mapInArrow(_placed(dims, scale), "id long, label int, asked boolean, vector binary, place binary")
    blocks = stored(placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
                    .mapInArrow(_blocks(dims, block_rows), BLOCK), "negatives")
    anchors = stored(blocks.select("block", "ids", "labels", "asked", "vectors")
                     .mapInArrow(_first_windows(dims, positives), ANCHOR), "negatives")
    matches = stored(_partners(anchors, blocks, dims, True, positives, slice_rows), "negatives")
    # A positive below zero has no score between a part of it and itself.
    windows = matches.where("score >= 0").groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.expr(f"({least_percent} * score + 99) div 100").alias("low"), F.col("score").alias("high"))))
        .alias("windows"))
    asked = anchors.drop("lows", "highs").join(windows, "anchor").select(
        "anchor", "id", "label", "vector", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    found = _partners(stored(asked, "negatives"), blocks, dims, False, negatives, slice_rows)
    return found.select("anchor", (F.col("window") + 1).alias("match"), "rank", F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(
        matches.select("anchor", F.col("rank").alias("match"), "anchor_id", F.col("id").alias("positive_id"),
                       F.col("score").alias("positive_score")), ["anchor", "match"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
