"""Hard negatives against scoring every row with every other."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotally.llm import hardnegatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, least=80):
    """All rows (anchor, positive, rank, negative, scores) by comparing everything."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, label in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for score, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 100 * -s[0] >= least * -score and s[0] >= score]
            found += [(i, j, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fits[:5], 1)]
    return sorted(found)


def as_float(vector):
    return [float(np.float32(x)) for x in vector]


def clustered(count, dims, clusters, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(clusters, dims))
    rows = []
    for i in range(count):
        v = centres[i % clusters] + 0.15 * draw.normal(size=dims)
        rows.append((i, as_float(v / np.linalg.norm(v)), int(draw.integers(3))))
    return rows


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_equal_to_brute_force(spark, block_rows):
    rows = clustered(400, 6, 9, 1)
    rows += [(400 + i, rows[5][1], i % 3) for i in range(60)]  # copies: all scores tie
    rows += [(500, None, 1), (510, rows[1][1], None), (520, [None] * 6, 1), (530, [math.nan] * 6, 1),
             (540, [math.inf] * 6, 1), (550, [], 1), (560, [0.5, 0.5], 2), (None, rows[1][1], 1),
             (570, [90.0] * 6, 1), (571, [91.0] * 6, 1), (572, [80.0] * 6, 0)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x")).repartition(5)
    got = hardnegatives.mine_negatives(df, F.col("vec_id") % 10 == 0, block_rows=block_rows, slice_rows=7)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_zone_maps_leave_out_most_blocks_of_clustered_rows(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    inner = hardnegatives._search

    def counted(*settings):
        run = inner(*settings)

        def search(key: tuple, batches: hardnegatives.Batches) -> hardnegatives.Batches:
            def seen():
                for batch in batches:
                    read.add(len(batch))
                    yield batch
            yield from run(key, seen())
        return search

    monkeypatch.setattr(hardnegatives, "_search", counted)
    rows = clustered(3000, 8, 40, 2)
    df = spark.createDataFrame(rows, SCHEMA)
    assert hardnegatives.mine_negatives(df, F.col("vec_id") % 100 == 0, block_rows=32, slice_rows=4).count() > 0
    blocks, slices = 3000 // 32, 30 // 4
    assert read.value < 2 * blocks * slices / 2


def test_tables_without_anchors_or_rows(spark):
    rows = spark.createDataFrame(clustered(20, 4, 2, 3), SCHEMA)
    for df, anchor in ((rows, F.lit(None).cast("boolean")), (rows.limit(0), F.lit(True)),
                       (rows.where("vec_id = 3"), F.lit(True))):
        assert hardnegatives.mine_negatives(df, anchor).collect() == []


def test_places_follow_each_other_on_the_curve():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    places = hardnegatives.curve_place(grid, 3)
    order = sorted(range(len(grid)), key=lambda i: places[i].tobytes())
    steps = np.abs(np.diff(grid[order], axis=0)).sum(1)
    assert len({p.tobytes() for p in places}) == 512 and set(steps.tolist()) == {1}
