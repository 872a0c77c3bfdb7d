"""Mixing: targets against a step-by-step division, and the mix against its targets."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geotally.llm import mixing
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose


def divided(words, weights, share, most):
    """Share out by weight again and again until no source is above its limit."""
    left, targets = share * sum(words.values()), {}
    open_ = {s for s in words if weights.get(s)}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * unit >= most * words[s]}
        for s in over or open_:
            targets[s] = min(most * words[s], weights[s] * unit)
        if not over:
            break
        left -= sum(targets[s] for s in over)
        open_ -= over
    return {s: targets.get(s, 0.0) for s in words}


@pytest.mark.parametrize("share,most", [(1.5, 2.0), (0.3, 1.0), (9.0, 2.0)])
def test_targets(spark, share, most):
    words = {"a": 1000, "b": 10, "c": 0, "d": 400, "e": 90, "f": 50}
    weights = {"a": 1.0, "b": 5.0, "c": 2.0, "d": 2.0, "e": 5.0}
    rows = [(s, n, weights.get(s)) for s, n in words.items()]
    got = mixing.source_targets(spark.createDataFrame(rows, "key string, words long, weight double"), share, most)
    want = divided(words, weights, share, most)
    assert {r.key: r.target for r in got.collect()} == pytest.approx(want)


def test_every_block_goes_to_one_shard_and_halves_are_exact(spark):
    quotas = {"a": 300, "b": 41, "c": 0, "d": 7}
    df = spark.createDataFrame(list(quotas.items()), "key string, blocks long")
    seen = []
    for shards in (1, 5, 8):
        rows = mixing.split_quotas(df, shards, 3).collect()
        by_shard, by_source = Counter(), Counter()
        for r in rows:
            by_shard[r.shard] += r.blocks
            by_source[r.key] += r.blocks
        assert set(by_shard) == set(range(shards)) and +by_source == Counter({k: n for k, n in quotas.items() if n})
        assert max(by_shard.values()) - min(by_shard.values()) <= 3
        seen.append([r.blocks for r in rows if r.key == "a"])
    assert 30 < min(seen[2]) and max(seen[2]) < 45 and len(set(seen[2])) > 1  # random, near 37.5


def test_mix_meets_its_targets(spark):
    texts = [(i, prose(i, 5 + i % 90), ["hot", "hot", "mid", "low", None][i % 5]) for i in range(3000)]
    texts += [(9000 + i, t, "odd") for i, t in enumerate(ODD_TEXTS)] + [(9100, "a b", "unweighted")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string").withColumn(
        "key", F.lit("x")).withColumn("size", F.lit(-1)).repartition(4)
    weights = {"hot": 1.0, "mid": 5.0, "low": 2.0, "odd": 1.0, None: 1.0}
    weights_df = spark.createDataFrame(list(weights.items()), "source string, weight double")
    plan = mixing.plan_mix(docs, weights_df, shards=4)
    got = {r.doc_id: r for r in plan.collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in texts}
    words, taken = Counter(), defaultdict(int)
    for i, _, source in texts:
        words[source] += sizes[i]
        taken[source] += sizes[i] * len(got[i].shards)
    want = divided(words, weights, 1.5, 2.0)
    for i, _, source in texts:
        row = got[i]
        assert (row["size"], row.source_size) == (sizes[i], words[source])
        assert row.target == pytest.approx(want[source]) and len(row.shards) <= 2
    for source in ("hot", "mid", "low", None):
        assert abs(taken[source] - want[source]) <= 100
    assert len(got) == len(texts) and taken["unweighted"] == 0
    again = mixing.plan_mix(docs.repartition(7), weights_df, shards=4).collect()
    assert {r.doc_id: r.shards for r in again} == {i: r.shards for i, r in got.items()}


def test_shards_of_a_stored_mix(spark, scratch):
    docs = spark.createDataFrame([(i, "a b c", f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s0", 1.0), ("s1", 1.0), ("s2", 2.0)], "source string, weight double")
    plan = mixing.plan_mix(docs, weights, shards=3)
    mixing.write_mix(docs, plan, f"{scratch}/mix")
    stored = spark.read.parquet(f"{scratch}/mix")
    assert abs(stored.count() - 1350) <= 3
    by = {(r.shard, r.source): r["count"] for r in stored.groupBy("shard", "source").count().collect()}
    assert len(by) == 9 and by[0, "s2"] > 1.2 * by[0, "s0"]


def test_odd_tables(spark):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mixing.plan_mix(spark.createDataFrame([], SCHEMA), weights).collect() == []
    same = spark.createDataFrame([(1, "x y", "a"), (1, "x y", "a"), (None, None, "a")],
                                 "doc_id long, text string, source string")
    rows = mixing.plan_mix(same, weights, share=2.0).collect()
    assert sorted(len(r.shards) for r in rows if r["size"]) == [2, 2] and len(rows) == 3
