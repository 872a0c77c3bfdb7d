"""A training mix in which every source gets its share of words.

Weights say how the words of the mix divide over the sources.  A source cannot give
more than ``most`` times its own words; what it lacks is shared among the others by
weight.  A target above a source's own words takes all its documents once, and some
of them again.

The documents of a source are dealt into blocks by a hash, which permutes them, and
the mix draws whole blocks in random order until the target is reached.  The block in
which that happens is cut at a document, so a source misses its target by about half a
document.  No document is drawn more often than ``most`` rounded up.

A splitting tree spreads the drawn blocks over the shards of the mix: each node passes
an exact random part of every source's blocks to its left half (a multivariate
hypergeometric draw) and the rest to the right.  Each shard is thus a fair sample of
the whole mix, made of blocks that no other shard holds.  Documents are shuffled within
their shard only.

Everything random is a hash of the seed, so the same rows give the same mix.  Null and
blank texts have no words and no weight in a target.  A null source is a source of its
own; one without a weight gets nothing.  Equal ids are drawn together, except where a
block is cut.  An empty table gives an empty mix.  Summaries hold one row per source or
per block of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.shared import let, stored, text_of

#: Blocks of a source, and parts that its cut block is divided into.
BLOCKS = 256
#: A word is anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _source_key(source: str) -> Column:
    """The source as text without nulls."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (key, words, weight) plus ``target``: the words that the mix takes.

    Targets add up to ``share`` times all words.  Those above ``most`` times a source's
    words are cut to that, and the others grow in proportion to their weights.
    """
    full = F.col("words") * F.lit(float(most))
    # Sources in the order in which a growing mix uses them up.
    order = Window.orderBy(F.try_divide(full, F.col("weight")).asc_nulls_last(), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = (F.sum("words").over(Window.partitionBy()) * share
            - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
    per_weight = F.try_divide(left, F.sum("weight").over(after))
    growing = F.when(per_weight * F.col("weight") < full, per_weight)
    return (sources.withColumn("_per_weight", growing)
            .withColumn("_per_weight", F.max("_per_weight").over(Window.partitionBy()))
            .withColumn("target", F.when(F.col("weight") > 0, F.least(full, F.coalesce(
                F.col("_per_weight") * F.col("weight"), full))).otherwise(0.0))
            .drop("_per_weight"))


def _drawn(units: DataFrame, order: list[Column]) -> DataFrame:
    """``units`` (key, words, rest) plus ``whole``, and ``left`` where a unit is cut.

    Units of a source are drawn whole while their words fit into ``rest``; the next one
    is cut and has ``left`` words still to give.
    """
    before = F.coalesce(F.sum("words").over(Window.partitionBy("key").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    room = F.col("rest") - F.col("_before")
    return (units.withColumn("_before", before)
            .withColumn("whole", F.col("words") <= room)
            .withColumn("left", F.when(~F.col("whole") & (room > 0), room)).drop("_before"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal the blocks of each source over shards: (shard, key, blocks).

    ``quotas`` has a row (key, blocks) per source.  Each level of the tree halves the
    shards of every node.  One block after the other goes left with the chance that
    fills the left half exactly.
    """
    kind = "array<struct<key: string, blocks: bigint>>"

    def left_half(node: Column) -> Column:
        total = F.aggregate(node["quotas"], F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
        room = F.floor(total * F.floor(node["shards"] / 2) / node["shards"])
        start = F.struct(total.alias("total"), room.alias("room"), F.lit(None).cast(kind).alias("done"))

        def deal(state: Column, quota: Column) -> Column:
            def block(s: Column, i: Column) -> Column:
                draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), node["first"], node["shards"],
                                                       quota["key"], i), 11) / float(2 ** 53)
                return F.struct((s["total"] - 1).alias("total"),
                                (s["room"] - (draw * s["total"] < s["room"]).cast("long")).alias("room"))

            blocks = F.when(quota["blocks"] > 0, F.sequence(F.lit(1).cast("long"), quota["blocks"])).otherwise(
                F.array().cast("array<bigint>"))
            begin = F.struct(state["total"].alias("total"), state["room"].alias("room"))
            return let(F.aggregate(blocks, begin, block), lambda s: F.struct(
                s["total"].alias("total"), s["room"].alias("room"),
                F.concat(F.coalesce(state["done"], F.array().cast(kind)), F.array(F.struct(
                    quota["key"].alias("key"), (state["room"] - s["room"]).alias("blocks")))).alias("done")))

        return F.aggregate(node["quotas"], start, deal)["done"]

    def halves(node: Column) -> Column:
        few = F.floor(node["shards"] / 2)
        rest = lambda left: F.zip_with(node["quotas"], left, lambda q, x: F.struct(
            q["key"].alias("key"), (q["blocks"] - x["blocks"]).alias("blocks")))
        part = lambda first, size, held: F.struct(
            first.alias("first"), size.cast("long").alias("shards"), held.cast(kind).alias("quotas"))
        return F.when(node["shards"] == 1, F.array(node)).otherwise(let(left_half(node), lambda left: F.array(
            part(node["first"], few, left), part(node["first"] + few, node["shards"] - few, rest(left)))))

    node = F.struct(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("shards"),
                    F.array_sort(F.collect_list(F.struct("key", F.col("blocks").cast("long").alias("blocks"))))
                    .cast(kind).alias("quotas"))
    nodes = quotas.agg(node.alias("node"))
    for _ in range((shards - 1).bit_length()):
        nodes = nodes.select(F.explode(halves(F.col("node"))).alias("node"))
    return nodes.select(F.col("node.first").cast("int").alias("shard"), F.inline("node.quotas"))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
             shards: int = 16, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """One row per document: id, size, source_size, target and ``shards``.

    ``weights`` has a row (source, weight) per source.  ``shards`` lists the shard of
    each of the document's copies in the mix, none if it is left out.
    """
    block = lambda salt: F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(BLOCKS)).cast("int")
    rows = stored(docs.select(F.col(id_col).alias("id"), _source_key(source_col).alias("key"),
                              F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"))
                  .withColumn("block", block("block")).withColumn("part", block("part")), "mix")
    draw = lambda *of: F.xxhash64(F.lit(seed), *of)

    blocks = stored(rows.groupBy("key", "block").agg(F.sum("size").alias("words")), "mix")
    sources = (blocks.groupBy("key").agg(F.sum("words").alias("words"))
               .join(weights.select(_source_key("source").alias("key"), "weight"), "key", "left"))
    # ``passes`` times a source is drawn whole, and ``rest`` words of it once more.
    targets = stored(source_targets(sources, share, most)
                     .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "words")), F.lit(0)))
                     .withColumn("rest", F.col("target") - F.col("passes") * F.col("words")), "mix")
    plan = _drawn(blocks.join(targets.select("key", "passes", "rest"), "key"),
                  [draw("key", "block"), F.col("block")])
    copies = F.col("passes") + (F.col("whole") | F.col("left").isNotNull()).cast("long")
    plan = stored(plan.withColumn("copies", F.when(F.col("words") > 0, copies).otherwise(F.col("passes"))), "mix")

    # Each copy of a block is one draw; the draws of a source are dealt in random order.
    draws = plan.where("copies > 0").select(
        "key", "block", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    draws = draws.withColumn("number", F.row_number().over(
        Window.partitionBy("key").orderBy(draw("key", "copy", "block"), "copy", "block")))
    quotas = stored(split_quotas(plan.groupBy("key").agg(F.sum("copies").alias("blocks")), shards, seed), "mix")
    until = F.sum("blocks").over(Window.partitionBy("key").orderBy("shard")).cast("int")
    dealt = (quotas.where("blocks > 0").select("key", "shard", "blocks", until.alias("until"))
             .select("key", "shard", F.explode(F.sequence(
                 F.col("until") - F.col("blocks").cast("int") + 1, F.col("until"))).alias("number")))
    shard_of = draws.join(dealt, ["key", "number"]).groupBy("key", "block").agg(
        F.array_sort(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards"))
    plan = stored(plan.join(shard_of, ["key", "block"], "left").join(
        targets.select("key", F.col("words").alias("source_size"), "target"), "key")
        .select("key", "block", "passes", "whole", "left", "source_size", "target",
                F.coalesce("shards", F.array().cast("array<int>")).alias("shards")), "mix")

    found = rows.join(plan, ["key", "block"])
    # The cut block of each source is cut again, first at a part and then at a document.
    cut = found.where("left is not null")
    parts = cut.groupBy("key", "part").agg(F.sum("size").alias("words"), F.first("left").alias("rest"))
    parts = _drawn(parts, [draw("key", "part"), F.col("part")]).select(
        "key", "part", F.col("whole").alias("part_whole"), F.col("left").alias("part_left"))
    cut = cut.join(parts, ["key", "part"])
    last = _drawn(cut.where("part_left is not null").drop("whole", "left")
                  .withColumn("words", F.col("size")).withColumn("rest", F.col("part_left")),
                  [draw("id"), F.col("id"), F.col("size")])
    # The document in which the target falls is taken if it lies nearer to its end.
    taken = F.col("whole") | F.coalesce(F.col("left") * 2 >= F.col("size"), F.lit(False))
    columns = ["id", "size", "source_size", "target"]
    some = lambda once: F.slice("shards", 1, (F.col("passes") + once.cast("long")).cast("int")).alias("shards")
    return (found.where("left is null").select(*columns, "shards")
            .unionByName(cut.where("part_left is null").select(*columns, some(F.col("part_whole"))))
            .unionByName(last.select(*columns, some(taken)))
            .withColumnRenamed("id", id_col))


def write_mix(docs: DataFrame, plan: DataFrame, path: str, seed: int = 1, id_col: str = "doc_id") -> None:
    """Store the mix as Parquet with a folder ``shard=N`` per shard, each in random order.

    ``docs`` needs unique ids here.
    """
    copies = plan.select(id_col, F.posexplode("shards").alias("copy", "shard"))
    (docs.join(copies, id_col).withColumn("_order", F.xxhash64(F.lit(seed), id_col, "copy"))
     .repartitionByRange("shard", "_order").sortWithinPartitions("shard", "_order")
     .drop("_order", "copy")
     .write.partitionBy("shard").parquet(path))
