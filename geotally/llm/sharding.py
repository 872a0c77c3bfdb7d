"""Shards by weighted rendezvous hashing.

Every shard bids for a record with a score drawn from the hash of (record key,
shard) and the shard's weight; the highest bid wins.  A record's shard depends
on nothing but its key and the list of shards, so adding a shard moves only the
records that the new shard wins.

Rows of a shard are numbered without gaps.  The numbering works on small
buckets of keys: bucket sizes are counted first, and their running sum gives
each bucket its first number, so no task ever holds a whole shard.  Ids are
expected to be unique; equal ids share a shard and get different slots in any
order.  A null id is one more key.  Null texts have no bytes and checksum 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets that a shard's rows are numbered in.
BUCKETS = 1024
#: Bytes a record takes beside its text.
RECORD_OVERHEAD = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins ``key``; shard i wins in proportion to weights[i]."""
    bids = []
    for shard, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        # Below one, to which the largest draws would round.
        unit = F.least((draw.cast("double") + 0.5) / float(2 ** 53), F.lit(1 - 2.0 ** -53))
        bids.append(F.struct((F.lit(-float(weight)) / F.log(unit)).alias("bid"),
                             F.lit(shard).alias("shard")))
    return F.greatest(*bids)["shard"] if len(bids) > 1 else F.lit(0)


def numbered(rows: DataFrame, group: str, key: str, number: str,
             buckets: int = BUCKETS) -> DataFrame:
    """``rows`` plus ``number``: 0, 1, ... without gaps within each ``group``."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per group and bucket: bounded by the number of shards.
    first = rows.groupBy(group, "bucket").count().select(
        group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy(group, "bucket").orderBy(key)
    return (rows.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(first), [group, "bucket"])
            .withColumn(number, F.col("first") + F.col("place"))
            .drop("bucket", "first", "place"))


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                  text_col: str = "text", added_weight: float = 1.0) -> DataFrame:
    """One row per record: its size, checksum, shard, slot, and shard after growth.

    ``grown_shard`` is where the record goes when one more shard with
    ``added_weight`` joins: its present shard or the new one.
    """
    data = F.encode(F.col(text_col), "UTF-8")
    key = F.col("id")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(data), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).cast("long").alias("text_crc32"))
    rows = rows.withColumn("shard", rendezvous_shard(key, weights)).withColumn(
        "grown_shard", rendezvous_shard(key, [*weights, added_weight]))
    return numbered(rows, "shard", "id", "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float],
                 id_col: str = "doc_id") -> None:
    """Store ``docs`` as Parquet with one folder ``shard=N`` per shard."""
    docs.withColumn("shard", rendezvous_shard(F.col(id_col), weights)).write.partitionBy(
        "shard").parquet(path)
