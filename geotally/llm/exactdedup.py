"""Exact duplicates, found with a Bloom filter of repeated text hashes.

Most documents are unique, so most rows need no shuffle.  A first pass sets a
filter bit wherever at least two rows fall on the same position; a second pass
tests every row against it.  Rows that miss a bit cannot have a copy and pass
straight through.  Only the possibly repeated rows are grouped by the SHA-256
of their text, which settles false alarms of the filter.

Texts are equal when they are identical after lower-casing A-Z; a null text is
an empty one.  Of equal texts the row with the largest id stays.  Ids are
expected to be unique: when the kept id occurs in several equal rows,
``mark_copies`` marks all of them as kept and ``drop_copies`` leaves one.
A null id loses against any other id.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.shared import ascii_lower, stored, text_of

#: Size of the filter, fixed whatever the size of the corpus: 2**27 bits are
#: 16 MB, the most that is broadcast.  A fuller filter lets more unique rows
#: into the shuffle but changes no result.
FILTER_BITS = 2 ** 27
#: Bits in one row of the filter table, as Spark's bitmap functions cut them.
BLOCK_BITS = 32768
#: Parts that the rows of one group of copies are spread over.
GROUP_PARTS = 100


def _positions(text_hash: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The filter block of a hash and its two bits in that block."""
    again = F.xxhash64(text_hash)
    return (F.pmod(text_hash, F.lit(blocks)), F.pmod(again, F.lit(BLOCK_BITS)),
            F.pmod(F.shiftrightunsigned(again, 32), F.lit(BLOCK_BITS)))


def repeated_filter(hashes: DataFrame, blocks: int) -> DataFrame:
    """Filter rows (block, bits): set bits are positions that two or more rows share."""
    block, first, second = _positions(F.col("text_hash"), blocks)
    shared = (hashes.select(block.alias("block"), F.explode(F.array(first, second)).alias("bit"))
              .groupBy("block", "bit").count().where("count > 1"))
    return shared.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def _bit(bits: Column, position: Column) -> Column:
    byte = F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, F.pmod(position, F.lit(8)).cast("int")) == 1


def flag_repeated(rows: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` (with ``text_hash``) plus ``maybe_repeated`` from the Bloom filter."""
    blocks = max(1, filter_bits // BLOCK_BITS)
    block, first, second = _positions(F.col("text_hash"), blocks)
    bloom = F.broadcast(repeated_filter(rows.select("text_hash"), blocks))
    hit = _bit(F.col("bits"), first) & _bit(F.col("bits"), second)
    return (rows.withColumn("block", block).join(bloom, "block", "left")
            .withColumn("maybe_repeated", F.coalesce(hit, F.lit(False)))
            .drop("block", "bits"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256."""
    normal = ascii_lower(text_of(text_col))
    flagged = flag_repeated(
        docs.select(F.col(id_col).alias("id"), normal.alias("normal"))
        .withColumn("text_hash", F.xxhash64("normal")), filter_bits)
    # Stored without the texts, which are then read no more.
    rows = stored(flagged.select("id", F.sha2("normal", 256).alias("sha"), "maybe_repeated"),
                  "exact_dedup")
    unique = rows.where(~F.col("maybe_repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    candidates = rows.where("maybe_repeated").select(
        "id", "sha", F.pmod(F.xxhash64("id"), F.lit(GROUP_PARTS)).alias("part"))
    # Each part of a group learns the whole group's figures from one row per part.
    whole = Window.partitionBy("sha")
    groups = (candidates.groupBy("sha", "part").agg(F.max("id").alias("top"), F.count(F.lit(1)).alias("n"))
              .select("sha", "part", F.max("top").over(whole).alias("keep_id"),
                      F.sum("n").over(whole).alias("group_size")))
    grouped = candidates.join(groups, ["sha", "part"]).select("id", "keep_id", "group_size", "sha")
    return unique.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_bits: int = FILTER_BITS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    normal = ascii_lower(text_of(text_col))
    flagged = flag_repeated(
        docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), normal.alias("normal"))
        .withColumn("text_hash", F.xxhash64("normal")), filter_bits)
    candidates = flagged.where("maybe_repeated").select(
        "row", "id", F.sha2("normal", 256).alias("sha"))
    keep = candidates.groupBy("sha").agg(F.max("id").alias("id"))
    # Joined on hash and id, so a large group of copies is spread over all tasks.
    same = candidates["sha"].eqNullSafe(keep["sha"]) & candidates["id"].eqNullSafe(keep["id"])
    stay = candidates.join(keep, same, "left_semi").dropDuplicates(["sha", "id"])
    return flagged.where(~F.col("maybe_repeated")).select("row.*").unionByName(
        stay.select("row.*"))
