"""Boilerplate lines, found by the number of distinct sites they spread over.

Every line is hashed, and a HyperLogLog sketch per hash collects the sites it
occurs on; sketches merge before and after the shuffle, so a line on millions of
pages costs one small sketch per task.  Lines whose estimate is near the threshold
get an exact distinct count.  Lines on ``min_sites`` or more sites are boilerplate
and leave every document.

Lines are compared without surrounding white space; blank lines always stay.
Null sites count as one site of their own.  Null texts stay null and have no
lines.  Repeated rows are cleaned alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.shared import let, stored, text_of

MIN_SITES = 5
#: Sketches have 2**10 registers, a standard error of about 3 %.
SKETCH_LG = 10
#: Estimates within this share of the threshold (over four standard errors) are
#: counted exactly.
NEAR = 0.15
#: Parts that the copies of a frequent line are spread over.
LINE_PARTS = 8
#: All white space that can surround a line, such as the carriage return of CRLF texts.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _bare(line: Column) -> Column:
    """A line as it is compared: without surrounding white space."""
    return F.trim(line, F.lit(WHITE))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def spread_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                 min_sites: int = MIN_SITES) -> DataFrame:
    """(line_hash, sites) of all lines on ``min_sites`` or more sites."""
    lines = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(site_col).cast("string")), F.lit("")).alias("site"),
        F.explode(_lines(text_of(text_col))).alias("line"))
    hashed = lines.select("site", _bare(F.col("line")).alias("line")).where("line != ''").select(
        "site", F.xxhash64("line").alias("line_hash"))
    # At least one site either way, so that small thresholds have a band too.
    margin = max(1.0, NEAR * min_sites)
    estimates = stored(hashed.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LG)).alias("sites"))
        .where(F.col("sites") >= min_sites - margin), "line_dedup")
    clear = estimates.where(F.col("sites") > min_sites + margin)
    near = estimates.where(F.col("sites") <= min_sites + margin)
    exact = (_among(hashed, near, "site").distinct()
             .groupBy("line_hash").agg(F.count(F.lit(1)).alias("sites"))
             .where(F.col("sites") >= min_sites))
    return clear.unionByName(exact)


def _among(lines: DataFrame, chosen: DataFrame, spread_by: str) -> DataFrame:
    """The rows of ``lines`` whose hash is in ``chosen``.

    Chosen lines are few and stored, so Spark sends them to the lines where their size
    allows.  Where it does not, the copies of a frequent line meet in several tasks.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(LINE_PARTS)).cast("int")
    parts = chosen.select("line_hash", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))).alias("part"))
    return lines.withColumn("part", part).join(parts, ["line_hash", "part"], "left_semi").drop("part")


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: id, text without boilerplate lines, and lines dropped."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    spread = stored(spread_lines(docs, text_col, site_col, min_sites).select("line_hash"), "line_dedup")
    lines = (texts.select("id", "text_hash", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
             .select("id", "text_hash", "at", F.xxhash64(_bare(F.col("line"))).alias("line_hash")))
    found = (_among(lines, spread, "text_hash")
             .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("at")).alias("dropped")))
    found = found.withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return texts.join(found, same, "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            _without(F.col("text"), F.col("dropped"))).alias("text"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("lines_dropped"))


def _without(text: Column, dropped: Column) -> Column:
    """``text`` less the lines at the sorted places ``dropped``, joined from the runs between."""
    def runs(lines: Column, edges: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(edges) - 1), lambda i: F.slice(
            lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1)))

    return F.array_join(let(_lines(text), lambda lines: let(
        F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines))),
        lambda edges: runs(lines, edges))), "\n")
