"""Loading delivered CSV files without silent damage.

Spark's CSV reader drops surplus cells, fills missing ones with nulls and, unless it gives
up splitting files, cuts a record at a line break inside a quoted cell.  Here files are
read as lines, in parallel splits.  A line lies inside a quoted cell when an odd number of
quotes stands before it in its file; such lines are put back together into records.  A
record with as many cells as the header is loaded, any other is kept word for word.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOADED, SURPLUS, SHORT = "loaded", "surplus", "short"


def _records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """(file, first, record) of every record, header lines with ``first`` true."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"))
    # A split is read in order by one task and is bounded in size, as are these windows.
    inside = Window.partitionBy("file", "block").orderBy("pos")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("odd", F.pmod(F.coalesce(F.sum(quotes).over(earlier), F.lit(0)), F.lit(2)) == 1)
    # Where the last record of a split begins depends on whether the split itself begins
    # inside a cell; both answers are noted, and the splits before it say which holds.
    begin = lambda odd: F.max(F.when(F.col("odd") == odd, F.col("pos")))
    splits = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"), begin(False).alias("begin_out"),
                                                begin(True).alias("begin_in"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.pmod(F.coalesce(F.sum("quotes").over(before), F.lit(0)), F.lit(2)) == 1
    splits = (splits.withColumn("cut", cut)
              .withColumn("begin", F.struct("block", F.when(F.col("cut"), F.col("begin_in"))
                                            .otherwise(F.col("begin_out")).alias("pos")))
              .withColumn("begin", F.when(F.col("begin.pos").isNotNull(), F.col("begin")))
              .select("file", "block", "cut", F.last("begin", ignorenulls=True).over(before).alias("carried")))
    starts = F.col("odd") == F.col("cut")
    own = F.last(F.when(starts, F.struct("block", "pos")), ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.join(splits, ["file", "block"]).withColumn("start", F.coalesce(own, F.col("carried")))
    top = F.row_number().over(inside) == 1
    lines = lines.withColumn("first", (F.col("block") == 0) & top)
    # Most records are one line; only the others are grouped.
    alone = F.lead("start").over(inside)
    lines = lines.withColumn("alone", starts & alone.isNotNull() & (alone != F.col("start")))
    joined = F.array_join(F.array_sort(F.collect_list(F.struct("block", "pos", "value")))["value"], "\n")
    return lines.where("alone").select("file", "first", F.col("value").alias("record")).unionByName(
        lines.where("NOT alone").groupBy("file", "start").agg(
            F.max("first").alias("first"), joined.alias("record")).drop("start"))


def _cells(record: Column) -> Column:
    """Number of cells: commas outside of quotes, and one."""
    bare = F.regexp_replace(record, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def load_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per record: the header's columns as text, ``verdict``, ``record`` and ``file``.

    ``verdict`` is 'loaded', or 'surplus' or 'short' for a record with more or fewer cells
    than the header; such a record has its exact text in ``record`` and no columns.  Empty
    cells are null.  Every file begins with the same header, or the load fails.
    """
    records = _records(spark, path).withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    headers = records.where("first").select("record").distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError("files without a header" if not headers else "files with different headers")
    columns = next(csv.reader([headers[0]["record"]]))
    cells = _cells(F.col("record"))
    verdict = F.when(cells > len(columns), SURPLUS).when(cells < len(columns), SHORT).otherwise(LOADED)
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    parsed = F.from_csv(F.when(F.col("verdict") == LOADED, F.col("record")), schema,
                        {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
    return (records.where("NOT first").withColumn("verdict", verdict).withColumn("cells", parsed)
            .select("cells.*", "verdict", F.when(F.col("verdict") != LOADED, F.col("record")).alias("record"), "file"))


def load_with_quarantine(spark: SparkSession, path: str | Sequence[str], out: str) -> DataFrame:
    """Load CSV files into ``<out>/survey`` and broken records into ``<out>/quarantine``.

    Returns all records as :func:`load_csv` gives them, read back from the two tables.
    """
    # One pass over the files writes both.
    records = load_csv(spark, path)
    records.withColumn("table", F.when(F.col("verdict") == LOADED, "survey").otherwise("quarantine")).write.partitionBy(
        "table").parquet(out)
    return spark.read.parquet(out).select(*records.columns)
