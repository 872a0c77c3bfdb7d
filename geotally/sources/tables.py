"""Table access.

Stored tables are Parquet (``<folder>/<name>.parquet``), which gives column
pruning, predicate pushdown and vectorised reads.  Raw survey extracts and
yearbook crosstabs also arrive as CSV; those readers keep every column as
text, exactly as written, and the typing happens once in
:mod:`geotally.functions.values`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions.values import FIPS_WIDTHS, fips_normal, typed_value

#: The five keys the harvest stamps on every survey row.
HARVEST_KEYS = ["year", "state_fips", "state_name", "county_fips", "county_name"]
#: The four keys that come with each answer of the survey web API.
ANSWER_KEYS = ["geo_id", "state", "county", "county_subdivision"]
#: All nine geography keys of a survey row.
SURVEY_KEYS = HARVEST_KEYS + ANSWER_KEYS


#: Stands for an unquoted empty CSV cell while parsing; such cells read as null.
NULL_MARK = "\u0000"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``folder`` (any Hadoop URI)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_survey_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read wide survey CSV extracts with every column as text.

    ``enforceSchema=False`` makes files whose header order differs fail
    instead of silently binding columns by position; read such files one by
    one and combine them with ``unionByName``.
    """
    return (spark.read
            .option("header", "true")
            .option("escape", '"')
            .option("enforceSchema", "false")
            .option("inferSchema", "false")
            # An unquoted empty cell is null, a quoted one ("") the empty text.
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .csv(path))


def scan_yearbook_csv(spark: SparkSession, path: str | Sequence[str],
                      report_id_col: str = "report_id") -> DataFrame:
    """Read yearbook crosstab CSV files as text, keeping the line order.

    Sections of a crosstab depend on row order, which a distributed read does
    not keep by itself.  Each file becomes one report: ``report_id`` is a
    hash of its path and ``line_no`` the row's position in the file.  A split
    of a file is read in order by one task, so a row's position is the rows
    of the file's earlier splits plus its position within its own split.
    Split sizes come from one aggregation and a running sum over the split
    summaries (a few rows per file), so no task ever holds a whole file.

    The files of one path (a folder or pattern) must share their header, or the read
    fails.  Files with other years go in as further paths: columns are then
    matched by name, and a year that a file lacks is null.
    """
    if not isinstance(path, str):
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [scan_yearbook_csv(spark, p, report_id_col) for p in path])
    raw = scan_survey_csv(spark, path)
    rows = raw.select("*", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_pos"))
    splits = rows.groupBy("_file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_file").orderBy("_block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_offset", F.coalesce(before, F.lit(0))).drop("_n")
    line = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return (rows.join(splits, ["_file", "_block"])
            .withColumn("line_no", line.cast("int"))
            .withColumn(report_id_col, F.xxhash64("_file"))
            .drop("_block", "_pos", "_first", "_offset"))


def scan_extract_typed(spark: SparkSession, path: str | Sequence[str],
                       keys: Sequence[str] = tuple(SURVEY_KEYS)) -> DataFrame:
    """Read a CSV extract and type it in one projection.

    ``year`` becomes an int, FIPS codes take their normal form and every other
    column becomes a decimal (``NA``, empty and other text give null).
    """
    raw = scan_survey_csv(spark, path)
    return type_extract(raw, keys)


def type_extract(raw: DataFrame, keys: Sequence[str] = tuple(SURVEY_KEYS)) -> DataFrame:
    """Typed form of a text extract: one ``select``, never a column loop."""
    exprs: list[Column] = []
    for c in raw.columns:
        if c == "year":
            exprs.append(F.trim(F.col(c)).try_cast("decimal(24,4)").try_cast("int").alias(c))
        elif c in FIPS_WIDTHS:
            exprs.append(fips_normal(c, FIPS_WIDTHS[c]).alias(c))
        elif c in keys:
            exprs.append(F.col(c))
        else:
            exprs.append(typed_value(c).alias(c))
    return raw.select(*exprs)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, quoting by doubling quotes, keeping spaces."""
    (df.write.mode(mode)
     .option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ("year",),
                 mode: str = "overwrite") -> None:
    """Write Parquet partitioned by year so year filters prune whole folders.

    Only ``year`` is a safe partition column: partition values are re-typed
    on read, so FIPS text such as '06' would come back as the integer 6.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
