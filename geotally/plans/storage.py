"""Jobs that store the survey table and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.outputs import run_folder
from geotally.plans.sqlparts import EXTRACT_B_ESTIMATES, SURVEY_KEYS
from geotally.sources import tables


def sink_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the current extract as Parquet partitioned by year; read it back."""
    df = tables.read_table(spark, folder, "extract_b")
    target = run_folder(spark, "sink_parquet", out)
    tables.sink_parquet(df, target)
    return spark.read.parquet(target).select(*df.columns)


def sink_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the current extract as CSV with a header; read it back as text."""
    df = tables.read_table(spark, folder, "extract_b")
    target = run_folder(spark, "sink_csv", out)
    tables.sink_csv(df, target)
    return tables.scan_survey_csv(spark, target)


_ORDER = SURVEY_KEYS[:5] + EXTRACT_B_ESTIMATES + SURVEY_KEYS[5:]

SINK_PARQUET_SQL = f"SELECT {', '.join(_ORDER)} FROM extract_b"
SINK_CSV_SQL = ("SELECT CAST(year AS VARCHAR) AS year, "
                + ", ".join(_ORDER[1:]) + " FROM extract_b")

__all__ = ["SINK_CSV_SQL", "SINK_PARQUET_SQL", "sink_csv", "sink_parquet"]
