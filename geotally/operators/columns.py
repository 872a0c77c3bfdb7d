"""Column roles of a survey extract, read from its schema (never its rows)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.sources.tables import SURVEY_KEYS

ESTIMATE_NAME = re.compile(r"_[0-9]{3}e$", re.IGNORECASE)
MARGIN_NAME = re.compile(r"_[0-9]{3}m$", re.IGNORECASE)


def variable_columns(df: DataFrame) -> list[str]:
    """Every column that is not one of the nine geography keys, in order."""
    return [c for c in df.columns if c not in SURVEY_KEYS]


def estimate_columns(df: DataFrame) -> list[str]:
    """Variable columns whose name ends in 'e' (estimates), in order."""
    return [c for c in variable_columns(df) if c.lower().endswith("e")]


def melt(df: DataFrame, keep: list[str], columns: list[str],
         value: callable = None, name: str = "variable",
         value_name: str = "value") -> DataFrame:
    """Wide → long: one row per input row and column, as (keep..., name, value).

    A generator (``inline`` over an array of structs) runs inside the scan's
    pipeline, so the long form is never materialised before aggregation.
    The raw cells are melted first and ``value`` (e.g. a typed view) is
    applied once to the long column: one small expression instead of one per
    column, which keeps wide tables inside whole-stage code generation.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value_name))
                      for c in columns])
    long = df.select(*keep, F.inline(pairs))
    if value is not None:
        long = long.withColumn(value_name, value(value_name))
    return long


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer tasks.

    A scan makes one task per file split; a small table in one Parquet row
    group is one task however many cores there are.  Before CPU-heavy work
    on every cell, such input is redistributed round-robin.  Large inputs
    already have far more splits than cores and pass through unchanged.
    ``df`` must be a plain scan: counting the tasks of a join or aggregation
    would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
