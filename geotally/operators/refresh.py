"""State totals kept current while deliveries replace single survey years.

Totals are stored by year.  A delivery brings whole years: its totals replace those of
every year that it holds, and no other year is read or written.  A ledger records each
delivery by a fingerprint of its rows, so loading one again changes nothing, whatever
name it comes under.  A run that stops halfway is repaired by loading the delivery again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.values import sum_total
from geotally.operators.joins import checkpointed_count

LEDGER = "delivery int, rows long, row_sum decimal(38,0), row_mix long, loaded_at timestamp"


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    # An empty ledger makes the table readable before the first delivery.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(f"{store}/ledger")
    return spark.read.schema(LEDGER).parquet(f"{store}/ledger")


def load_delivery(spark: SparkSession, store: str, delivery: int, rows: DataFrame,
                  variables: Sequence[str]) -> bool:
    """Bring the totals at ``store`` up to date with survey ``rows``; False if known already."""
    row_hash = F.xxhash64(*rows.columns)
    # One pass gives the totals and, for each of them, a share of the fingerprint.
    totals, count = checkpointed_count(rows.groupBy("year", "state_name").agg(
        *[sum_total(v).alias(f"{v}_total") for v in variables], F.count(F.lit(1)).alias("rows"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("row_sum"), F.bit_xor(row_hash).alias("row_mix")))
    if not count:
        return False
    mark = totals.agg(F.sum("rows").alias("rows"), F.sum("row_sum").cast("decimal(38,0)").alias("row_sum"),
                      F.bit_xor("row_mix").alias("row_mix"))
    if not mark.join(_ledger(spark, store), mark.columns, "left_semi").isEmpty():
        return False
    (totals.select("year", "state_name", F.lit(delivery).alias("delivery"), *[f"{v}_total" for v in variables])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year")
     .parquet(f"{store}/totals"))
    mark.select(F.lit(delivery).alias("delivery"), *mark.columns, F.current_timestamp().alias("loaded_at")).write.mode(
        "append").parquet(f"{store}/ledger")
    return True


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored totals: year, state_name, delivery and one total per variable."""
    found = spark.read.parquet(f"{store}/totals")
    return found.select("year", *[c for c in found.columns if c != "year"])
