"""Top-k per group that stays balanced when one group is very large.

A plain ``row_number`` window sends every row of a group to one task.  Here
each group is first cut into ``salts`` sub-groups (by a hash of a row
column); each sub-group keeps its own top ``k`` — a window over a slice —
and only those candidates (at most ``k × salts`` per group) meet in the
final ranking.  The result equals the plain window's for any data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    salt_by: Sequence[str], salts: int = 16,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k by ``order`` within each group of ``groups``.

    ``order`` must be a total order within a group (add a tie-breaker), so
    the ranks are the same however the group is split.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    groups = list(groups)
    salt = F.pmod(F.xxhash64(*salt_by), F.lit(salts))
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy(*groups, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = first.withColumn(rank_name, F.row_number().over(
        Window.partitionBy(*groups).orderBy(*order)).cast("int"))
    return final.where(F.col(rank_name) <= k)
