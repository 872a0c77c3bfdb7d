"""Where jobs that write tables put them.

Job outputs go under the session's shared checkpoint folder (see
:func:`geotally.session.checkpoint_root`) unless the caller names a folder,
each run in its own sub-folder so reruns and concurrent runs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.session import checkpoint_root


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` when given, else a fresh folder for this run of ``job``."""
    if out:
        return out.rstrip("/")
    return f"{checkpoint_root(spark)}/jobs/{job}/{uuid.uuid4().hex}"


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path``; read it back.

    The rows go to a folder of their own, and only when all are there does one more row
    in ``<path>/published`` name that folder.  A write that breaks leaves the previous
    version in place, and readers never see half a table.
    """
    version = f"version-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    entry = df.sparkSession.range(1).select(F.lit(version).alias("version"),
                                            F.current_timestamp().alias("published_at"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return published(df.sparkSession, path)


def published(spark: SparkSession, path: str) -> DataFrame:
    """The version of the table at ``path`` that was published last."""
    last = spark.read.parquet(f"{path}/published").orderBy(F.desc("published_at")).first()
    return spark.read.parquet(f"{path}/{last['version']}")
