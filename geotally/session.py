"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job in this package relies on.  AQE coalesces the small
#: post-aggregation shuffles and splits skewed join partitions at runtime;
#: UTC keeps hourly windows on clock hours.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "geotally",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the package defaults applied.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB) and let
    AQE coalesce what turns out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and job outputs.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder (there the machine-local
    disk *is* the whole cluster); any other session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured.rstrip("/") + "/rdd")
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) that every executor can reach")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="geotally-checkpoints-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
        _LOCAL_ROOTS[key] = folder
    return _LOCAL_ROOTS[key]


_LOCAL_ROOTS: dict[str, str] = {}
