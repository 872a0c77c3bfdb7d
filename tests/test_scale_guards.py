"""Guards that keep plans sound as data grows."""

from pyspark.sql import functions as F

from geotally.operators.columns import spread
from geotally.operators.joins import bounded_broadcast
from geotally.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_only_when_fewer_splits_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100, numPartitions=1)
    many = spark.range(100, numPartitions=cores * 2)
    assert spread(few).rdd.getNumPartitions() == cores
    assert spread(many) is many


def test_bounded_broadcast_checks_the_count(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 10)
        keys = spark.range(5).withColumnRenamed("id", "k")
        small = big.join(bounded_broadcast(keys, 10), "k", "left_semi")
        large = big.join(bounded_broadcast(keys, 2), "k", "left_semi")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_once_per_id_keeps_one_row_per_id(spark):
    from geotally.operators.joins import once_per_id
    # Invented rows: id 2 landed three times (identical copies).
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (2, "b")]
    df = spark.createDataFrame(rows, "id bigint, body string")
    for bound in (10, 0):
        out = sorted(tuple(r) for r in once_per_id(df, "id", bound).collect())
        assert out == [(1, "a"), (2, "b"), (3, "c")]
    unique = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, body string")
    assert once_per_id(unique, "id") is unique


def test_spread_of_a_scan_starts_no_job(spark, small):
    scan = read_table(spark, small, "extract_b").where("year = 2022").select("year", "state_name")
    spark.sparkContext.setJobGroup("spread", "spread a scan")
    try:
        spread(scan)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
    finally:
        spark.sparkContext.setJobGroup("", "")
