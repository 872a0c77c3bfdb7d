"""Tables that are kept between runs: published versions, refreshed totals and sketches."""

import os

import pytest
from pyspark.sql import functions as F

from geotally import outputs
from geotally.operators import refresh


def test_a_broken_write_leaves_the_previous_version(spark, scratch):
    path = f"{scratch}/table"
    outputs.publish(spark.range(3), path)
    broken = spark.range(1000).repartition(8).select(F.when(F.col("id") == 700, F.raise_error(F.lit("made to fail")))
                                                     .otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        outputs.publish(broken, path)
    assert outputs.published(spark, path).count() == 3
    assert outputs.publish(spark.range(5), path).count() == outputs.published(spark, path).count() == 5


def survey(spark, rows):
    return spark.createDataFrame(rows, "year int, state_name string, v string")


def test_only_delivered_years_change(spark, scratch):
    store = f"{scratch}/store"
    old = survey(spark, [(2020, "A", "1"), (2020, "B", "2"), (2021, "A", "3.5"), (2021, "A", "NA")])
    new = survey(spark, [(2021, "B", "7"), (2022, "A", None)])
    assert refresh.load_delivery(spark, store, 1, old, ["v"])
    untouched = sorted(os.listdir(f"{store}/totals/year=2020"))
    assert refresh.load_delivery(spark, store, 2, new, ["v"])
    assert not refresh.load_delivery(spark, store, 3, new.repartition(3), ["v"])
    assert not refresh.load_delivery(spark, store, 4, new.limit(0), ["v"])
    got = {(r.year, r.state_name, r.delivery, None if r.v_total is None else float(r.v_total))
           for r in refresh.stored_totals(spark, store).collect()}
    assert got == {(2020, "A", 1, 1.0), (2020, "B", 1, 2.0), (2021, "B", 2, 7.0), (2022, "A", 2, None)}
    assert sorted(os.listdir(f"{store}/totals/year=2020")) == untouched
    # A repeated row is another delivery.
    assert refresh.load_delivery(spark, store, 5, new.union(new), ["v"])
