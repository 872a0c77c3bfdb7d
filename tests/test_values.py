"""Typed values, FIPS normal form and yearbook cells on invented rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from geotally.functions.values import fips_normal, is_number, persons, sum_total, typed_value


def test_typed_value_forms(spark):
    df = spark.createDataFrame([("12",), ("12.0",), (" 7 ",), ("NA",), ("",), (None,),
                                ("1e5",), ("abc",), ("-666666666",)], "v string")
    got = [r[0] for r in df.select(typed_value("v")).collect()]
    assert got == [Decimal("12"), Decimal("12"), Decimal("7"), None, None, None, None, None,
                   Decimal("-666666666")]


def test_sum_of_mixed_forms_is_24(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("NA",), ("",)], "v string")
    assert df.agg(sum_total("v")).first()[0] == Decimal("24")


def test_sum_is_exact_for_fractions(spark):
    df = spark.createDataFrame([("30.5",), ("41.25",)], "v string")
    assert df.agg(sum_total("v")).first()[0] == Decimal("71.75")


def test_sum_of_nothing_is_null(spark):
    df = spark.createDataFrame([("NA",), (None,)], "v string")
    assert df.agg(sum_total("v")).first()[0] is None


def test_fips_normal_form(spark):
    df = spark.createDataFrame([("6",), ("6.0",), ("06",), ("123",), (None,), ("x1",)],
                               "c string")
    got = [r[0] for r in df.select(fips_normal("c", 2)).collect()]
    assert got == ["06", "06", "06", "123", None, "x1"]


def test_is_number(spark):
    df = spark.createDataFrame([("-1.5",), ("+2",), ("1.",), ("NA",)], "c string")
    assert [r[0] for r in df.select(is_number("c")).collect()] == [True, True, False, False]


def test_yearbook_persons(spark):
    df = spark.createDataFrame([("1,234",), (" 80 ",), ("-",), ("D",), ("",), (None,),
                                ("12,34",), ("99,999,999,999,999,999,999",)], "c string")
    got = [r[0] for r in df.select(persons("c")).collect()]
    assert got == [1234, 80, 0, None, None, None, None, None]


def test_typed_value_stays_in_codegen(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("v"))
    plan = df.agg(sum_total("v"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
