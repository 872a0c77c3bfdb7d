"""Plan shape: pushed filters, narrow scans and JVM-only jobs."""

import pytest

from geotally.__main__ import jobs

#: Jobs that do matrix arithmetic in tasks or fit a model.
PYTHON_JOBS = {"redundant_variables", "county_types"}
#: Jobs that write tables or run streams when called.
SIDE_EFFECT_JOBS = {"merge_stored_extracts", "distinct_places_by_span", "survey_validate_quarantine",
                    "yearbook_validate", "sink_csv", "sink_parquet", "landing_progress_by_hour",
                    "harvest_completion_stream"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_narrow_and_filtered(spark, medium):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(jobs()["aggregate_by_geography"](spark, medium))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(year,2022)" in plan and "StringContains(county_name,County)" in plan
    read = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
    fields = [f.split(":")[0] for f in read[:read.index(">")].split(",")]
    assert fields == ["year", "state_name", "county_name", "b05001_001e", "b05001_006e"]


@pytest.mark.parametrize("name", sorted(set(jobs()) - PYTHON_JOBS - SIDE_EFFECT_JOBS))
def test_no_python_in_plan(spark, medium, name):
    plan = _plan(jobs()[name](spark, medium))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_stored_extracts_merge_without_a_shuffle(spark, medium):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs()["merge_stored_extracts"](spark, medium))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
