"""The command-line runner finds plan jobs and writes their results."""

from geotally.__main__ import jobs, main


def test_lists_every_plan_job():
    found = jobs()
    assert {"aggregate_by_geography", "yearbook_tidy", "harvest_error_report",
            "landing_progress_by_hour"} <= set(found)


def test_runs_a_job_with_parameters(spark, medium, scratch):
    out = f"{scratch}/out"
    assert main(["county_name_search", medium, "--out", out, "--set", "year=2022",
                 "--set", "state_name=Larkspur", "--set", "text=Zanwood"]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all("Zanwood" in r["county_name"] for r in rows)
