"""Catalog cleaning, code parts, batches and survey row validation."""

from geotally.operators import quality
from geotally.plans import harvest

CAT = "variable string, label string"
# Invented catalog rows: a repeat, a '#N/A' label, trailing spaces and blanks.
ROWS = [("B05001_001E", "Citizenship "), ("B05003A_023E", "#N/A"), ("B05001_001E", "Citizenship"),
        (" X1 ", None), ("", "empty"), ("B05003A_023E", "Race A")]


def test_validation_reasons_in_order(spark):
    states = spark.createDataFrame([("07", "Alder", "AL")],
                                   "state_fips string, state_name string, state_abbr string")
    cols = ("year int, state_fips string, state_name string, county_fips string, "
            "county_name string, geo_id string, state string, county string, "
            "county_subdivision string, b05001_001e string")
    rows = [(2020, "7", "Alder", "1", "c", "G", "07", "001", "00001", "12.0"),
            (2020, "07", "Alder", "1", "c", None, None, None, None, "NA"),
            (2020, "08", "Alder", "1", "c", "G", "08", "001", "00001", "1"),
            (2020, "07", "Alter", "1", "c", "G", "07", "001", "00001", "1"),
            (2009, "07", "Alder", "1", "c", "G", "07", "001", "00001", "1"),
            (2020, "07", "Alder", "1", "c", "G", "07", "001", "00001", "1,5"),
            (2020, "07", "Alder", "1", "c", "G", "07", "001", "00001", "  ")]
    out = [r["reason"] for r in quality.survey_validation(
        spark.createDataFrame(rows, cols), states).collect()]
    assert out == [None, "placeholder", "unknown_state", "unknown_state", "bad_year",
                   "bad_value", None]


def test_validation_stores_valid_and_failing_rows_apart(spark, medium, scratch):
    report = harvest.survey_validate_quarantine(spark, medium, f"{scratch}/checked")
    valid = spark.read.parquet(f"{scratch}/checked/table=survey")
    failing = spark.read.parquet(f"{scratch}/checked/table=quarantine")
    assert valid.count() == report.where("reason is null").count() > 0
    assert failing.where("reason is not null").count() == failing.count() > 0
    assert valid.count() + failing.count() == report.count()
