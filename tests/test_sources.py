"""CSV and Parquet round trips of the survey table."""

from decimal import Decimal

import pytest

from geotally.sources import tables


def test_csv_round_trip_keeps_text(spark, small, scratch):
    df = tables.read_table(spark, small, "extract_b").drop("year")
    tables.sink_csv(df, f"{scratch}/csv")
    back = tables.scan_survey_csv(spark, f"{scratch}/csv")
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_typed_extract(spark, scratch):
    # Made-up rows after a numeric round trip: codes lost zeros, values are floats.
    rows = [("2020", "6.0", "Alder", "3", "Lake County, Alder", "G1", "6.0", "3.0", "10.0",
             "12.0", "NA")]
    cols = ["year", "state_fips", "state_name", "county_fips", "county_name", "geo_id",
            "state", "county", "county_subdivision", "b05001_001e", "b05001_006e"]
    spark.createDataFrame(rows, cols).write.option("header", True).csv(f"{scratch}/x")
    typed = tables.scan_extract_typed(spark, f"{scratch}/x").first()
    assert (typed["year"], typed["state_fips"], typed["county_fips"],
            typed["county_subdivision"]) == (2020, "06", "003", "00010")
    assert typed["b05001_001e"] == Decimal("12") and typed["b05001_006e"] is None


def test_parquet_partitioned_by_year_prunes(spark, small, scratch):
    df = tables.read_table(spark, small, "extract_b")
    tables.sink_parquet(df, f"{scratch}/pq")
    back = spark.read.parquet(f"{scratch}/pq")
    assert back.count() == df.count()
    plan = back.where("year = 2015")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_yearbook_csv_line_order_survives_splits(spark, scratch):
    lines = ["Place,2014,2015", "REGION,,", "Total,\"2,550\",\"3,100\"", "North,\"2,500\",\"3,040\"",
             "COUNTRY,,", "Total,\"2,550\",\"3,100\"", "\"Belmont, Republic\",800,930"]
    path = f"{scratch}/yb.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(lines * 1) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32")
    try:
        df = tables.scan_yearbook_csv(spark, path)
        got = [r["Place"] for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == ["REGION", "Total", "North", "COUNTRY", "Total", "Belmont, Republic"]


def test_yearbook_files_with_other_years_keep_their_columns(spark, scratch):
    # Made-up counts: the second file starts a year later.
    for name, text in (("a", "last_residence,y2014,y2015\nTotal,14,15\n"),
                       ("b", "last_residence,y2015,y2016\nTotal,150,160\n")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    both = tables.scan_yearbook_csv(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"])
    rows = both.select("y2014", "y2015", "y2016", "line_no").collect()
    assert sorted(map(tuple, rows), key=str) == [("14", "15", None, 1), (None, "150", "160", 1)]
    with pytest.raises(Exception, match="(?i)header"):
        tables.scan_yearbook_csv(spark, f"{scratch}/*.csv").collect()
