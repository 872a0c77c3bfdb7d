"""Indicator jobs on invented survey rows."""

from decimal import Decimal

import pytest

from geotally.operators import indicators

SCHEMA = ("year int, state_name string, county_name string, b05001_001e string, "
          "b05001_006e string, b05003a_001e string, b05003a_023e string, "
          "b05003b_001e string")

# Invented states and counts; 2012 is missing for Alder on purpose.
ROWS = [
    (2010, "Alder", "A County, Alder", "100", "10", "5", "1", "2"),
    (2011, "Alder", "A County, Alder", "110", "12", "5", "NA", "2"),
    (2013, "Alder", "A County, Alder", "130", "0", "5", "2", "2"),
    (2010, "Birch", "B County, Birch", "200", "20", "NA", "NA", "NA"),
    (2011, "Birch", "B County, Birch", "0", "NA", "1", "1", "1"),
    (2011, "Birch", "C County, Birch", "NA", "NA", "1", "1", "1"),
]


@pytest.fixture()
def survey(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_year_over_year_does_not_bridge_gaps(survey):
    r = {(x["state_name"], x["variable"], x["year"]): x
         for x in indicators.year_over_year_change(survey).collect()}
    a11 = r[("Alder", "b05001_001e", 2011)]
    assert (a11["previous"], a11["change"]) == (Decimal("100"), Decimal("10"))
    assert abs(a11["ratio"] - 0.1) < 1e-12
    assert r[("Alder", "b05001_001e", 2013)]["previous"] is None


def test_share_of_nation_sums_to_one(survey):
    rows = indicators.state_share_of_nation(survey, "b05001_001e").where("year = 2010").collect()
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-12
    assert {r["nation_total"] for r in rows} == {Decimal("300")}


def test_noncitizen_share_null_on_zero_population(survey):
    r = {(x["year"], x["state_name"]): x
         for x in indicators.noncitizen_share_by_state(survey).collect()}
    assert r[(2011, "Birch")]["population"] == Decimal("0")
    assert r[(2011, "Birch")]["share"] is None
    assert r[(2011, "Birch")]["noncitizens"] is None


def test_growth_ranking_leaves_out_missing_years(survey):
    r = indicators.state_growth_ranking(survey, "b05001_001e", 2010, 2011).collect()
    assert [(x["state_name"], x["change"], x["rank"]) for x in r] == [
        ("Alder", Decimal("10"), 1), ("Birch", Decimal("-200"), 2)]


def test_pivot_has_every_year_column(survey):
    out = indicators.state_year_pivot(survey, "b05001_001e")
    assert out.columns == ["state_name"] + [str(y) for y in range(2010, 2023)]
    alder = out.where("state_name = 'Alder'").first()
    assert alder["2012"] is None and alder["2013"] == Decimal("130")


def test_race_groups(survey):
    r = {(x["year"], x["state_name"], x["race_group"]): (x["line_001"], x["line_023"])
         for x in indicators.race_iteration_totals(survey).collect()}
    assert r[(2011, "Alder", "A")] == (Decimal("5"), None)
    assert r[(2011, "Alder", "B")] == (Decimal("2"), None)  # no _023e column for group B


def test_top_counties_rank_ties_by_name(spark):
    rows = [(2022, "Alder", f"{c} County, Alder", "1", str(v), "1", "1", "1")
            for c, v in [("Oak", 5), ("Ash", 5), ("Elm", 9), ("Fir", 1)]]
    out = indicators.top_counties_by_variable(spark.createDataFrame(rows, SCHEMA), 2022,
                                              "b05001_006e", 3).collect()
    assert [(x["rank"], x["county_name"]) for x in out] == [
        (1, "Elm County, Alder"), (2, "Ash County, Alder"), (3, "Oak County, Alder")]


def test_margin_of_error_rules(spark):
    # Invented older-extract rows: a sentinel margin and a missing margin.
    rows = [(2020, "Alder", "3", "4.0"), (2020, "Alder", "1", "-222222222.0"),
            (2020, "Alder", "2", None), (2020, "Alder", None, "12.0")]
    df = spark.createDataFrame(rows, "year int, state_name string, b01_001e string, "
                                     "b01_001m string")
    r = indicators.aggregate_margin_of_error(df).first()
    assert r["estimate"] == Decimal("6")
    assert abs(r["margin"] - (4.0 ** 2 + 12.0 ** 2) ** 0.5) < 1e-12
    assert r["unknown_margins"] == 2
