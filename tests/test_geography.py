"""Totals at national, state and county level on invented survey rows."""

from decimal import Decimal

import pytest

from geotally.operators import geography

SCHEMA = ("year int, state_name string, county_name string, b05001_001e string, "
          "b05001_006e string, county_subdivision string")

# Invented places: two states, counties whose names overlap as substrings.
ROWS = [
    (2022, "Alder", "Lake County, Alder", "100", "10", "00001"),
    (2022, "Alder", "Lake County, Alder", "50.0", "NA", "00002"),
    (2022, "Alder", "Salt Lake County, Alder", "30", "3", "00001"),
    (2022, "Alder", "Pine 100% County, Alder", "7", "1", "00001"),
    (2022, "Birch", "Lake County, Birch", "1000", "100", "00001"),
    (2021, "Alder", "Lake County, Alder", "999", "99", "00001"),
]


@pytest.fixture()
def survey(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_national(survey):
    r = geography.aggregate_by_geography(survey, 2022).collect()
    assert len(r) == 1 and r[0]["county_name"] is None
    assert r[0]["b05001_001e_total"] == Decimal("1187")
    assert r[0]["b05001_006e_total"] == Decimal("114")


def test_state_level(survey):
    r = geography.aggregate_by_geography(survey, 2022, "Alder").collect()
    assert r[0]["b05001_001e_total"] == Decimal("187")


def test_unknown_state_gives_null_row(survey):
    r = geography.aggregate_by_geography(survey, 2022, "Nowhere").collect()
    assert len(r) == 1 and r[0]["b05001_001e_total"] is None


def test_county_first_by_name_and_all_matches(survey):
    r = geography.aggregate_by_geography(survey, 2022, "Alder", "Lake County").collect()
    assert [x["county_name"] for x in r] == ["Lake County, Alder"]
    assert r[0]["b05001_001e_total"] == Decimal("150")
    allm = geography.aggregate_by_geography(survey, 2022, "Alder", "Lake County",
                                            all_matches=True).collect()
    assert sorted(x["county_name"] for x in allm) == ["Lake County, Alder",
                                                     "Salt Lake County, Alder"]


def test_county_text_is_literal(survey):
    r = geography.aggregate_by_geography(survey, 2022, "Alder", "100%").collect()
    assert [x["county_name"] for x in r] == ["Pine 100% County, Alder"]
    assert geography.aggregate_by_geography(survey, 2022, "Alder", "L.ke").count() == 0


def test_unknown_county_gives_no_row(survey):
    assert geography.aggregate_by_geography(survey, 2022, "Alder", "Oak").count() == 0


@pytest.mark.parametrize("kwargs", [
    {"county": "Lake"},
    {"variables": []},
    {"variables": ["b99999_001e"]},
])
def test_bad_arguments_raise(survey, kwargs):
    with pytest.raises(ValueError):
        geography.aggregate_by_geography(survey, 2022, **kwargs)


def test_totals_long(survey):
    r = geography.totals_long(survey, 2022, "Alder").collect()
    assert [(x["variable"], x["total"]) for x in r] == [
        ("b05001_001e", Decimal("187")), ("b05001_006e", Decimal("14"))]


def test_rollup_levels_add_up(survey):
    rows = geography.geography_rollup(survey).collect()
    by = {(r["level"], r["year"], r["state_name"], r["county_name"]): r["b05001_001e_total"]
          for r in rows}
    assert by[("nation", 2022, None, None)] == Decimal("1187")
    states = [v for (lvl, y, s, c), v in by.items() if lvl == "state" and y == 2022]
    assert sum(states) == by[("nation", 2022, None, None)]
    alder = [v for (lvl, y, s, c), v in by.items()
             if lvl == "county" and y == 2022 and s == "Alder"]
    assert sum(alder) == by[("state", 2022, "Alder", None)]


def test_rollup_of_empty_input_is_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert geography.geography_rollup(empty).count() == 0


def test_county_search_counts(survey):
    r = {x["county_name"]: (x["rows"], x["subdivisions"])
         for x in geography.county_name_search(survey, 2022, "Alder", "Lake").collect()}
    assert r == {"Lake County, Alder": (2, 2), "Salt Lake County, Alder": (1, 1)}


def test_results_do_not_depend_on_partitioning(survey):
    a = geography.geography_rollup(survey).collect()
    b = geography.geography_rollup(survey.repartition(5)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
