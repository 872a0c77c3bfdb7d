"""Yearbook sections, lookups and checks on an invented miniature report."""

import pytest

from geotally.operators import yearbook

YEARS = [f"y{y}" for y in range(2014, 2024)]
SCHEMA = "report_id bigint, scope string, line_no int, last_residence string, " + ", ".join(
    f"{c} string" for c in YEARS)


def row(report, line, label, *cells):
    cells = list(cells) + [None] * (10 - len(cells))
    return (report, "National", line, label, *cells)


# Invented report: places and counts are made up; the 2014 country rows sum
# to 2,540 against a stated 2,550 on purpose (published totals are rounded).
MINI = [
    row(1, 1, "REGION"),
    row(1, 2, "Total", "2,550", "3,100"),
    row(1, 3, "Northlands", "2,500", "3,040"),
    row(1, 4, "Unknown", "50", "60"),
    row(1, 5, "COUNTRY"),
    row(1, 6, "Total", "2,550", "3,100"),
    row(1, 7, "Arden", "1,700", "D"),
    row(1, 8, "Belmont, Republic", "790", "-"),
    row(1, 9, "All other places1", "0", "10"),
    row(1, 10, "Unknown", "50", "60"),
    row(1, 11, " Corvale ", "n/a", "7"),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(MINI, SCHEMA)


def test_tidy_sections_and_rows(raw):
    tidy = yearbook.yearbook_tidy(raw)
    assert tidy.count() == 9 * 10
    sections = {(r["line_no"], r["section"]) for r in tidy.collect()}
    assert (3, "REGION") in sections and (7, "COUNTRY") in sections
    arden = tidy.where("line_no = 7 and year = 2015").first()
    assert arden["raw"] == "D" and arden["persons"] is None


def test_tidy_does_not_depend_on_split(raw):
    a = sorted(map(tuple, yearbook.yearbook_tidy(raw).collect()), key=str)
    b = sorted(map(tuple, yearbook.yearbook_tidy(raw.repartition(4)).collect()), key=str)
    assert a == b


def test_resident_count_total_comes_from_region_section(raw):
    r = yearbook.resident_count(raw, 2015, "Total").collect()
    assert [(x["raw"], x["persons"]) for x in r] == [("3,100", 3100)]


def test_resident_count_unknown_place_gives_no_row(raw):
    assert yearbook.resident_count(raw, 2015, "Atlantis").count() == 0


@pytest.mark.parametrize("year,place", [(2013, "Total"), (2015, None), (2015, "")])
def test_resident_count_bad_arguments(raw, year, place):
    with pytest.raises(ValueError):
        yearbook.resident_count(raw, year, place)


def test_total_check_exposes_rounding(raw):
    r = yearbook.yearbook_total_check(raw).where("section = 'COUNTRY' and year = 2014").first()
    assert (r["stated_total"], r["parts_sum"], r["difference"], r["null_parts"]) == (
        2550, 2540, 10, 1)


def test_top_countries_skip_totals_and_other(raw):
    r = yearbook.yearbook_top_countries(raw, 2).where("year = 2014").collect()
    assert [(x["rank"], x["place"]) for x in r] == [(1, "Arden"), (2, "Belmont, Republic")]


def test_share_of_total(raw):
    r = yearbook.yearbook_share_of_total(raw).where("line_no = 3 and year = 2014").first()
    assert r["total"] == 2550 and abs(r["share"] - 2500 / 2550) < 1e-12


def test_findings(raw):
    found = {(r["line_no"], r["column"], r["issue"]) for r in yearbook.yearbook_findings(raw).collect()}
    assert (9, "label", "footnote") in found
    assert (11, "label", "label_spaces") in found
    assert (11, "y2014", "unparsable") in found
    assert (7, "y2015", "withheld") in found
    assert not any(line in (1, 5) and col != "label" for line, col, _ in found)


def test_profile(raw):
    r = yearbook.profile_yearbook(raw).first()
    assert (r["lines"], r["region_rows"], r["country_rows"]) == (11, 3, 6)
    assert (r["zero_cells"], r["withheld_cells"]) == (1, 1)


def test_batch_and_compare(raw):
    b = yearbook.resident_count_batch(raw, ["Unknown", "Arden"], [2014]).collect()
    assert {(x["place"], x["persons"]) for x in b} == {("Unknown", 50), ("Arden", 1700)}
    c = yearbook.yearbook_compare_years(raw, ["Arden"], [2014, 2015]).collect()
    assert {(x["place"], x["2014"], x["2015"]) for x in c} == {
        ("Arden", 1700, None), ("Total", 2550, 3100)}
