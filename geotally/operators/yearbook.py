"""Yearbook crosstabs of persons granted permanent residence.

A report is a sectioned crosstab: a ``REGION`` marker row, its rows, a
``COUNTRY`` marker row, its rows; one text column per fiscal year.  The
section of a row depends on line order; it is found from the report's few
marker rows (see :func:`with_sections`), so no job needs all lines of a
report in one task.  Everything after that is a generator (``inline``) in
the same pipeline, aggregations and size-checked joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.values import COUNT_PATTERN, TOTAL_TYPE, persons, sum_total
from geotally.operators.ranking import top_k_per_group

YEARS = tuple(range(2014, 2024))
LABEL = "last_residence"
MARKERS = ("REGION", "COUNTRY")


def year_column(year: int) -> str:
    return f"y{year}"


def check_year(year: int) -> int:
    if int(year) not in YEARS:
        raise ValueError(f"year must be within {YEARS[0]}..{YEARS[-1]}, got {year}")
    return int(year)


def select_year_column(raw: DataFrame, year: int) -> DataFrame:
    """The place label and one year's cells, the year chosen by name."""
    year = check_year(year)
    return raw.select("report_id", "scope", "line_no", LABEL,
                      F.col(year_column(year)).alias("raw"))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def with_sections(raw: DataFrame) -> DataFrame:
    """Add ``is_marker`` and ``section`` (trimmed marker label, null before any).

    A row's section is set by the last marker row above it in its report.
    Markers are a handful per report, so they are gathered per report into
    a small sorted list and joined back on ``report_id``; each row then picks
    its section from that list.  Unlike a window ordered within each report,
    this never sends a whole report to one task: the per-report lists are
    broadcast when small, and AQE splits a skewed report otherwise.
    """
    label = F.trim(F.col(LABEL))
    all_blank = F.lit(True)
    for y in YEARS:
        all_blank = all_blank & _blank(F.col(year_column(y)))
    rows = raw.withColumn("is_marker", label.isin(*MARKERS) & all_blank)
    markers = (rows.where("is_marker")
               .groupBy("report_id")
               .agg(F.array_sort(F.collect_list(
                   F.struct("line_no", F.trim(F.col(LABEL)).alias("section"))))
                   .alias("_markers")))
    joined = rows.join(markers, "report_id", "left")
    above = F.filter(F.coalesce("_markers", F.array().cast(
        "array<struct<line_no:int,section:string>>")),
        lambda m: m["line_no"] <= F.col("line_no"))
    section = F.element_at(above, -1)["section"]
    return joined.withColumn("section", F.when(F.size(above) > 0, section)).drop("_markers")


def yearbook_tidy(raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Tidy rows: (report, scope, section, line, place, is_total, year, raw, persons).

    Marker rows are dropped; labels are kept as written.  The result does
    not depend on how the table was split, since order comes from
    ``line_no`` within each report.
    """
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.col(year_column(y)).alias("raw"))
                      for y in years])
    rows = with_sections(raw).where(~F.col("is_marker"))
    out = rows.select("report_id", "scope", "section", "line_no",
                      F.col(LABEL).alias("place"),
                      (F.trim(F.col(LABEL)) == "Total").alias("is_total"),
                      F.inline(cells))
    return out.withColumn("persons", persons("raw"))


def resident_count(raw: DataFrame, year: int, place: str | None,
                   scope: str = "National") -> DataFrame:
    """Persons for one place and year in the reports of a scope.

    The first matching row by (report, line) answers, so 'Total' and
    'Unknown' come from the region section; matches are never summed.
    """
    year = check_year(year)
    if not place:
        raise ValueError("a place is required")
    hits = (select_year_column(raw, year)
            .where((F.col("scope") == F.lit(scope)) & (F.col(LABEL) == F.lit(place))))
    first = hits.orderBy("report_id", "line_no").limit(1)
    return first.select(F.lit(place).alias("place"), F.lit(year).alias("year"), "raw",
                        persons("raw").alias("persons"))


def _first_rows(raw: DataFrame, places: Sequence[str], years: Sequence[int]) -> DataFrame:
    """First row by line of each (report, label) among ``places``."""
    cols = [year_column(y) for y in years]
    hits = raw.where(F.col(LABEL).isin(*places)).select(
        "report_id", "scope", F.col(LABEL).alias("place"), "line_no", *cols)
    return hits.groupBy("report_id", "place").agg(
        F.min_by(F.struct("scope", *cols), F.col("line_no")).alias("r")).select(
        "report_id", "place", "r.*")


def resident_count_batch(raw: DataFrame, places: Sequence[str],
                         years: Sequence[int]) -> DataFrame:
    """Many (place, year) lookups against every report at once."""
    years = [check_year(y) for y in years]
    first = _first_rows(raw, list(places), years)
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.col(year_column(y)).alias("raw"))
                      for y in years])
    out = first.select("report_id", "scope", "place", F.inline(cells))
    return out.withColumn("persons", persons("raw"))


def grants_vs_noncitizens(raw: DataFrame, survey: DataFrame,
                          years: Sequence[int] = tuple(range(YEARS[0], 2023)),
                          variable: str = "b05001_006e") -> DataFrame:
    """Each report's total of persons granted residence next to the non-citizens there.

    A report's total is its first 'Total' row.  National reports are set against all
    survey rows of the year, others against the state that their scope names.
    """
    granted = resident_count_batch(raw, ["Total"], years).select(
        "report_id", "year", "scope", F.col("persons").alias("granted"))
    # States are summed first, so each state's total counts towards the nation once.
    state = F.col("state_name")
    scopes = F.array(F.lit("National"), F.when(state != "National", state))
    people = (survey.where(F.col("year").isin(*years)).groupBy("year", "state_name")
              .agg(sum_total(variable).alias("total"))
              .select("year", F.explode(scopes).alias("scope"), "total")
              .groupBy("year", "scope").agg(F.sum("total").cast(TOTAL_TYPE).alias("noncitizens")))
    rate = F.when(F.col("noncitizens") != 0,
                  1000 * F.col("granted").cast("double") / F.col("noncitizens").cast("double"))
    return granted.join(people, ["year", "scope"], "left").select(
        "report_id", "year", "scope", "granted", "noncitizens", rate.alias("per_thousand"))


def yearbook_compare_years(raw: DataFrame, places: Sequence[str],
                           years: Sequence[int] = (2017, 2023)) -> DataFrame:
    """Chosen places and the total side by side, one column per year."""
    years = [check_year(y) for y in years]
    wanted = list(dict.fromkeys([*places, "Total"]))
    first = _first_rows(raw, wanted, years)
    return first.select("report_id", "scope", "place",
                        *[persons(year_column(y)).alias(str(y)) for y in years])


def _stated_totals(tidy: DataFrame) -> DataFrame:
    """Per (report, section, year): persons and line of the first 'Total' row.

    ``min_by`` skips rows whose ordering is null, so only 'Total' rows
    compete; a plain aggregation, partially combined before the shuffle.
    """
    is_total = F.col("is_total")
    return tidy.groupBy("report_id", "section", "year").agg(
        F.min_by(F.col("persons"), F.when(is_total, F.col("line_no"))).alias("total"),
        F.min(F.when(is_total, F.col("line_no"))).alias("_total_line"))


def yearbook_total_check(raw: DataFrame) -> DataFrame:
    """Each section's stated total against the sum of its other rows.

    One aggregation per (report, section, year): the stated total is the
    first 'Total' row's persons, and the parts are all rows minus that row,
    so no window or self-join is needed.
    """
    tidy = yearbook_tidy(raw).where(F.col("section").isNotNull())
    is_total = F.col("is_total")
    p = F.col("persons")
    agg = tidy.groupBy("report_id", "section", "year").agg(
        F.min_by(p, F.when(is_total, F.col("line_no"))).alias("stated_total"),
        F.count(F.when(is_total, 1)).alias("_totals"),
        F.sum(p).alias("_sum"), F.count(p).alias("_nonnull"),
        F.count(F.when(p.isNull(), 1)).alias("_null"))
    has_total = F.col("_totals") > 0
    stated = F.col("stated_total")
    # Remove the stated-total row from the parts.
    other_nonnull = F.col("_nonnull") - F.when(has_total & stated.isNotNull(), 1).otherwise(0)
    parts = F.when(other_nonnull > 0,
                   F.col("_sum") - F.coalesce(F.when(has_total, stated), F.lit(0)))
    null_parts = F.col("_null") - F.when(has_total & stated.isNull(), 1).otherwise(0)
    out = agg.select("report_id", "section", "year", "stated_total",
                     parts.cast("bigint").alias("parts_sum"),
                     null_parts.cast("bigint").alias("null_parts"))
    return out.select("report_id", "section", "year", "stated_total", "parts_sum",
                      (F.col("stated_total") - F.col("parts_sum")).alias("difference"),
                      "null_parts")


def yearbook_share_of_total(raw: DataFrame) -> DataFrame:
    """Each place's share of its section's total, per report and year.

    Totals are aggregated per (report, section, year) and joined back; the
    joined side is a few rows per report, broadcast by Catalyst's size check.
    """
    tidy = yearbook_tidy(raw).where(F.col("section").isNotNull())
    totals = _stated_totals(tidy).drop("_total_line")
    out = tidy.where(~F.col("is_total")).join(totals, ["report_id", "section", "year"], "left")
    share = F.when(F.col("total") != 0,
                   F.col("persons").cast("double") / F.col("total").cast("double"))
    return out.select("report_id", "line_no", "year", "section", "place", "persons",
                      "total", share.alias("share"))


def _countries(raw: DataFrame) -> DataFrame:
    return (with_sections(raw)
            .where(~F.col("is_marker") & (F.col("section") == "COUNTRY")))


def yearbook_top_countries(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most persons per report and year."""
    tidy = yearbook_tidy(raw).where(F.col("section") == "COUNTRY")
    label = F.trim(F.col("place"))
    cand = tidy.where(~label.isin("Total", "Unknown") & ~label.startswith("All other")
                      & F.col("persons").isNotNull())
    order = [F.col("persons").desc(), F.col("place").asc(), F.col("line_no").asc()]
    ranked = top_k_per_group(cand, ["report_id", "year"], order, k, salt_by=["line_no"])
    return ranked.select("report_id", "year", "rank", "place", "persons")


def yearbook_country_trend(raw: DataFrame, first: int = YEARS[0],
                           last: int = YEARS[-1]) -> DataFrame:
    """Change between the first and last year per country line."""
    rows = _countries(raw).where(F.trim(F.col(LABEL)) != "Total")
    p0, p1 = persons(year_column(first)), persons(year_column(last))
    out = rows.select("report_id", "line_no", F.col(LABEL).alias("place"),
                      p0.alias(f"persons_{first}"), p1.alias(f"persons_{last}"))
    change = F.col(f"persons_{last}") - F.col(f"persons_{first}")
    ratio = F.when(F.col(f"persons_{first}") != 0,
                   change.cast("double") / F.col(f"persons_{first}").cast("double"))
    return out.withColumn("change", change).withColumn("ratio", ratio)


def profile_yearbook(raw: DataFrame) -> DataFrame:
    """Lines, section sizes and zero, withheld and empty cells per report."""
    rows = with_sections(raw)
    body = ~F.col("is_marker")
    cells = [F.trim(F.col(year_column(y))) for y in YEARS]

    def count_cells(pred) -> Column:
        return sum((F.when(pred(c), 1).otherwise(0) for c in cells), F.lit(0))

    rows = rows.select(
        "report_id", "scope", "is_marker", "section",
        count_cells(lambda c: c == "-").alias("_zero"),
        count_cells(lambda c: c == "D").alias("_withheld"),
        F.when(body, count_cells(lambda c: c.isNull() | (c == ""))).otherwise(0).alias("_empty"))
    return rows.groupBy("report_id").agg(
        F.first("scope").alias("scope"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(body & (F.col("section") == "REGION"), 1)).cast("bigint").alias("region_rows"),
        F.count(F.when(body & (F.col("section") == "COUNTRY"), 1)).cast("bigint").alias("country_rows"),
        F.sum("_zero").cast("bigint").alias("zero_cells"),
        F.sum("_withheld").cast("bigint").alias("withheld_cells"),
        F.sum("_empty").cast("bigint").alias("empty_cells"))


def yearbook_findings(raw: DataFrame) -> DataFrame:
    """Cells and labels a tidy load cannot take at face value.

    Issues: ``label_spaces`` (leading or trailing white space), ``footnote``
    (trimmed label ends in a digit), ``withheld`` (cell 'D') and
    ``unparsable`` (a cell that is not blank, '-', 'D' or a count).  Marker
    rows are checked for labels only.
    """
    rows = with_sections(raw)
    label = F.col(LABEL)
    label_issues = [
        F.when(label.rlike(r"^\s|\s$"),
               F.struct(F.lit("label").alias("column"), F.lit("label_spaces").alias("issue"),
                        label.alias("raw"))),
        F.when(F.trim(label).rlike(r"[0-9]$"),
               F.struct(F.lit("label").alias("column"), F.lit("footnote").alias("issue"),
                        label.alias("raw"))),
    ]
    cell_issues = []
    for y in YEARS:
        c = F.col(year_column(y))
        t = F.trim(c)
        ok = c.isNull() | (t == "") | (t == "-") | (t == "D") | t.rlike(COUNT_PATTERN)
        issue = F.when(t == "D", "withheld").when(~ok, "unparsable")
        cell_issues.append(F.when(~F.col("is_marker") & issue.isNotNull(),
                                  F.struct(F.lit(year_column(y)).alias("column"),
                                           issue.alias("issue"), c.alias("raw"))))
    found = F.filter(F.array(*label_issues, *cell_issues), lambda x: x.isNotNull())
    return rows.select("report_id", "line_no", F.inline(found))


def yearbook_clean_tidy(raw: DataFrame) -> DataFrame:
    """Tidy rows whose cell carries no finding, with clean labels.

    Withheld and unparsable cells go to the findings table instead.  White space
    around a label and a footnote number at its end are taken off.
    """
    tidy = yearbook_tidy(raw)
    t = F.trim(F.col("raw"))
    ok = F.col("raw").isNull() | (t == "") | (t == "-") | t.rlike(COUNT_PATTERN)
    return tidy.where(ok).withColumn(
        "place", F.regexp_replace("place", r"^\s+|\s*[0-9]*\s*$", ""))
