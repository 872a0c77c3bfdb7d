"""Derived indicators over state and county totals.

Each indicator first aggregates the survey rows down to (year, state) or
(year, state, county) totals — one scan, partial aggregation before the
shuffle — and only then applies windows, ratios or pivots to the small
aggregated result, whose size is bounded by geography, not by row count.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.values import TOTAL_TYPE, fips_normal, sum_total, typed_value
from geotally.operators.columns import spread, variable_columns
from geotally.operators.geography import check_variables
from geotally.operators.ranking import top_k_per_group

SURVEY_YEARS = tuple(range(2010, 2023))


def _ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when either is null or den is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def share_table(survey: DataFrame, keys: Sequence[str], whole: str, part: str,
                whole_name: str, part_name: str) -> DataFrame:
    """Sums of ``whole`` and ``part`` per ``keys`` and the share part / whole."""
    out = (survey.select(*keys, whole, part).groupBy(*keys)
           .agg(sum_total(whole).alias(whole_name), sum_total(part).alias(part_name)))
    return out.withColumn("share", _ratio(part_name, whole_name))


def noncitizen_share_by_state(survey: DataFrame) -> DataFrame:
    """Population, non-citizens and their share per (year, state)."""
    return share_table(survey, ["year", "state_name"], "b05001_001e", "b05001_006e",
                       "population", "noncitizens")


def foreign_born_share_by_county(survey: DataFrame) -> DataFrame:
    """Foreign-born population and its share per (year, state, county)."""
    return share_table(survey, ["year", "state_name", "county_name"],
                       "b05002_001e", "b05002_013e", "population", "foreign_born")


def state_share_of_nation(survey: DataFrame, variable: str = "b05001_006e") -> DataFrame:
    """Each state's share of the national total of ``variable`` per year."""
    check_variables(survey, [variable])
    states = (survey.select("year", "state_name", variable)
              .groupBy("year", "state_name").agg(sum_total(variable).alias("total")))
    # The window runs over the aggregated (year, state) rows only.
    nation = F.sum("total").over(Window.partitionBy("year")).cast(TOTAL_TYPE)
    return (states.withColumn("nation_total", nation)
            .withColumn("share", _ratio("total", "nation_total")))


def year_over_year_change(survey: DataFrame,
                          variables: Sequence[str] = ("b05001_001e", "b05001_006e")) -> DataFrame:
    """Year-over-year change of state totals, one row per state, variable, year.

    ``previous`` is the state's total for the year before, null when the state
    has no rows that year (a gap is not bridged by the last year seen).
    """
    variables = check_variables(survey, variables)
    wide = (survey.select("year", "state_name", *variables)
            .groupBy("state_name", "year").agg(*[sum_total(v).alias(v) for v in variables]))
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("total"))
                      for v in variables])
    long = wide.select("state_name", "year", F.inline(pairs))
    w = Window.partitionBy("state_name", "variable").orderBy("year")
    prev_year = F.lag("year").over(w)
    previous = F.when(prev_year == F.col("year") - 1, F.lag("total").over(w))
    out = long.withColumn("previous", previous.cast(TOTAL_TYPE))
    out = out.withColumn("change", (F.col("total") - F.col("previous")).cast(TOTAL_TYPE))
    out = out.withColumn("ratio", _ratio("change", "previous"))
    return out.select("state_name", "variable", "year", "total", "previous", "change", "ratio")


def state_growth_ranking(survey: DataFrame, variable: str = "b05001_006e",
                         from_year: int = 2010, to_year: int = 2022) -> DataFrame:
    """States ranked by the change of ``variable`` between two years.

    Both years are summed in one pass with conditional sums; states with a
    null total in either year are left out.
    """
    check_variables(survey, [variable])
    v = typed_value(variable)
    y = F.col("year")
    totals = (survey.select("year", "state_name", variable)
              .where(y.isin(from_year, to_year))
              .groupBy("state_name")
              .agg(F.sum(F.when(y == from_year, v)).cast(TOTAL_TYPE).alias("total_from"),
                   F.sum(F.when(y == to_year, v)).cast(TOTAL_TYPE).alias("total_to")))
    both = (totals.where(F.col("total_from").isNotNull() & F.col("total_to").isNotNull())
            .withColumn("change", (F.col("total_to") - F.col("total_from")).cast(TOTAL_TYPE)))
    # One row per state at most, so a single ordered window is cheap.
    w = Window.orderBy(F.col("change").desc(), F.col("state_name").asc())
    return both.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "state_name", "total_from", "total_to", "change", "rank")


def state_year_pivot(survey: DataFrame, variable: str = "b05001_006e",
                     years: Sequence[int] = SURVEY_YEARS) -> DataFrame:
    """State totals of ``variable`` with one column per year.

    The year list is given, so the pivot needs no extra job to find its
    values and its width is fixed.
    """
    check_variables(survey, [variable])
    out = (survey.select("year", "state_name", variable)
           .groupBy("state_name").pivot("year", list(years))
           .agg(sum_total(variable)))
    return out.select("state_name", *[F.col(str(y)).cast(TOTAL_TYPE).alias(str(y))
                                      for y in years])


def top_counties_by_variable(survey: DataFrame, year: int = 2022,
                             variable: str = "b05001_006e", k: int = 10) -> DataFrame:
    """The ``k`` counties of each state with the largest totals for a year."""
    check_variables(survey, [variable])
    totals = (survey.select("year", "state_name", "county_name", variable)
              .where(F.col("year") == F.lit(year))
              .groupBy("state_name", "county_name")
              .agg(sum_total(variable).alias("total"))
              .where(F.col("total").isNotNull()))
    order = [F.col("total").desc(), F.col("county_name").asc()]
    ranked = top_k_per_group(totals, ["state_name"], order, k, salt_by=["county_name"])
    return ranked.select("state_name", "rank", "county_name", "total")


RACE_COLUMN = re.compile(r"^b05003([a-z])_(001|023)e$")


def race_iteration_totals(survey: DataFrame) -> DataFrame:
    """Totals of the race-group tables per (year, state, race group).

    All race-group columns are summed in one aggregation, then the small
    result is turned into one row per group letter.
    """
    letters: dict[str, dict[str, str]] = {}
    for c in survey.columns:
        m = RACE_COLUMN.match(c)
        if m:
            letters.setdefault(m.group(1), {})[m.group(2)] = c
    cols = sorted({c for parts in letters.values() for c in parts.values()})
    wide = (survey.select("year", "state_name", *cols).groupBy("year", "state_name")
            .agg(*[sum_total(c).alias(c) for c in cols]))

    def part(letter: str, line: str) -> Column:
        c = letters[letter].get(line)
        return (F.col(c) if c else F.lit(None)).cast(TOTAL_TYPE)

    groups = F.array(*[F.struct(F.lit(letter.upper()).alias("race_group"),
                                part(letter, "001").alias("line_001"),
                                part(letter, "023").alias("line_023"))
                       for letter in sorted(letters)])
    return wide.select("year", "state_name", F.inline(groups))


def county_change_significance(extract: DataFrame, estimate: str = "b05001_006e",
                               from_year: int = 2017, to_year: int = 2022) -> DataFrame:
    """Each county's change of ``estimate`` between two years against its margin of error.

    A change is significant when it exceeds the root of the sum of squared margins
    of both years.  The years' multi-year samples should not overlap.  Null and
    negative margins (published as 'not computable') are skipped; without a margin in
    either year there is no verdict.  Counties without an estimate in either year
    are left out.
    """
    if from_year == to_year:
        raise ValueError("from_year and to_year must differ")
    margin = estimate[:-1] + "m"
    check_variables(extract, [estimate, margin])
    rows = extract.where(F.col("year").isin(from_year, to_year)).select(
        fips_normal("state_fips", 2).alias("state_fips"),
        fips_normal("county_fips", 3).alias("county_fips"), "county_name",
        (F.col("year") == to_year).alias("_new"), typed_value(estimate).alias("_value"),
        typed_value(margin).alias("_margin"))
    new = F.col("_new")
    square = F.when(F.col("_margin") >= 0, F.pow(F.col("_margin").cast("double"), 2))
    totals = rows.groupBy("state_fips", "county_fips").agg(
        F.min(F.when(new, F.col("county_name"))).alias("county_name"),
        F.sum(F.when(~new, F.col("_value"))).cast(TOTAL_TYPE).alias("estimate_from"),
        F.sum(F.when(new, F.col("_value"))).cast(TOTAL_TYPE).alias("estimate_to"),
        # The sum of both is null when either year has no margin.
        F.sqrt(F.sum(F.when(~new, square)) + F.sum(F.when(new, square))).alias("change_margin"))
    change = (F.col("estimate_to") - F.col("estimate_from")).cast(TOTAL_TYPE)
    return totals.where(change.isNotNull()).select(
        "state_fips", "county_fips", "county_name", "estimate_from", "estimate_to",
        change.alias("change"), "change_margin",
        (F.abs(change).cast("double") > F.col("change_margin")).alias("significant"))


#: Figures that must equal the total population: the parts by citizenship and the
#: totals of two other tables.
TOTAL_CHECKS = {"parts": [f"b05001_00{i}e" for i in range(2, 7)],
                "b05002": ["b05002_001e"], "b05003": ["b05003_001e"]}


def survey_total_check(survey: DataFrame, total: str = "b05001_001e",
                       checks: Mapping[str, Sequence[str]] = TOTAL_CHECKS) -> DataFrame:
    """How often ``total`` disagrees with other figures for it, per year and state.

    Each check names variables that should add up to ``total``.  A row is comparable
    when all values involved are there and none is negative.
    """
    variables = check_variables(survey, [total, *dict.fromkeys(v for c in checks.values() for v in c)])
    usable = [F.when(typed_value(v) >= 0, typed_value(v)).alias(v) for v in variables]
    gaps = F.array(*[F.struct(F.lit(name).alias("check"), F.abs(
        F.col(total) - reduce(Column.__add__, map(F.col, parts))).cast(TOTAL_TYPE).alias("gap"))
        for name, parts in checks.items()])
    return (survey.select("year", "state_name", *usable).select("year", "state_name", F.inline(gaps))
            .groupBy("year", "state_name", "check").agg(
                F.count("gap").alias("comparable"),
                F.count(F.when(F.col("gap") != 0, 1)).alias("unequal"),
                F.max("gap").alias("largest_gap")))


def aggregate_margin_of_error(extract: DataFrame) -> DataFrame:
    """State totals of each estimate with the margin of error of the sum.

    The margin of a sum of independent estimates is the root of the sum of
    squared margins.  Negative margins are published sentinels for 'not
    computable'; they are left out of the root and counted instead.
    """
    cols = variable_columns(extract)
    lower = {c.lower(): c for c in cols}
    pairs = [(c, lower[c.lower()[:-1] + "m"]) for c in cols
             if c.lower().endswith("e") and c.lower()[:-1] + "m" in lower]
    # Melt (estimate, margin) pairs in the scan pipeline, type them once,
    # then aggregate per (year, state, variable).
    items = F.array(*[F.struct(F.lit(e).alias("variable"), F.col(e).alias("e"),
                               F.col(m).alias("m")) for e, m in pairs])
    cells = (spread(extract.select("year", "state_name", *[c for p in pairs for c in p]))
             .select("year", "state_name", F.inline(items))
             .select("year", "state_name", "variable", typed_value("e").alias("e"),
                     typed_value("m").alias("m")))
    ev, mv = F.col("e"), F.col("m")
    usable = mv.isNotNull() & (mv >= 0)
    return cells.groupBy("year", "state_name", "variable").agg(
        F.sum(ev).cast(TOTAL_TYPE).alias("estimate"),
        F.sqrt(F.sum(F.when(usable, F.pow(mv.cast("double"), 2)))).alias("margin"),
        F.count(F.when(ev.isNotNull() & ~F.coalesce(usable, F.lit(False)), 1))
        .cast("bigint").alias("unknown_margins"))
