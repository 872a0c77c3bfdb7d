"""Totals of survey variables at national, state and county level.

The survey table has one row per (year, county subdivision); nation, state
and county are denormalised onto every row, so every level is a filter plus
an aggregate over the same scan.  Sums are decimal, so totals are exact and
do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.values import TOTAL_TYPE, fips_normal, sum_total

#: Total population and persons who are not citizens.
DEFAULT_VARIABLES = ("b05001_001e", "b05001_006e")


def check_variables(df: DataFrame, variables: Sequence[str]) -> list[str]:
    """Validate a variable list against the table before any job runs."""
    variables = list(variables)
    if not variables:
        raise ValueError("variables must name at least one column")
    unknown = [v for v in variables if v not in df.columns]
    if unknown:
        raise ValueError(f"unknown variables: {unknown}")
    return variables


def _totals(variables: Sequence[str]) -> list[Column]:
    return [sum_total(v).alias(f"{v}_total") for v in variables]


def select_variables(survey: DataFrame, variables: Sequence[str],
                     keys: Sequence[str] = ("year", "state_name", "county_name")) -> DataFrame:
    """Keep the place keys and the asked variables; the scan reads only these."""
    variables = check_variables(survey, variables)
    return survey.select(*keys, *variables)


def filter_year(survey: DataFrame, year: int) -> DataFrame:
    """Rows of one survey year (a pushed-down Parquet predicate)."""
    return survey.where(F.col("year") == F.lit(int(year)))


def filter_name_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def filter_county_contains(survey: DataFrame, state_name: str, text: str) -> DataFrame:
    """Rows of a state whose county name contains ``text`` literally.

    ``Column.contains`` is a plain substring test ('%' and '.' are ordinary
    characters), unlike LIKE or a regular expression.
    """
    return survey.where((F.col("state_name") == F.lit(state_name))
                        & F.col("county_name").contains(F.lit(text)))


def total_national(rows: DataFrame, variables: Sequence[str]) -> DataFrame:
    """One row of totals over all ``rows``; null totals when there are none."""
    out = rows.agg(*_totals(variables))
    return out.select(F.lit(None).cast("string").alias("county_name"), *out.columns)


def total_state(rows: DataFrame, state_name: str, variables: Sequence[str]) -> DataFrame:
    """One row of totals over the rows of one state; null totals if it has none."""
    return total_national(filter_name_equals(rows, "state_name", state_name), variables)


def total_county(rows: DataFrame, state_name: str, county: str,
                 variables: Sequence[str]) -> DataFrame:
    """Totals per matching county name; zero or more rows."""
    return (filter_county_contains(rows, state_name, county)
            .groupBy("county_name").agg(*_totals(variables)))


def first_row(df: DataFrame, *order: str | Column) -> DataFrame:
    """The first row by ``order``: a top-1 (TakeOrderedAndProject), not a sort."""
    return df.orderBy(*order).limit(1)


def row_to_map(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Chosen columns of each row as one ``name -> value`` map column ``values``."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c)]
    return df.select(*keep, F.create_map(*pairs).alias("values"))


def aggregate_by_geography(survey: DataFrame, year: int,
                           state_name: str | None = None,
                           county: str | None = None,
                           variables: Sequence[str] = DEFAULT_VARIABLES,
                           all_matches: bool = False) -> DataFrame:
    """Totals of ``variables`` for one year at the level the arguments imply.

    * no state: one row over every row of the year;
    * state only: one row over rows whose ``state_name`` equals it exactly
      (null totals when nothing matches);
    * state and county: rows of that state whose ``county_name`` contains the
      county text literally, grouped by ``county_name``; the group whose name
      is least in text order is returned (``all_matches`` returns them all),
      and no row when nothing matches.

    Columns: ``county_name`` (null unless at county level), then
    ``<variable>_total`` per variable, in the given order.  Arguments are
    checked before any job runs.
    """
    if county is not None and state_name is None:
        raise ValueError("a county needs its state")
    variables = check_variables(survey, variables)
    # Project first so the scan reads only the asked columns; the year filter
    # is a pushed-down Parquet predicate (and prunes year partitions).
    rows = filter_year(select_variables(survey, variables), year)
    if state_name is None:
        return total_national(rows, variables)
    if county is None:
        return total_state(rows, state_name, variables)
    grouped = total_county(rows, state_name, county, variables)
    return grouped if all_matches else first_row(grouped, "county_name")


def totals_long(survey: DataFrame, year: int, state_name: str | None = None,
                county: str | None = None,
                variables: Sequence[str] = DEFAULT_VARIABLES) -> DataFrame:
    """The flagship totals as (variable, county_name, total) rows."""
    variables = check_variables(survey, variables)
    wide = aggregate_by_geography(survey, year, state_name, county, variables)
    named = wide.withColumnsRenamed({f"{v}_total": v for v in variables})
    return (row_to_map(named, variables, keep=["county_name"])
            .select("county_name", F.explode("values").alias("variable", "total"))
            .select("variable", "county_name", "total"))


def geography_rollup(survey: DataFrame,
                     variables: Sequence[str] = DEFAULT_VARIABLES) -> DataFrame:
    """Nation, state and county totals for every year in one pass.

    One aggregation with three grouping sets, all containing ``year``:
    Spark expands each row three ways before the partial aggregate, so the
    shuffle carries pre-aggregated rows only, and the table is scanned once
    instead of once per level.
    """
    variables = check_variables(survey, variables)
    rows = survey.select("year", "state_name", "county_name", *variables)
    agg = rows.groupingSets(
        [["year"], ["year", "state_name"], ["year", "state_name", "county_name"]],
        "year", "state_name", "county_name",
    ).agg(F.grouping_id().alias("_gid"), *_totals(variables))
    level = (F.when(F.col("_gid") == 3, "nation")
             .when(F.col("_gid") == 1, "state").otherwise("county"))
    return agg.select(level.alias("level"), "year", "state_name", "county_name",
                      *[f"{v}_total" for v in variables])


def county_name_search(survey: DataFrame, year: int, state_name: str,
                       text: str) -> DataFrame:
    """Counties of a state and year whose name contains ``text`` literally.

    One row per matching ``county_name`` with its row count (repeats
    included) and distinct subdivisions in FIPS normal form.
    """
    rows = (survey.select("year", "state_name", "county_name", "county_subdivision")
            .where((F.col("year") == F.lit(year))
                   & (F.col("state_name") == F.lit(state_name))
                   & F.col("county_name").contains(F.lit(text))))
    return rows.groupBy("county_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(fips_normal("county_subdivision", 5)).alias("subdivisions"))


__all__ = [
    "DEFAULT_VARIABLES", "TOTAL_TYPE", "aggregate_by_geography", "check_variables",
    "county_name_search", "filter_county_contains", "filter_name_equals", "filter_year",
    "first_row", "geography_rollup", "row_to_map", "select_variables",
    "total_county", "total_national", "total_state", "totals_long",
]
