"""Jobs over the current survey extract (``extract_b``): totals and indicators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import conform, geography, indicators
from geotally.plans.sqlparts import EXTRACT_A_ESTIMATES, fips, ratio, total, typed
from geotally.sources.tables import read_table

SURVEY = "extract_b"

#: Parameters of the flagship example: a state with many counties in every
#: table size, and a county text that matches several of them.
FLAGSHIP = {"year": 2022, "state_name": "Larkspur", "county": "County"}


def aggregate_by_geography(spark: SparkSession, folder: str, year: int = FLAGSHIP["year"],
                           state_name: str | None = FLAGSHIP["state_name"],
                           county: str | None = FLAGSHIP["county"],
                           variables: Sequence[str] = geography.DEFAULT_VARIABLES) -> DataFrame:
    """Flagship: totals for a year at national, state or county level."""
    return geography.aggregate_by_geography(read_table(spark, folder, SURVEY), year,
                                            state_name, county, variables)


def totals_long(spark: SparkSession, folder: str, year: int = FLAGSHIP["year"],
                state_name: str | None = FLAGSHIP["state_name"],
                county: str | None = FLAGSHIP["county"],
                variables: Sequence[str] = geography.DEFAULT_VARIABLES) -> DataFrame:
    """The flagship totals as one (variable, county_name, total) row per variable."""
    return geography.totals_long(read_table(spark, folder, SURVEY), year, state_name,
                                 county, variables)


def geography_rollup(spark: SparkSession, folder: str,
                     variables: Sequence[str] = geography.DEFAULT_VARIABLES) -> DataFrame:
    """Nation, state and county totals for every year in one result."""
    return geography.geography_rollup(read_table(spark, folder, SURVEY), variables)


def county_name_search(spark: SparkSession, folder: str, year: int = 2022,
                       state_name: str = "Larkspur", text: str = "County") -> DataFrame:
    """Counties of a state and year whose name contains a text."""
    return geography.county_name_search(read_table(spark, folder, SURVEY), year,
                                        state_name, text)


def noncitizen_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Population, non-citizens and their share per state and year."""
    return indicators.noncitizen_share_by_state(read_table(spark, folder, SURVEY))


def foreign_born_share_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-born population and its share per county and year."""
    return indicators.foreign_born_share_by_county(read_table(spark, folder, SURVEY))


def state_share_of_nation(spark: SparkSession, folder: str,
                          variable: str = "b05001_006e") -> DataFrame:
    """Each state's share of the national total of a variable per year."""
    return indicators.state_share_of_nation(read_table(spark, folder, SURVEY), variable)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of state population and non-citizen totals."""
    return indicators.year_over_year_change(read_table(spark, folder, SURVEY))


def state_growth_ranking(spark: SparkSession, folder: str, variable: str = "b05001_006e",
                         from_year: int = 2010, to_year: int = 2022) -> DataFrame:
    """States ranked by growth of a variable between two years."""
    return indicators.state_growth_ranking(read_table(spark, folder, SURVEY), variable,
                                           from_year, to_year)


def state_year_pivot(spark: SparkSession, folder: str,
                     variable: str = "b05001_006e") -> DataFrame:
    """A variable's state totals with one column per survey year."""
    return indicators.state_year_pivot(read_table(spark, folder, SURVEY), variable)


def top_counties_by_variable(spark: SparkSession, folder: str, year: int = 2022,
                             variable: str = "b05001_006e", k: int = 10) -> DataFrame:
    """The k counties of each state with the largest totals of a variable."""
    return indicators.top_counties_by_variable(read_table(spark, folder, SURVEY), year,
                                               variable, k)


def race_iteration_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the race-group tables per state, year and group."""
    return indicators.race_iteration_totals(read_table(spark, folder, SURVEY))


def aggregate_margin_of_error(spark: SparkSession, folder: str) -> DataFrame:
    """State totals of the older extract's estimates with margins of error."""
    return indicators.aggregate_margin_of_error(read_table(spark, folder, "extract_a"))


def county_change_significance(spark: SparkSession, folder: str, estimate: str = "b05001_006e",
                               from_year: int = 2017, to_year: int = 2022) -> DataFrame:
    """Which counties' change between two years is more than sampling noise."""
    return indicators.county_change_significance(read_table(spark, folder, "extract_a"),
                                                 estimate, from_year, to_year)


def survey_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """How often total population disagrees with its parts and with other tables."""
    return indicators.survey_total_check(read_table(spark, folder, SURVEY))


#: Columns of the subdivision table for analysts.
SUBDIVISION_LABELS = {"b05001_001e": "total_population", "b05001_006e": "not_citizens",
                      "b05002_013e": "foreign_born"}


def subdivision_table_labeled(spark: SparkSession, folder: str,
                              labels: Mapping[str, str] = SUBDIVISION_LABELS) -> DataFrame:
    """Every subdivision row with chosen variables as numbers under readable names."""
    return conform.subdivision_table(read_table(spark, folder, SURVEY), labels)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, with their default parameters.

_V1, _V6 = "b05001_001e", "b05001_006e"

AGGREGATE_BY_GEOGRAPHY_SQL = f"""
SELECT county_name, {total(_V1)} AS b05001_001e_total, {total(_V6)} AS b05001_006e_total
FROM extract_b
WHERE year = 2022 AND state_name = 'Larkspur' AND contains(county_name, 'County')
GROUP BY county_name ORDER BY county_name LIMIT 1
"""

TOTALS_LONG_SQL = f"""
WITH t AS ({AGGREGATE_BY_GEOGRAPHY_SQL})
SELECT 'b05001_001e' AS variable, county_name, b05001_001e_total AS total FROM t
UNION ALL
SELECT 'b05001_006e', county_name, b05001_006e_total FROM t
"""

GEOGRAPHY_ROLLUP_SQL = f"""
SELECT CASE grouping(state_name, county_name) WHEN 3 THEN 'nation' WHEN 1 THEN 'state'
            ELSE 'county' END AS level,
       year, state_name, county_name,
       {total(_V1)} AS b05001_001e_total, {total(_V6)} AS b05001_006e_total
FROM extract_b
GROUP BY GROUPING SETS ((year), (year, state_name), (year, state_name, county_name))
"""

COUNTY_NAME_SEARCH_SQL = """
SELECT county_name, count(*) AS rows,
       count(DISTINCT CASE WHEN county_subdivision IS NULL THEN NULL
             WHEN regexp_full_match(county_subdivision, '[0-9]+(\\.0)?') THEN
               lpad(regexp_extract(county_subdivision, '^([0-9]+)', 1), 5, '0')
             ELSE county_subdivision END) AS subdivisions
FROM extract_b
WHERE year = 2022 AND state_name = 'Larkspur' AND contains(county_name, 'County')
GROUP BY county_name
"""

NONCITIZEN_SHARE_BY_STATE_SQL = f"""
SELECT year, state_name, population, noncitizens, {ratio('noncitizens', 'population')} AS share
FROM (SELECT year, state_name, {total(_V1)} AS population, {total(_V6)} AS noncitizens
      FROM extract_b GROUP BY year, state_name)
"""

FOREIGN_BORN_SHARE_BY_COUNTY_SQL = f"""
SELECT year, state_name, county_name, population, foreign_born,
       {ratio('foreign_born', 'population')} AS share
FROM (SELECT year, state_name, county_name, {total('b05002_001e')} AS population,
             {total('b05002_013e')} AS foreign_born
      FROM extract_b GROUP BY year, state_name, county_name)
"""

STATE_SHARE_OF_NATION_SQL = f"""
WITH s AS (SELECT year, state_name, {total(_V6)} AS total FROM extract_b GROUP BY 1, 2),
     n AS (SELECT year, {total(_V6)} AS nation_total FROM extract_b GROUP BY 1)
SELECT s.year, s.state_name, s.total, n.nation_total, {ratio('s.total', 'n.nation_total')} AS share
FROM s JOIN n USING (year)
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH w AS (SELECT state_name, year, {total(_V1)} AS v1, {total(_V6)} AS v6
           FROM extract_b GROUP BY 1, 2),
     l AS (SELECT state_name, 'b05001_001e' AS variable, year, v1 AS total FROM w
           UNION ALL SELECT state_name, 'b05001_006e', year, v6 FROM w)
SELECT a.state_name, a.variable, a.year, a.total, b.total AS previous,
       CAST(a.total - b.total AS DECIMAL(38,4)) AS change,
       {ratio('a.total - b.total', 'b.total')} AS ratio
FROM l a LEFT JOIN l b
  ON a.state_name = b.state_name AND a.variable = b.variable AND b.year = a.year - 1
"""

STATE_GROWTH_RANKING_SQL = f"""
WITH t AS (SELECT state_name,
                  CAST(sum(CASE WHEN year = 2010 THEN {typed(_V6)} END) AS DECIMAL(38,4)) AS total_from,
                  CAST(sum(CASE WHEN year = 2022 THEN {typed(_V6)} END) AS DECIMAL(38,4)) AS total_to
           FROM extract_b GROUP BY state_name)
SELECT state_name, total_from, total_to, CAST(total_to - total_from AS DECIMAL(38,4)) AS change,
       CAST(row_number() OVER (ORDER BY total_to - total_from DESC, state_name) AS INTEGER) AS rank
FROM t WHERE total_from IS NOT NULL AND total_to IS NOT NULL
"""

STATE_YEAR_PIVOT_SQL = "SELECT state_name, " + ", ".join(
    f"CAST(sum(CASE WHEN year = {y} THEN {typed(_V6)} END) AS DECIMAL(38,4)) AS \"{y}\""
    for y in range(2010, 2023)) + " FROM extract_b GROUP BY state_name"

TOP_COUNTIES_BY_VARIABLE_SQL = f"""
SELECT state_name, CAST(rank AS INTEGER) AS rank, county_name, total FROM (
  SELECT state_name, county_name, total,
         row_number() OVER (PARTITION BY state_name ORDER BY total DESC, county_name) AS rank
  FROM (SELECT state_name, county_name, {total(_V6)} AS total FROM extract_b
        WHERE year = 2022 GROUP BY 1, 2) WHERE total IS NOT NULL)
WHERE rank <= 10
"""

RACE_ITERATION_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT year, state_name, '{g.upper()}' AS race_group, "
    f"{total(f'b05003{g}_001e')} AS line_001, {total(f'b05003{g}_023e')} AS line_023 "
    f"FROM extract_b GROUP BY year, state_name" for g in "abcdefhi")


def _moe_sql() -> str:
    parts = []
    for e in EXTRACT_A_ESTIMATES:
        m = e[:-1] + "m"
        te, tm = typed(e), typed(m)
        parts.append(
            f"SELECT year, state_name, '{e}' AS variable, {total(e)} AS estimate, "
            f"sqrt(sum(CASE WHEN {tm} >= 0 THEN power(CAST({tm} AS DOUBLE), 2) END)) AS margin, "
            f"CAST(count(CASE WHEN {te} IS NOT NULL AND ({tm} IS NULL OR {tm} < 0) THEN 1 END) "
            f"AS BIGINT) AS unknown_margins FROM extract_a GROUP BY year, state_name")
    return " UNION ALL ".join(parts)


AGGREGATE_MARGIN_OF_ERROR_SQL = _moe_sql()

_M6 = typed("b05001_006m")

COUNTY_CHANGE_SIGNIFICANCE_SQL = f"""
WITH t AS (
  SELECT {fips('state_fips', 2)} AS state_fips, {fips('county_fips', 3)} AS county_fips, year,
         min(county_name) AS county_name, {total(_V6)} AS estimate,
         sum(CASE WHEN {_M6} >= 0 THEN CAST({_M6} AS DOUBLE) ^ 2 END) AS squares
  FROM extract_a WHERE year IN (2017, 2022) GROUP BY 1, 2, 3)
SELECT state_fips, county_fips, b.county_name, a.estimate AS estimate_from,
       b.estimate AS estimate_to, b.estimate - a.estimate AS change,
       sqrt(a.squares + b.squares) AS change_margin,
       CAST(abs(b.estimate - a.estimate) AS DOUBLE) > sqrt(a.squares + b.squares) AS significant
FROM (SELECT * FROM t WHERE year = 2017) a JOIN (SELECT * FROM t WHERE year = 2022) b
     USING (state_fips, county_fips)
WHERE a.estimate IS NOT NULL AND b.estimate IS NOT NULL
"""


def _total_check_sql() -> str:
    parts = [f"b05001_00{i}e" for i in range(2, 7)]
    checks = {"parts": parts, "b05002": ["b05002_001e"], "b05003": ["b05003_001e"]}
    rows = " UNION ALL ".join(
        f"SELECT year, state_name, '{name}' AS \"check\", CASE WHEN "
        + " AND ".join(f"{typed(v)} >= 0" for v in [_V1, *others])
        + f" THEN abs({typed(_V1)} - ({' + '.join(map(typed, others))})) END AS gap FROM extract_b"
        for name, others in checks.items())
    return f"""
SELECT year, state_name, "check", count(gap) AS comparable,
       count(*) FILTER (WHERE gap <> 0) AS unequal, CAST(max(gap) AS DECIMAL(38,4)) AS largest_gap
FROM ({rows}) GROUP BY ALL
"""


SURVEY_TOTAL_CHECK_SQL = _total_check_sql()

SUBDIVISION_TABLE_LABELED_SQL = f"""
SELECT year, state_fips, state_name, county_fips, county_name, county_subdivision,
       {typed(_V1)} AS total_population, {typed(_V6)} AS not_citizens,
       {typed('b05002_013e')} AS foreign_born
FROM extract_b
"""
