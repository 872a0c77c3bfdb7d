"""Jobs on places and the areas around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import areas, likeness
from geotally.plans.sqlparts import fips, typed
from geotally.session import checkpoint_root
from geotally.sources.tables import read_table


def gap_filled_series(spark: SparkSession, folder: str) -> DataFrame:
    """Population and non-citizens of every subdivision as yearly series without gaps."""
    return areas.gap_filled_series(read_table(spark, folder, "extract_b"))


def settlement_segregation(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly non-citizens are spread over subdivisions, per year and area."""
    return areas.settlement_segregation(read_table(spark, folder, "extract_b"))


def smallest_reliable_area(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest area around every subdivision whose non-citizen estimate can be trusted."""
    return areas.smallest_reliable_area(read_table(spark, folder, "extract_a"))


def noncitizen_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of non-citizens three years ahead, with the error of past projections."""
    return areas.noncitizen_outlook(read_table(spark, folder, "extract_b"))


def _usable(c: str) -> str:
    return f"(CASE WHEN {typed(c)} >= 0 THEN {typed(c)} END)"


GAP_FILLED_SERIES_SQL = f"""
WITH long AS (
       SELECT state_fips, county_fips, county_subdivision, year, 'b05001_001e' AS variable, {_usable('b05001_001e')} AS v
       FROM extract_b UNION ALL
       SELECT state_fips, county_fips, county_subdivision, year, 'b05001_006e', {_usable('b05001_006e')} FROM extract_b),
     known AS (SELECT state_fips, county_fips, county_subdivision, variable, year, CAST(max(v) AS DOUBLE) AS v FROM long
               WHERE county_subdivision IS NOT NULL AND v IS NOT NULL GROUP BY ALL),
     spans AS (SELECT state_fips, county_fips, county_subdivision, variable, min(year) AS low, max(year) AS high
               FROM known GROUP BY ALL),
     years AS (SELECT * EXCLUDE (low, high), CAST(unnest(range(low, high + 1)) AS INTEGER) AS year FROM spans)
SELECT y.state_fips, y.county_fips, y.county_subdivision, y.variable, y.year,
       a.v + CASE WHEN b.year > a.year THEN (b.v - a.v) / (b.year - a.year) * (y.year - a.year) ELSE 0 END AS value,
       a.year <> y.year AS filled
FROM years y
ASOF JOIN known a ON y.state_fips = a.state_fips AND y.county_fips = a.county_fips
  AND y.county_subdivision = a.county_subdivision AND y.variable = a.variable AND y.year >= a.year
ASOF JOIN known b ON y.state_fips = b.state_fips AND y.county_fips = b.county_fips
  AND y.county_subdivision = b.county_subdivision AND y.variable = b.variable AND y.year <= b.year
"""

SETTLEMENT_SEGREGATION_SQL = f"""
WITH used AS (SELECT year, state_name, county_name, {_usable('b05001_001e')} AS p, {_usable('b05001_006e')} AS n
              FROM extract_b WHERE {_usable('b05001_006e')} <= {_usable('b05001_001e')}),
     areas AS (SELECT 'nation' AS level, year, NULL AS state_name, NULL AS county_name, p, n, p - n AS c FROM used
               UNION ALL SELECT 'state', year, state_name, NULL, p, n, p - n FROM used
               UNION ALL SELECT 'county', year, state_name, county_name, p, n, p - n FROM used),
     sums AS (SELECT *, sum(n) OVER w AS all_n, sum(c) OVER w AS all_c FROM areas
              WINDOW w AS (PARTITION BY level, year, state_name, county_name))
SELECT level, year, state_name, county_name, CAST(max(all_n) AS DECIMAL(38, 4)) AS noncitizens,
       CAST(max(all_c) AS DECIMAL(38, 4)) AS citizens,
       sum(CASE WHEN all_n > 0 AND all_c > 0 THEN
           abs(CAST(n AS DOUBLE) / CAST(all_n AS DOUBLE) - CAST(c AS DOUBLE) / CAST(all_c AS DOUBLE)) END) / 2 AS dissimilarity,
       sum(CASE WHEN all_n > 0 THEN CASE WHEN p > 0 THEN
           CAST(n AS DOUBLE) / CAST(all_n AS DOUBLE) * CAST(n AS DOUBLE) / CAST(p AS DOUBLE) ELSE 0 END END) AS isolation
FROM sums GROUP BY ALL
"""

SMALLEST_RELIABLE_AREA_SQL = f"""
WITH r AS (SELECT year, {fips('state_fips', 2)} AS s, {fips('county_fips', 3)} AS c, {fips('county_subdivision', 5)} AS d,
                  {_usable('b05001_006e')} AS e, CAST({_usable('b05001_006m')} AS DOUBLE) AS m FROM extract_a),
     good AS (SELECT * FROM r WHERE e IS NOT NULL AND m IS NOT NULL),
     a AS (SELECT year, s, c, d, CAST(sum(e) AS DECIMAL(38, 4)) AS e, sqrt(sum(m * m)) AS m FROM good GROUP BY ALL),
     b AS (SELECT year, s, c, CAST(sum(e) AS DECIMAL(38, 4)) AS e, sqrt(sum(m * m)) AS m FROM good GROUP BY ALL),
     z AS (SELECT year, s, CAST(sum(e) AS DECIMAL(38, 4)) AS e, sqrt(sum(m * m)) AS m FROM good GROUP BY ALL),
     p AS (SELECT DISTINCT year, s, c, d FROM r WHERE d IS NOT NULL),
     f AS (SELECT p.*, CASE WHEN a.e > 0 AND a.m <= 0.25 * a.e THEN 'subdivision' WHEN b.e > 0 AND b.m <= 0.25 * b.e THEN 'county'
                            WHEN z.e > 0 AND z.m <= 0.25 * z.e THEN 'state' ELSE 'none' END AS level,
                  a.e AS ae, a.m AS am, b.e AS be, b.m AS bm, z.e AS ze, z.m AS zm
           FROM p LEFT JOIN a USING (year, s, c, d) LEFT JOIN b USING (year, s, c) LEFT JOIN z USING (year, s))
SELECT year, s AS state_fips, c AS county_fips, d AS county_subdivision, level,
       CASE level WHEN 'subdivision' THEN ae WHEN 'county' THEN be WHEN 'state' THEN ze END AS estimate,
       CASE level WHEN 'subdivision' THEN am WHEN 'county' THEN bm WHEN 'state' THEN zm END AS margin
FROM f
"""

NONCITIZEN_OUTLOOK_SQL = f"""
WITH used AS (SELECT state_name, year - 2022 AS x, {_usable('b05001_001e')} AS p, {_usable('b05001_006e')} AS n
              FROM extract_b WHERE year <= 2022),
     shares AS (SELECT state_name, x, CAST(sum(n) AS DOUBLE) / CAST(sum(p) AS DOUBLE) AS share FROM used
                WHERE p IS NOT NULL AND n IS NOT NULL GROUP BY ALL HAVING sum(p) > 0),
     fits AS (SELECT state_name, count(*) AS years, regr_slope(share, x) AS slope, regr_intercept(share, x) AS base,
                     count(*) FILTER (x <= -3) AS old_years, regr_slope(share, x) FILTER (x <= -3) AS old_slope,
                     regr_intercept(share, x) FILTER (x <= -3) AS old_base FROM shares GROUP BY ALL),
     errors AS (SELECT state_name, avg(abs(share - old_base - old_slope * x)) AS past_error
                FROM shares JOIN fits USING (state_name) WHERE x > -3 AND old_years > 1 GROUP BY ALL)
SELECT state_name, CAST(2022 + k AS INTEGER) AS year, base + slope * k AS share, past_error
FROM fits LEFT JOIN errors USING (state_name), range(1, 4) t(k) WHERE years > 1
"""


def redundant_variables(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation of every pair of estimates, to find those that tell the same story."""
    return likeness.variable_correlations(read_table(spark, folder, "extract_b"))


def county_types(spark: SparkSession, folder: str, year: int = 2022, types: int = 5) -> DataFrame:
    """Counties sorted into a few types by where their people were born."""
    checkpoint_root(spark)
    return likeness.county_types(read_table(spark, folder, "extract_b"), year, types)
