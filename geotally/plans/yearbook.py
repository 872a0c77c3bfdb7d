"""Jobs over the yearbook crosstabs (``yearbook_raw``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import yearbook
from geotally.outputs import run_folder
from geotally.plans.sqlparts import persons, total
from geotally.sources.tables import read_table

RAW = "yearbook_raw"

#: Example places: plain, with a comma, and the unknown line.
PLACES = ("Arland", "Arria", "Belora, Republic of", "Unknown")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW)


def yearbook_tidy(spark: SparkSession, folder: str) -> DataFrame:
    """Tidy rows of section, place, year and persons."""
    return yearbook.yearbook_tidy(_raw(spark, folder))


def resident_count(spark: SparkSession, folder: str, year: int = 2023,
                   place: str | None = "Total", scope: str = "National") -> DataFrame:
    """Persons granted residence for one place and year in the national table."""
    return yearbook.resident_count(_raw(spark, folder), year, place, scope)


def resident_count_batch(spark: SparkSession, folder: str,
                         places: Sequence[str] = PLACES + ("Total",),
                         years: Sequence[int] = (2017, 2023)) -> DataFrame:
    """Many place and year lookups against every report at once."""
    return yearbook.resident_count_batch(_raw(spark, folder), places, years)


def yearbook_compare_years(spark: SparkSession, folder: str,
                           places: Sequence[str] = PLACES,
                           years: Sequence[int] = (2017, 2023)) -> DataFrame:
    """Chosen places and the total side by side for chosen years."""
    return yearbook.yearbook_compare_years(_raw(spark, folder), places, years)


def yearbook_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated section totals against the sums of their parts."""
    return yearbook.yearbook_total_check(_raw(spark, folder))


def yearbook_top_countries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top k countries per report and year."""
    return yearbook.yearbook_top_countries(_raw(spark, folder), k)


def yearbook_country_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change per country line between the first and last year."""
    return yearbook.yearbook_country_trend(_raw(spark, folder))


def yearbook_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's share of its section total."""
    return yearbook.yearbook_share_of_total(_raw(spark, folder))


def profile_yearbook(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, section sizes and special cells per report."""
    return yearbook.profile_yearbook(_raw(spark, folder))


def yearbook_validate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the yearbook: clean tidy rows and findings go to separate tables.

    Writes ``<out>/tidy`` and ``<out>/findings`` (Parquet) and returns the
    findings as written.
    """
    target = run_folder(spark, "yearbook_validate", out)
    raw = _raw(spark, folder)
    yearbook.yearbook_clean_tidy(raw).write.mode("overwrite").parquet(f"{target}/tidy")
    yearbook.yearbook_findings(raw).write.mode("overwrite").parquet(f"{target}/findings")
    return spark.read.parquet(f"{target}/findings")


def residence_grants_vs_noncitizens(spark: SparkSession, folder: str) -> DataFrame:
    """Persons granted residence per thousand non-citizens of the same place and year."""
    return yearbook.grants_vs_noncitizens(_raw(spark, folder),
                                          read_table(spark, folder, "extract_b"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_YEARS = list(range(2014, 2024))
_ALL_BLANK = " AND ".join(f"(y{y} IS NULL OR trim(y{y}) = '')" for y in _YEARS)

_SECTIONED = f"""(SELECT *, is_marker,
        last_value(CASE WHEN is_marker THEN trim(last_residence) END IGNORE NULLS)
          OVER (PARTITION BY report_id ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
 FROM (SELECT *, trim(last_residence) IN ('REGION', 'COUNTRY') AND {_ALL_BLANK} AS is_marker
       FROM yearbook_raw))"""

_TIDY = "(" + " UNION ALL ".join(
    f"SELECT report_id, scope, section, line_no, last_residence AS place, "
    f"trim(last_residence) = 'Total' AS is_total, {y} AS year, y{y} AS raw, "
    f"{persons(f'y{y}')} AS persons FROM {_SECTIONED} WHERE NOT is_marker" for y in _YEARS) + ")"

YEARBOOK_TIDY_SQL = f"SELECT * FROM {_TIDY}"

RESIDENT_COUNT_SQL = f"""
SELECT 'Total' AS place, 2023 AS year, y2023 AS raw, {persons('y2023')} AS persons
FROM yearbook_raw WHERE scope = 'National' AND last_residence = 'Total'
ORDER BY report_id, line_no LIMIT 1
"""

_PLACES_SQL = ", ".join("'" + p.replace("'", "''") + "'" for p in PLACES)

RESIDENT_COUNT_BATCH_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id, last_residence
                                                      ORDER BY line_no) AS rn
                          FROM yearbook_raw WHERE last_residence IN ({_PLACES_SQL}, 'Total'))
           WHERE rn = 1)
SELECT report_id, scope, last_residence AS place, 2017 AS year, y2017 AS raw,
       {persons('y2017')} AS persons FROM f
UNION ALL
SELECT report_id, scope, last_residence, 2023, y2023, {persons('y2023')} FROM f
"""

YEARBOOK_COMPARE_YEARS_SQL = f"""
SELECT report_id, scope, last_residence AS place, {persons('y2017')} AS "2017",
       {persons('y2023')} AS "2023"
FROM (SELECT *, row_number() OVER (PARTITION BY report_id, last_residence ORDER BY line_no) AS rn
      FROM yearbook_raw WHERE last_residence IN ({_PLACES_SQL}, 'Total'))
WHERE rn = 1
"""

YEARBOOK_TOTAL_CHECK_SQL = f"""
WITH t AS (SELECT *, min(CASE WHEN is_total THEN line_no END)
                       OVER (PARTITION BY report_id, section) AS tl
           FROM {_TIDY} WHERE section IS NOT NULL)
SELECT report_id, section, year,
       max(CASE WHEN line_no = tl THEN persons END) AS stated_total,
       CAST(sum(CASE WHEN tl IS NULL OR line_no <> tl THEN persons END) AS BIGINT) AS parts_sum,
       max(CASE WHEN line_no = tl THEN persons END)
         - CAST(sum(CASE WHEN tl IS NULL OR line_no <> tl THEN persons END) AS BIGINT) AS difference,
       count(*) FILTER (WHERE (tl IS NULL OR line_no <> tl) AND persons IS NULL) AS null_parts
FROM t GROUP BY report_id, section, year
"""

YEARBOOK_SHARE_OF_TOTAL_SQL = f"""
WITH t AS (SELECT * FROM {_TIDY} WHERE section IS NOT NULL),
     tot AS (SELECT report_id, section, year, arg_min(persons, line_no) AS total
             FROM t WHERE is_total GROUP BY 1, 2, 3)
SELECT t.report_id, t.line_no, t.year, t.section, t.place, t.persons, tot.total,
       CASE WHEN tot.total <> 0 THEN CAST(t.persons AS DOUBLE) / tot.total END AS share
FROM t LEFT JOIN tot USING (report_id, section, year) WHERE NOT t.is_total
"""

YEARBOOK_TOP_COUNTRIES_SQL = f"""
SELECT report_id, year, CAST(rank AS INTEGER) AS rank, place, persons FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id, year ORDER BY persons DESC, place) AS rank
  FROM {_TIDY}
  WHERE section = 'COUNTRY' AND trim(place) NOT IN ('Total', 'Unknown')
    AND NOT starts_with(trim(place), 'All other') AND persons IS NOT NULL)
WHERE rank <= 10
"""

YEARBOOK_COUNTRY_TREND_SQL = f"""
SELECT report_id, line_no, last_residence AS place, {persons('y2014')} AS persons_2014,
       {persons('y2023')} AS persons_2023,
       {persons('y2023')} - {persons('y2014')} AS change,
       CASE WHEN {persons('y2014')} <> 0 THEN
            CAST({persons('y2023')} - {persons('y2014')} AS DOUBLE) / {persons('y2014')} END AS ratio
FROM {_SECTIONED}
WHERE NOT is_marker AND section = 'COUNTRY' AND trim(last_residence) <> 'Total'
"""

_CELLS = " + ".join(f"(CASE WHEN {{p}}(trim(y{y})) THEN 1 ELSE 0 END)" for y in _YEARS)

PROFILE_YEARBOOK_SQL = f"""
SELECT report_id, any_value(scope) AS scope, count(*) AS lines,
       count(*) FILTER (WHERE NOT is_marker AND section = 'REGION') AS region_rows,
       count(*) FILTER (WHERE NOT is_marker AND section = 'COUNTRY') AS country_rows,
       CAST(sum({" + ".join(f"(CASE WHEN trim(y{y}) = '-' THEN 1 ELSE 0 END)" for y in _YEARS)})
            AS BIGINT) AS zero_cells,
       CAST(sum({" + ".join(f"(CASE WHEN trim(y{y}) = 'D' THEN 1 ELSE 0 END)" for y in _YEARS)})
            AS BIGINT) AS withheld_cells,
       CAST(sum(CASE WHEN is_marker THEN 0 ELSE
            {" + ".join(f"(CASE WHEN y{y} IS NULL OR trim(y{y}) = '' THEN 1 ELSE 0 END)"
                        for y in _YEARS)} END) AS BIGINT) AS empty_cells
FROM {_SECTIONED} GROUP BY report_id
"""

_FINDINGS = " UNION ALL ".join(
    [f"SELECT report_id, line_no, 'label' AS column, 'label_spaces' AS issue, "
     f"last_residence AS raw FROM yearbook_raw "
     f"WHERE regexp_matches(last_residence, '^\\s|\\s$')",
     "SELECT report_id, line_no, 'label', 'footnote', last_residence FROM yearbook_raw "
     "WHERE regexp_matches(trim(last_residence), '[0-9]$')"]
    + [f"SELECT report_id, line_no, 'y{y}', CASE WHEN trim(y{y}) = 'D' THEN 'withheld' "
       f"ELSE 'unparsable' END, y{y} FROM {_SECTIONED} WHERE NOT is_marker AND y{y} IS NOT NULL "
       f"AND trim(y{y}) NOT IN ('', '-') "
       f"AND NOT regexp_full_match(trim(y{y}), '[0-9]{{1,3}}(,[0-9]{{3}})*')" for y in _YEARS])

YEARBOOK_VALIDATE_SQL = f"SELECT * FROM ({_FINDINGS})"

RESIDENCE_GRANTS_VS_NONCITIZENS_SQL = f"""
WITH r AS (SELECT * FROM yearbook_raw WHERE last_residence = 'Total'
           QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY line_no) = 1),
     g AS ({" UNION ALL ".join(
         f"SELECT report_id, {y} AS year, scope, {persons(f'y{y}')} AS granted FROM r"
         for y in range(2014, 2023))}),
     n AS (SELECT year, state_name AS scope, {total("b05001_006e")} AS noncitizens FROM extract_b
           WHERE state_name <> 'National' GROUP BY ALL
           UNION ALL
           SELECT year, 'National', {total("b05001_006e")} FROM extract_b GROUP BY ALL)
SELECT report_id, year, scope, granted, noncitizens,
       CASE WHEN noncitizens <> 0
            THEN 1000 * CAST(granted AS DOUBLE) / CAST(noncitizens AS DOUBLE) END AS per_thousand
FROM g LEFT JOIN n USING (year, scope)
"""
