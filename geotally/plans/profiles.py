"""Jobs profiling the survey extracts and comparing the two harvests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geotally.operators import conform, profiling
from geotally.outputs import run_folder
from geotally.plans.sqlparts import (EXTRACT_A_ESTIMATES, EXTRACT_B_ESTIMATES, FIPS_WIDTH,
                                     SURVEY_KEYS, fips, total, typed)
from geotally.sources.tables import read_table


def _b(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_b")


def _a(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_a")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Width, length, distinct states and counties, column kinds and types."""
    return profiling.profile_table(_b(spark, folder))


def variable_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and usable values per year and estimate."""
    return profiling.variable_coverage(_b(spark, folder))


def variable_stats_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean and sum of every estimate per year."""
    return profiling.variable_stats_by_year(_b(spark, folder))


def approx_distinct_geographies(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct subdivisions and counties per year."""
    return profiling.approx_distinct_geographies(_b(spark, folder))


def approx_variable_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of two counts per year."""
    return profiling.approx_variable_quantiles(_b(spark, folder))


def value_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cell kinds per variable in both extracts."""
    return profiling.value_quality_report({"extract_a": _a(spark, folder),
                                           "extract_b": _b(spark, folder)})


def geography_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counties, subdivisions, rows and placeholders per state and year."""
    return profiling.geography_counts(_b(spark, folder))


def subdivision_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Span of years and gaps per subdivision."""
    return profiling.subdivision_year_panel(_b(spark, folder))


def county_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Counties whose name changed, with the years of each name."""
    return profiling.county_name_changes(_b(spark, folder))


def survey_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by several rows that disagree in some value."""
    return profiling.survey_key_conflicts(_b(spark, folder))


def distinct_places_by_span(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Places of either extract, and of both, for every span of survey years.

    Stores one summary per extract and year under ``out`` and answers from these alone.
    """
    target = f"{run_folder(spark, 'distinct_places_by_span', out)}/places"
    profiling.place_sketches({name: read_table(spark, folder, name) for name in ("extract_a", "extract_b")}).write.mode(
        "overwrite").parquet(target)
    return profiling.places_by_span(spark.read.parquet(target), "extract_a", "extract_b")


def extract_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per year found in one extract only or in both."""
    return conform.extract_overlap_report(_a(spark, folder), _b(spark, folder))


def merged_variable_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows where the extracts disagree on a shared variable."""
    return conform.merged_variable_disagreement(_a(spark, folder), _b(spark, folder))


def survey_unpivot_long(spark: SparkSession, folder: str) -> DataFrame:
    """The older extract in long form, estimate beside margin."""
    return conform.survey_unpivot_long(_a(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_A_VARS = EXTRACT_A_ESTIMATES + [e[:-1] + "m" for e in EXTRACT_A_ESTIMATES]
_SPARK_TYPE = ("CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' "
               "WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END")

PROFILE_TABLE_SQL = f"""
SELECT (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
        WHERE table_name = 'extract_b') AS n_columns,
       (SELECT count(*) FROM extract_b) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT state_name FROM extract_b)) AS distinct_states,
       (SELECT count(*) FROM (SELECT DISTINCT county_name FROM extract_b)) AS distinct_counties,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
        WHERE table_name = 'extract_b' AND regexp_matches(column_name, '_[0-9]{{3}}e$'))
         AS estimate_columns,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns
        WHERE table_name = 'extract_b' AND regexp_matches(column_name, '_[0-9]{{3}}m$'))
         AS margin_columns,
       (SELECT list_sort(list(DISTINCT {_SPARK_TYPE})) FROM information_schema.columns
        WHERE table_name = 'extract_b') AS column_types
"""

VARIABLE_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT year, '{v}' AS variable, count(*) AS rows, count({typed(v)}) AS non_null "
    f"FROM extract_b GROUP BY year" for v in EXTRACT_B_ESTIMATES)

VARIABLE_STATS_BY_YEAR_SQL = " UNION ALL ".join(
    f"SELECT year, '{v}' AS variable, count({typed(v)}) AS n_values, "
    f"min({typed(v)}) AS min_value, max({typed(v)}) AS max_value, "
    f"avg(CAST({typed(v)} AS DOUBLE)) AS mean_value, {total(v)} AS total "
    f"FROM extract_b GROUP BY year" for v in EXTRACT_B_ESTIMATES)


def _quality(source: str, v: str) -> str:
    t = f"trim({v})"
    num = f"regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?')"
    blank = f"regexp_full_match({v}, '\\s*')"
    return (f"SELECT '{source}' AS source, '{v}' AS variable, count(*) AS rows, "
            f"count(*) FILTER (WHERE {v} IS NULL) AS null_cells, "
            f"count(*) FILTER (WHERE {t} = 'NA') AS na_cells, "
            f"count(*) FILTER (WHERE {blank}) AS blank_cells, "
            f"count(*) FILTER (WHERE {num} AND contains({t}, '.')) AS float_form, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {blank} AND {t} <> 'NA' "
            f"AND NOT {num}) AS unparsable, "
            f"count(*) FILTER (WHERE {num} AND TRY_CAST({t} AS DECIMAL(24,4)) <= -222222222) "
            f"AS sentinels FROM {source}")


VALUE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [_quality("extract_a", v) for v in _A_VARS]
    + [_quality("extract_b", v) for v in EXTRACT_B_ESTIMATES])

GEOGRAPHY_COUNTS_SQL = f"""
SELECT year, state_name, count(*) AS rows,
       count(*) FILTER (WHERE geo_id IS NULL) AS placeholder_rows,
       count(DISTINCT {fips('county_fips', 3)}) AS counties,
       count(DISTINCT CASE WHEN county_subdivision IS NOT NULL THEN
             ({fips('county_fips', 3)}, {fips('county_subdivision', 5)}) END) AS subdivisions
FROM extract_b GROUP BY year, state_name
"""

SUBDIVISION_YEAR_PANEL_SQL = f"""
SELECT state_fips, county_fips, county_subdivision, first_year, last_year, years_present,
       CAST(last_year - first_year + 1 - years_present AS INTEGER) AS gaps
FROM (SELECT {fips('state_fips', 2)} AS state_fips, {fips('county_fips', 3)} AS county_fips,
             {fips('county_subdivision', 5)} AS county_subdivision,
             min(year) AS first_year, max(year) AS last_year,
             CAST(count(DISTINCT year) AS INTEGER) AS years_present
      FROM extract_b WHERE county_subdivision IS NOT NULL GROUP BY 1, 2, 3)
"""

COUNTY_NAME_CHANGES_SQL = f"""
WITH n AS (SELECT {fips('state_fips', 2)} AS state_fips, {fips('county_fips', 3)} AS county_fips,
                  county_name, min(year) AS first_year, max(year) AS last_year
           FROM extract_b WHERE county_name IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM n WHERE (state_fips, county_fips) IN
  (SELECT (state_fips, county_fips) FROM n GROUP BY 1 HAVING count(*) > 1)
"""

_B_OTHERS = EXTRACT_B_ESTIMATES
_KEY_LIST = ", ".join(SURVEY_KEYS)

SURVEY_KEY_CONFLICTS_SQL = f"""
SELECT {_KEY_LIST}, count(*) AS rows,
       count(DISTINCT ({", ".join(_B_OTHERS)})) AS distinct_rows,
       list_sort(list_filter([{", ".join(
           f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
           f"THEN '{c}' END" for c in _B_OTHERS)}], lambda x: x IS NOT NULL)) AS differing_columns
FROM extract_b GROUP BY ALL HAVING count(DISTINCT ({", ".join(_B_OTHERS)})) > 1
"""

_NORMAL_KEYS = ", ".join(fips(k, FIPS_WIDTH[k]) + f" AS {k}" if k in FIPS_WIDTH else k
                         for k in SURVEY_KEYS)

EXTRACT_OVERLAP_REPORT_SQL = f"""
WITH ka AS (SELECT DISTINCT {_NORMAL_KEYS} FROM extract_a),
     kb AS (SELECT DISTINCT {_NORMAL_KEYS} FROM extract_b),
     k AS (SELECT *, 1 AS a, 0 AS b FROM ka UNION ALL SELECT *, 0, 1 FROM kb),
     g AS (SELECT {_KEY_LIST}, max(a) AS a, max(b) AS b FROM k GROUP BY ALL)
SELECT year, count(*) FILTER (WHERE a = 1) AS keys_a, count(*) FILTER (WHERE b = 1) AS keys_b,
       count(*) FILTER (WHERE a = 1 AND b = 1) AS keys_both,
       count(*) FILTER (WHERE a = 1 AND b = 0) AS keys_a_only,
       count(*) FILTER (WHERE a = 0 AND b = 1) AS keys_b_only
FROM g GROUP BY year
"""

_SHARED = ["b05001_001e", "b05001_005e", "b05001_006e"]

MERGED_VARIABLE_DISAGREEMENT_SQL = f"""
WITH a AS (SELECT {_NORMAL_KEYS}, {", ".join(_SHARED)} FROM extract_a),
     b AS (SELECT {_NORMAL_KEYS}, {", ".join(_SHARED)} FROM extract_b),
     m AS (SELECT {", ".join(f"a.{k} AS {k}" for k in SURVEY_KEYS)},
                  {", ".join(f"a.{v} AS {v}_x, b.{v} AS {v}_y" for v in _SHARED)}
           FROM a JOIN b ON {" AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in SURVEY_KEYS)})
SELECT * FROM ({" UNION ALL ".join(
    f"SELECT {_KEY_LIST}, '{v}' AS variable, {typed(v + '_x')} AS value_a, "
    f"{typed(v + '_y')} AS value_b FROM m" for v in _SHARED)})
WHERE value_a IS DISTINCT FROM value_b
"""

SURVEY_UNPIVOT_LONG_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT year, {fips('state_fips', 2)} AS state_fips, {fips('county_fips', 3)} AS county_fips, "
    f"{fips('county_subdivision', 5)} AS county_subdivision, state_name, county_name, "
    f"'{e}' AS variable, {typed(e)} AS estimate, {typed(e[:-1] + 'm')} AS margin FROM extract_a"
    for e in EXTRACT_A_ESTIMATES) + ") WHERE estimate IS NOT NULL OR margin IS NOT NULL"


def merge_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The two harvests joined on their nine keys (FIPS normalised, null-safe)."""
    return conform.merge_extracts(_a(spark, folder), _b(spark, folder))


def merge_stored_extracts(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """The two harvests stored in buckets and merged from there without a shuffle.

    The tables are named ``<prefix>_a`` and ``<prefix>_b``, by default anew in each run.
    """
    prefix = prefix or f"extract_{uuid.uuid4().hex}"
    conform.store_for_merging(_a(spark, folder), f"{prefix}_a")
    conform.store_for_merging(_b(spark, folder), f"{prefix}_b")
    return conform.merge_stored(spark, f"{prefix}_a", f"{prefix}_b")


def combined_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of both harvests in one table that has the variables of both."""
    return conform.combine_extracts([_b(spark, folder), _a(spark, folder)])


def _merge_sql() -> str:
    a_vars = EXTRACT_A_ESTIMATES + [e[:-1] + "m" for e in EXTRACT_A_ESTIMATES]
    shared = [c for c in a_vars if c in EXTRACT_B_ESTIMATES]
    cols = [f"a.{k} AS {k}" for k in SURVEY_KEYS]
    cols += [f"a.{c} AS {c}_x" if c in shared else f"a.{c} AS {c}" for c in a_vars]
    cols += [f"b.{c} AS {c}_y" if c in shared else f"b.{c} AS {c}" for c in EXTRACT_B_ESTIMATES]
    return f"""
WITH a AS (SELECT {_NORMAL_KEYS}, {", ".join(a_vars)} FROM extract_a),
     b AS (SELECT {_NORMAL_KEYS}, {", ".join(EXTRACT_B_ESTIMATES)} FROM extract_b)
SELECT {", ".join(cols)}
FROM a JOIN b ON {" AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in SURVEY_KEYS)}
"""


MERGE_EXTRACTS_SQL = _merge_sql()

MERGE_STORED_EXTRACTS_SQL = MERGE_EXTRACTS_SQL

COMBINED_EXTRACTS_SQL = f"""
SELECT {_NORMAL_KEYS}, * EXCLUDE ({", ".join(SURVEY_KEYS)}) FROM extract_b
UNION ALL BY NAME
SELECT {_NORMAL_KEYS}, * EXCLUDE ({", ".join(SURVEY_KEYS)}) FROM extract_a
"""
