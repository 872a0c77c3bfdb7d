"""Jobs over the landing table of the survey web API (``api_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import conform, harvest, quality
from geotally.operators.columns import estimate_columns
from geotally.outputs import run_folder
from geotally.plans.sqlparts import EXTRACT_B_ESTIMATES, fips, typed
from geotally.sources.tables import read_table

LANDING = "api_responses"


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING)


def request_grid(spark: SparkSession, folder: str, first_year: int = 2010,
                 last_year: int = 2022) -> DataFrame:
    """County-list requests for every year and state."""
    return harvest.request_grid(read_table(spark, folder, "states"), first_year, last_year)


def discover_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's counties per year from the landed county lists."""
    return harvest.discover_counties(_landing(spark, folder))


def latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The final attempt of every request."""
    return harvest.latest_responses(_landing(spark, folder))


def harvest_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Harvest failures per year and state."""
    return harvest.harvest_error_report(_landing(spark, folder))


def harvest_resume_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that must be sent again."""
    return harvest.harvest_resume_pending(_landing(spark, folder))


def response_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed subdivision answers as one row per object key."""
    return harvest.response_records(_landing(spark, folder))


def subdivision_request_plan(spark: SparkSession, folder: str, batch_size: int = 20) -> DataFrame:
    """Second-stage requests: discovered counties times variable batches."""
    counties = harvest.discover_counties(_landing(spark, folder))
    variables = estimate_columns(read_table(spark, folder, "extract_b"))
    return harvest.subdivision_request_plan(counties, variables, batch_size)


def missing_geographies(spark: SparkSession, folder: str) -> DataFrame:
    """Listed counties without rows in the current extract."""
    counties = harvest.discover_counties(_landing(spark, folder))
    return harvest.missing_geographies(counties, read_table(spark, folder, "extract_b"))


def survey_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows rebuilt from the landed subdivision answers.

    Final attempts only; the batches of a subdivision are combined into one
    wide row over the current extract's 60 estimates; counties whose answers
    are all empty keep one placeholder row.
    """
    landed = _landing(spark, folder)
    variables = estimate_columns(read_table(spark, folder, "extract_b"))
    return harvest.landed_to_survey(landed, variables, keep_empty=True)


def landed_vs_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The re-harvest (rebuilt from landed answers) against the current extract,
    per year, state and variable."""
    extract = read_table(spark, folder, "extract_b")
    variables = estimate_columns(extract)
    landed = survey_from_landing(spark, folder)
    # The re-harvest's years, read from one column of the landing table.
    years = sorted(r[0] for r in _landing(spark, folder)
                   .where(F.col("geo_for").startswith(harvest.SUBDIVISIONS))
                   .select("year").distinct().collect())
    return conform.compare_harvests(landed, extract, variables, years)


def survey_validate_quarantine(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    """Validate every survey row; valid rows and quarantined rows go to two tables.

    One pass writes both as folders of ``<out>``, partitioned by year:
    ``table=survey`` (valid rows as read) and ``table=quarantine`` (failing rows with
    their reason).  Returns one report row per input row, read back from them.
    """
    target = run_folder(spark, "survey_validate_quarantine", out)
    checked = quality.survey_validation(read_table(spark, folder, "extract_b"),
                                        read_table(spark, folder, "states"))
    checked = checked.withColumn("table", F.when(F.col("reason").isNull(), "survey")
                                 .otherwise("quarantine"))
    checked.write.mode("overwrite").partitionBy("table", "year").parquet(target)
    return spark.read.schema(checked.schema).parquet(target).select(*quality.REPORT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_GOOD = "(json_valid(body) AND json_type(body) = 'ARRAY')"
_FINAL = """(SELECT * FROM (SELECT *, row_number() OVER (
               PARTITION BY year, geo_in, geo_for, fields
               ORDER BY attempt DESC, landed_at DESC, request_id DESC) AS _rn
             FROM api_responses) WHERE _rn = 1)"""

REQUEST_GRID_SQL = """
SELECT CAST(y.year AS INTEGER) AS year, s.state_fips, s.state_name, 'county:*' AS geo_for,
       'state:' || s.state_fips AS geo_in, ['NAME'] AS fields
FROM states s, range(2010, 2023) y(year)
"""

DISCOVER_COUNTIES_SQL = f"""
WITH o AS (SELECT year, state_fips, state_name, landed_at, request_id,
                  unnest(CASE WHEN {_GOOD} THEN CAST(body AS JSON[]) END) AS o
           FROM api_responses
           WHERE geo_for = 'county:*' AND error IS NULL),
     c AS (SELECT year, state_fips, state_name, landed_at, request_id,
                  o ->> 'county' AS county_fips, o ->> 'NAME' AS county_name FROM o)
SELECT year, state_fips, arg_max(state_name, (landed_at, request_id)) AS state_name, county_fips,
       arg_max(county_name, (landed_at, request_id)) AS county_name
FROM c GROUP BY year, state_fips, county_fips
"""

LATEST_RESPONSES_SQL = f"""
SELECT request_id, attempt, year, state_fips, state_name, county_fips, county_name, fields,
       geo_for, geo_in, requested_at, landed_at, body, error FROM {_FINAL}
"""

_OUTCOMES = f"""(SELECT f.*, a.attempts, a.failed_ids,
        CASE WHEN {_GOOD.replace('body', 'f.body')} THEN json_array_length(f.body) END AS size
 FROM {_FINAL} f JOIN (SELECT year, geo_in, geo_for, fields, count(DISTINCT request_id) AS attempts,
                              count(DISTINCT CASE WHEN error IS NOT NULL THEN request_id END)
                                AS failed_ids
                       FROM api_responses GROUP BY ALL) a
 USING (year, geo_in, geo_for, fields))"""

HARVEST_ERROR_REPORT_SQL = f"""
SELECT year, state_fips, any_value(state_name) AS state_name, count(*) AS requests,
       CAST(sum(failed_ids) AS BIGINT) AS failed_attempts,
       count(*) FILTER (WHERE error IS NOT NULL) AS still_failed,
       count(*) FILTER (WHERE error IS NULL AND size IS NULL) AS unparsable,
       count(*) FILTER (WHERE size = 0) AS empty
FROM {_OUTCOMES} GROUP BY year, state_fips
"""

HARVEST_RESUME_PENDING_SQL = f"""
SELECT year, state_fips, county_fips, geo_for, geo_in, fields, attempts, error AS last_error
FROM {_OUTCOMES} WHERE error IS NOT NULL OR size IS NULL
"""

RESPONSE_RECORDS_SQL = f"""
WITH once AS (SELECT DISTINCT request_id, year, state_fips, county_fips, body FROM api_responses
              WHERE starts_with(geo_for, 'county subdivision:') AND {_GOOD}),
     objs AS (SELECT request_id, year, state_fips, county_fips,
                     unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position, body
              FROM once),
     kv AS (SELECT request_id, year, state_fips, county_fips, position,
                   body -> ('$[' || position || ']') AS o FROM objs)
SELECT request_id, year, state_fips, county_fips, CAST(position AS INTEGER) AS position,
       k AS key,
       CASE json_type(o -> ('$."' || k || '"')) WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN o ->> ('$."' || k || '"')
            ELSE CAST(o -> ('$."' || k || '"') AS VARCHAR) END AS value
FROM (SELECT *, unnest(json_keys(o)) AS k FROM kv)
"""

_BATCHES = [EXTRACT_B_ESTIMATES[i:i + 20] for i in range(0, len(EXTRACT_B_ESTIMATES), 20)]

SUBDIVISION_REQUEST_PLAN_SQL = f"""
WITH c AS ({DISCOVER_COUNTIES_SQL}),
     b AS (SELECT * FROM (VALUES {", ".join(
         f"({i + 1}, [{', '.join(repr(v.upper()) for v in b)}])" for i, b in enumerate(_BATCHES))})
           t(batch, fields))
SELECT c.year, c.state_fips, c.county_fips, b.batch, c.county_name, b.fields,
       'county subdivision:*' AS geo_for,
       'state:' || c.state_fips || ' county:' || c.county_fips AS geo_in
FROM c, b
"""

MISSING_GEOGRAPHIES_SQL = f"""
WITH c AS ({DISCOVER_COUNTIES_SQL})
SELECT year, state_fips, county_fips, county_name FROM c
WHERE NOT EXISTS (SELECT 1 FROM extract_b e WHERE e.year = c.year
                    AND {fips('e.state_fips', 2)} = c.state_fips
                    AND {fips('e.county_fips', 3)} = c.county_fips)
"""


def _from_landing_sql() -> str:
    codes = [v.upper() for v in EXTRACT_B_ESTIMATES]
    pivot = ", ".join(f"max(CASE WHEN k = '{c}' THEN v END) AS {c.lower()}" for c in codes)
    return f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY year, geo_in, geo_for, fields
             ORDER BY attempt DESC, landed_at DESC, request_id DESC) AS rn
           FROM api_responses WHERE starts_with(geo_for, 'county subdivision:')) WHERE rn = 1),
     o AS (SELECT year, state_fips, county_fips, state_name, county_name,
                  unnest(CASE WHEN {_GOOD} THEN CAST(body AS JSON[]) END) AS o
           FROM f WHERE error IS NULL),
     kv AS (SELECT year, state_fips, county_fips, state_name, county_name, o ->> 'GEO_ID' AS geo_id, o ->> 'state' AS state,
                   o ->> 'county' AS county, o ->> 'county subdivision' AS county_subdivision,
                   k, CASE json_type(o -> ('$."' || k || '"')) WHEN 'NULL' THEN NULL
                        WHEN 'VARCHAR' THEN o ->> ('$."' || k || '"')
                        ELSE CAST(o -> ('$."' || k || '"') AS VARCHAR) END AS v
            FROM (SELECT *, unnest(json_keys(o)) AS k FROM o)),
     w AS (SELECT year, state_fips, county_fips, geo_id, state, county, county_subdivision,
                  max(state_name) AS state_name, max(county_name) AS county_name, {pivot}
           FROM kv GROUP BY ALL),
     e AS (SELECT year, state_fips, county_fips, max(state_name) AS state_name,
                  max(county_name) AS county_name FROM f GROUP BY ALL
           HAVING count(*) = count(*) FILTER (
             WHERE error IS NULL AND (CASE WHEN {_GOOD} THEN json_array_length(body) END) = 0))
SELECT w.year, w.state_fips, w.state_name, w.county_fips, w.county_name,
       {", ".join("w." + c.lower() for c in codes)}, w.geo_id, w.state, w.county,
       w.county_subdivision
FROM w
UNION ALL
SELECT e.year, e.state_fips, e.state_name, e.county_fips, e.county_name,
       {", ".join("NULL" for _ in codes)}, NULL, NULL, NULL, NULL
FROM e
"""


SURVEY_FROM_LANDING_SQL = _from_landing_sql()


def _landed_vs_extract_sql() -> str:
    vs = EXTRACT_B_ESTIMATES
    keys = (f"year, {fips('state_fips', 2)} AS state_fips, {fips('county_fips', 3)} AS county_fips, "
            f"{fips('county_subdivision', 5)} AS county_subdivision")
    years = ("(SELECT DISTINCT year FROM api_responses "
             "WHERE starts_with(geo_for, 'county subdivision:'))")

    def side(source: str) -> str:
        return (f"SELECT year, state_fips, county_fips, county_subdivision, "
                f"count(DISTINCT ({', '.join(vs)})) = 1 AS clear, "
                + ", ".join(f"any_value({v}) AS {v}" for v in vs)
                + f" FROM (SELECT {keys}, {', '.join(vs)} FROM {source} "
                  f"WHERE county_subdivision IS NOT NULL AND year IN {years}) GROUP BY ALL")

    melted = " UNION ALL ".join(
        f"SELECT coalesce(l.year, e.year) AS year, coalesce(l.state_fips, e.state_fips) AS state_fips, "
        f"'{v}' AS variable, l.clear IS NOT NULL AS in_l, e.clear IS NOT NULL AS in_e, "
        f"coalesce(l.clear AND e.clear, false) AS clear, {typed('l.' + v)} AS a, "
        f"{typed('e.' + v)} AS b FROM l FULL OUTER JOIN e "
        f"USING (year, state_fips, county_fips, county_subdivision)" for v in vs)
    return f"""
WITH landed AS ({SURVEY_FROM_LANDING_SQL}),
     l AS ({side('landed')}),
     e AS ({side('extract_b')}),
     m AS ({melted})
SELECT year, state_fips, variable,
       count(*) FILTER (WHERE in_l AND in_e) AS subdivisions_both,
       count(*) FILTER (WHERE in_l AND in_e AND clear AND a IS NOT DISTINCT FROM b) AS equal,
       count(*) FILTER (WHERE in_l AND in_e AND clear AND a IS DISTINCT FROM b) AS different,
       count(*) FILTER (WHERE in_l AND in_e AND NOT clear) AS ambiguous,
       count(*) FILTER (WHERE in_l AND NOT in_e) AS landed_only,
       count(*) FILTER (WHERE in_e AND NOT in_l) AS extract_only
FROM m GROUP BY year, state_fips, variable
"""


LANDED_VS_EXTRACT_SQL = _landed_vs_extract_sql()


def _validate_sql() -> str:
    bad = " OR ".join(
        f"NOT ({c} IS NULL OR regexp_full_match({c}, '\\s*') OR trim({c}) = 'NA' "
        f"OR regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?'))"
        for c in EXTRACT_B_ESTIMATES)
    return f"""
SELECT e.year, e.state_fips, e.state_name, e.county_fips, e.county_name, e.county_subdivision,
       CASE WHEN e.geo_id IS NULL THEN 'placeholder'
            WHEN s.state_fips IS NULL OR e.state_name IS DISTINCT FROM s.state_name
              THEN 'unknown_state'
            WHEN e.year IS NULL OR e.year NOT BETWEEN 2010 AND 2022 THEN 'bad_year'
            WHEN {bad} THEN 'bad_value' END AS reason
FROM extract_b e LEFT JOIN states s ON {fips('e.state_fips', 2)} = s.state_fips
"""


SURVEY_VALIDATE_QUARANTINE_SQL = _validate_sql()
