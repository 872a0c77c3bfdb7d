"""Streaming monitors of the landing table, run to the end of what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.streaming import landing

LANDING = "api_responses"


def _source(folder: str) -> str:
    return f"{folder.rstrip('/')}/{LANDING}.parquet"


def landing_progress_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly attempts, failures, empty answers and records of the landing table."""
    return landing.run_landing_progress(spark, _source(folder))


def harvest_completion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and state: counties listed and answered, requests pending."""
    return landing.run_completion(spark, _source(folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_GOOD = "(json_valid(body) AND json_type(body) = 'ARRAY')"

LANDING_PROGRESS_BY_HOUR_SQL = f"""
WITH once AS (SELECT DISTINCT request_id, landed_at, error,
                     CASE WHEN {_GOOD} THEN json_array_length(body) END AS size
              FROM api_responses)
SELECT CAST(date_trunc('hour', landed_at) AS TIMESTAMP) AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE size = 0) AS empty,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS records
FROM once GROUP BY 1
"""

HARVEST_COMPLETION_STREAM_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY year, geo_in, geo_for, fields
             ORDER BY attempt DESC, landed_at DESC, request_id DESC) AS rn FROM api_responses)
           WHERE rn = 1),
     r AS (SELECT year, state_fips, county_fips, geo_for, error,
                  CASE WHEN {_GOOD} THEN json_array_length(body) END AS size FROM f),
     l AS (SELECT DISTINCT year, state_fips, unnest(CASE WHEN {_GOOD} THEN CAST(body AS JSON[]) END) ->> 'county' AS county
           FROM api_responses
           WHERE geo_for = 'county:*' AND error IS NULL AND {_GOOD}),
     s AS (SELECT year, state_fips,
                  count(DISTINCT CASE WHEN starts_with(geo_for, 'county subdivision:')
                        AND error IS NULL AND size > 0 THEN county_fips END) AS counties_answered,
                  count(*) FILTER (WHERE error IS NOT NULL OR size IS NULL) AS pending
           FROM r GROUP BY 1, 2)
SELECT s.year, s.state_fips,
       (SELECT count(*) FROM l WHERE l.year = s.year AND l.state_fips = s.state_fips)
         AS counties_listed,
       s.counties_answered, s.pending, s.pending = 0 AS complete
FROM s
"""
