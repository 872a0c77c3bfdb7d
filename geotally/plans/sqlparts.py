"""SQL fragments (DuckDB dialect) used to spell the reference queries.

They restate the typing rules of :mod:`geotally.functions.values` in SQL so
the reference queries stay readable.
"""

from __future__ import annotations


def typed(c: str) -> str:
    """Typed survey value of text column ``c``."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(24,4)) END)")


def total(c: str) -> str:
    """Sum of typed values as DECIMAL(38,4)."""
    return f"CAST(sum({typed(c)}) AS DECIMAL(38,4))"


def fips(c: str, width: int) -> str:
    """FIPS normal form of ``c``."""
    d = f"regexp_extract({c}, '^([0-9]+)(\\.0)?$', 1)"
    return (f"(CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN regexp_full_match({c}, '[0-9]+(\\.0)?') THEN "
            f"(CASE WHEN length({d}) >= {width} THEN {d} ELSE lpad({d}, {width}, '0') END) "
            f"ELSE {c} END)")


def persons(c: str) -> str:
    """Persons of a yearbook cell."""
    return (f"(CASE WHEN trim({c}) = '-' THEN CAST(0 AS BIGINT) "
            f"WHEN regexp_full_match(trim({c}), '[0-9]{{1,3}}(,[0-9]{{3}})*') "
            f"THEN CAST(replace(trim({c}), ',', '') AS BIGINT) END)")


def ratio(num: str, den: str) -> str:
    """num / den as DOUBLE; null when den is 0 or either is null."""
    return f"(CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


#: Keys of the survey extracts in their stored order.
SURVEY_KEYS = ["year", "state_fips", "state_name", "county_fips", "county_name",
               "geo_id", "state", "county", "county_subdivision"]
FIPS_WIDTH = {"state_fips": 2, "state": 2, "county_fips": 3, "county": 3,
              "county_subdivision": 5}

#: The 60 estimate columns of the current survey extract, in stored order.
EXTRACT_B_ESTIMATES = (
    [f"b05001_{i:03d}e" for i in range(1, 7)]
    + [f"b05002_{i:03d}e" for i in range(1, 16)]
    + [f"b05003_{i:03d}e" for i in range(1, 24)]
    + [f"b05003{g}_{line}e" for g in "abcdefhi" for line in ("001", "023")]
)

#: The 11 estimates of the older extract (each has a margin column ending 'm').
EXTRACT_A_ESTIMATES = ["b05001_001e", "b05001_005e", "b05001_006e", "b05007_005e",
                       "b17025_002e", "b17025_004e", "b23006_007e", "b15012_002e",
                       "b15012_003e", "b25075_002e", "b27020_003e"]
