"""Row-level validation of survey extracts with a quarantine output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.values import NUMBER_PATTERN, fips_normal
from geotally.operators.columns import spread, variable_columns

REASONS = ("placeholder", "unknown_state", "bad_year", "bad_value")


def survey_validation(survey: DataFrame, states: DataFrame, first_year: int = 2010,
                      last_year: int = 2022) -> DataFrame:
    """Every survey row with ``reason`` = its first failing check, or null.

    Checks, in order: ``placeholder`` (no geo_id), ``unknown_state`` (FIPS not
    in the state list, or a different name there), ``bad_year`` (outside the
    survey years) and ``bad_value`` (an estimate cell that is not null,
    blank, 'NA' or a number).  The state list is small and fixed, so its
    join is a broadcast chosen by Catalyst's size check.
    """
    ref = states.select(F.col("state_fips").alias("_ref_fips"),
                        F.col("state_name").alias("_ref_name"))
    rows = spread(survey).withColumn("_fips", fips_normal("state_fips", 2))
    joined = rows.join(ref, rows["_fips"] == ref["_ref_fips"], "left")
    # One lambda over the row's cells instead of a 60-way OR: the check is a
    # small expression however wide the extract is.
    cells = F.array(*[F.col(c).cast("string") for c in variable_columns(survey)])

    def bad(v):
        t = F.trim(v)
        return ~(v.isNull() | v.rlike(r"^\s*$") | (t == "NA") | t.rlike(NUMBER_PATTERN))

    bad_cell = F.exists(cells, bad)
    unknown_state = F.col("_ref_fips").isNull() | ~F.col("state_name").eqNullSafe(
        F.col("_ref_name"))
    reason = (F.when(F.col("geo_id").isNull(), "placeholder")
              .when(unknown_state, "unknown_state")
              .when(~F.col("year").between(first_year, last_year)
                    | F.col("year").isNull(), "bad_year")
              .when(bad_cell, "bad_value"))
    return joined.withColumn("reason", reason).drop("_fips", "_ref_fips", "_ref_name")


REPORT_COLUMNS = ["year", "state_fips", "state_name", "county_fips", "county_name",
                  "county_subdivision", "reason"]
