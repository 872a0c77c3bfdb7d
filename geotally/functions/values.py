"""Typed views of the raw text cells.

Survey extracts store every estimate as text ('1234', '1234.0', 'NA', '',
sentinels such as '-666666666'); FIPS codes may have lost their leading
zeros in a numeric round trip ('6', '51.0'); yearbook cells are counts with
thousands separators, '-' for zero and 'D' for withheld.  These helpers turn
such text into typed columns with JVM-side expressions only, so they stay
inside whole-stage code generation and can be pushed below shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of one typed survey value and of a sum of them.
VALUE_TYPE = "decimal(24,4)"
TOTAL_TYPE = "decimal(38,4)"

#: A number: optional sign, digits, optional fraction (after trimming).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

#: A yearbook count: digits grouped in threes by commas.
COUNT_PATTERN = r"^[0-9]{1,3}(,[0-9]{3})*$"

#: Widths of the FIPS codes in normal form.
FIPS_WIDTHS = {
    "state_fips": 2, "state": 2,
    "county_fips": 3, "county": 3,
    "county_subdivision": 5,
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_value(c: str | Column) -> Column:
    """Trimmed text as decimal(24,4); null, empty, 'NA' and other text give null.

    '12' and '12.0' are equal; negative sentinels stay as written.  Only text
    matching :data:`NUMBER_PATTERN` is cast, so forms a generic cast would
    accept (exponents, 'Infinity') do not slip through.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(VALUE_TYPE))


def sum_total(c: str | Column) -> Column:
    """Sum of the typed values of a column as decimal(38,4); null when none."""
    return F.sum(typed_value(c)).cast(TOTAL_TYPE)


def is_number(c: str | Column) -> Column:
    """True when the trimmed text is a plain number (sign, digits, fraction)."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def fips_normal(c: str | Column, width: int) -> Column:
    """FIPS normal form of a code column.

    Digits, optionally followed by '.0', lose the fraction and are left-padded
    with zeros to ``width``; longer codes are kept whole (``lpad`` alone would
    cut them).  Null stays null; other text is left as written.
    """
    raw = _col(c)
    digits = F.regexp_extract(raw, r"^([0-9]+)(\.0)?$", 1)
    padded = F.when(F.length(digits) >= width, digits).otherwise(
        F.lpad(digits, width, "0"))
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(
        raw.rlike(r"^[0-9]+(\.0)?$"), padded).otherwise(raw)


def persons(c: str | Column) -> Column:
    """Persons in a yearbook cell as bigint.

    Trimmed text: '-' is 0; digits with comma thousands separators give that
    number (null if it does not fit a bigint); null, blank, 'D' or any other
    text gives null.
    """
    t = F.trim(_col(c))
    return (F.when(t == "-", F.lit(0).cast("bigint"))
            .when(t.rlike(COUNT_PATTERN),
                  F.regexp_replace(t, ",", "").try_cast("bigint")))
