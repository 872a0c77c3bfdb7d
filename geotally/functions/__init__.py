"""Column expressions shared by the jobs; all are built-in Spark functions."""
from geotally.functions.values import (
    NUMBER_PATTERN,
    fips_normal,
    is_number,
    persons,
    sum_total,
    typed_value,
)

__all__ = ["NUMBER_PATTERN", "fips_normal", "is_number",
           "persons", "sum_total", "typed_value"]
