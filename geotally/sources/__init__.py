"""Readers and writers for the stored tables and raw CSV extracts."""

from geotally.sources.tables import (
    read_table,
    scan_extract_typed,
    scan_survey_csv,
    scan_yearbook_csv,
    sink_csv,
    sink_parquet,
)

__all__ = ["read_table", "scan_extract_typed", "scan_survey_csv", "scan_yearbook_csv",
           "sink_csv", "sink_parquet"]
