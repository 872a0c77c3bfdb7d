"""geotally: population-survey and residence-yearbook analytics on Spark.

The package turns survey extracts (one wide row per year and county
subdivision), landed answers of the survey web API and sectioned yearbook
crosstabs into typed, tidy and aggregated DataFrames.  Every function takes
DataFrames (or a SparkSession and a table folder) and returns a lazy
DataFrame, so Catalyst sees one plan per question and can prune columns,
push filters into the Parquet scan and combine aggregates map-side.

Layout:

* ``functions``  column expressions shared by all jobs (typed values, FIPS
  normal form, yearbook cell parsing, JSON body checks).
* ``sources``    readers and writers (Parquet tables, raw CSV extracts).
* ``operators``  the data work, grouped by subject.
* ``plans``      named jobs binding the stored tables to operators.
* ``streaming``  Structured Streaming monitors over the landing table.
"""

__version__ = "0.1.0"
