"""Operators that turn raw document tables into training data for language models.

Every operator takes a DataFrame and the names of the columns it reads, and
runs as Spark jobs over all rows.  ``queries`` applies them to a folder of
tables.  A null text counts as an empty one throughout.
"""
