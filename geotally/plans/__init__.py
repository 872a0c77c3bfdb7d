"""Named jobs: each binds the stored tables in a folder to the operators.

Every job has the signature ``job(spark, folder, **parameters)`` and returns
a lazy DataFrame.  Modules also hold reference SQL (DuckDB dialect, over
views named like the stored tables) for jobs whose result SQL can state
exactly; the tests compare both.
"""
