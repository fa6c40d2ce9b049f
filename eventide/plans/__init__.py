"""Jobs over the input tables: each function takes ``(spark, data_dir)`` and returns a DataFrame.

Where a job's result is exactly defined, the module holds reference SQL
for it (DuckDB dialect, over views named like the tables) that the tests
compare against.
"""
