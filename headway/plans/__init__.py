"""Named queries over a directory of tables. Each query is a function that takes ``(spark, sf_dir)``.

Queries write any output to a new workspace and never modify their input. The ``*_sql`` modules
contain equivalent DuckDB queries, which the tests use as a reference.
"""
