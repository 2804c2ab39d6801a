"""Jobs and queries for each study, built from the operators.

In each package, `queries.py` defines functions that take a SparkSession and a data directory, the
other modules contain the underlying jobs and transformations, and `sql/` contains the reference
SQL that tests compare query results against.
"""
