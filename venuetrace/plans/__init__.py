"""Ready-made jobs: functions of ``(spark, root)`` that read the tables under a
folder, apply one operator with its default parameters and return the result.

Each job module also holds DuckDB SQL for the jobs whose answer SQL can state;
the test suite runs it over the same Parquet tables and compares.
"""
