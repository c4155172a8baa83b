"""Venue visit logging and exposure tracing on Apache Spark.

The package turns registrations, single and family check-ins and check-outs,
case declarations and log-in requests into Spark DataFrames and answers, for a
whole population at once, where each person has been, who was at a venue when a
recent case was there, and until when they should monitor their health.

Layout:

* ``schemas``      explicit schemas of every stored table and request table
* ``sources``      reading tables, idempotent partitioned appends, stores
* ``functions``    column expressions (local time, text dates, numbering)
* ``operators``    DataFrame -> DataFrame jobs (exposure, history, ingest, ...)
* ``streaming``    Structured Streaming versions of the ingest and alert jobs
* ``plans``        ready-made jobs of ``(spark, table_root)`` with default parameters
"""

__version__ = "0.1.0"
