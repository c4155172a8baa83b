"""Structured Streaming versions of the ingest, audit and alert jobs.

Every stream writes through ``foreachBatch`` into the same batch-partitioned
tables the batch jobs write (see :mod:`venuetrace.sources.store`), using the
stream's epoch as the batch id. A restarted query replays its last unfinished
epoch with the same id and the same input; a table that already holds that
epoch is left as it is and one that does not gets it, so no request is lost
or written twice. Nothing is dropped for lateness: there
are no watermarks, because a back-dated request is still a valid request.
"""
