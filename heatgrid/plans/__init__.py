"""End-to-end jobs and ready-to-run queries over a folder of stored tables.

Each query function takes ``(spark, data_dir)`` plus keyword parameters with
the production defaults, reads the tables it needs from ``data_dir`` and
returns a DataFrame.  Jobs that write take their output locations as
arguments; the query functions give them a fresh folder under the session's
shared checkpoint folder.
"""
