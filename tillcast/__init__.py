"""tillcast: store sales and city weather, as Spark DataFrame jobs.

The package loads receipt lines and JSON weather readings, cleans and
validates them, keeps a daily per-store sales-and-weather mart current with
repeatable upserts, and produces correlation, ranking and daily reports.

Layout:

* ``functions``  -- column expressions (rounding, JSON fields, labels, time).
* ``operators``  -- pure DataFrame -> DataFrame steps, lazy, never collected.
* ``sources``    -- readers and writers: warehouse tables, landed files,
  CSV, JDBC, report exports and the run log.
* ``streaming``  -- Structured Streaming forms of the weather jobs.
* ``plans``      -- the scheduled jobs, and one runner per named query that
  takes ``(spark, folder)`` and returns a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
