"""Trip-record analytics on Apache Spark.

The package turns taxi-trip records -- typed trip tables, raw comma-separated
trip files and saved tab-separated count reports -- into the usual fleet
analyses: mean distance and duration per period, pickups per location cell and
per weekday with ranked reports, data-quality checks, approximate summaries,
spatial grouping, a duration model and streaming versions of the running
counts.  Every analysis is a Spark DataFrame plan; Python only builds plans.

Layout:

* ``functions`` -- column expressions (calendar parts, location cells, strict
  field parsing).
* ``operators`` -- reusable DataFrame-to-DataFrame steps (latest delivery per
  trip, distributed positions, ties at the maximum, exact quantiles, iterative
  clustering and connected regions).
* ``sources`` -- readers and writers: trip tables, raw trip text files,
  saved count reports, tab-separated report folders with an overlap guard.
* ``plans`` -- the analyses themselves, each callable as ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of ingest and running counts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
