"""safeplay: Spark jobs for a national playground-safety register.

The library turns the register's raw feeds (facilities, equipment, inspection
verdicts, accident reports, manager pages and code lists) into cleaned staging
tables, the eight published tables, regional analytics and exports.  Every
job is a composition of DataFrame operations, so Catalyst plans it and the
cluster does the work; nothing passes through the driver.

Layout:

- ``functions``: column expressions (ids, keys, dates, text, regions, shares).
- ``operators``: reusable DataFrame operators (dedup, ranking, components,
  proximity joins, geocoding lookups).
- ``sources`` / ``sinks``: feed readers, XML page parsing, paged scans,
  CSV / JSON / Parquet / JDBC writers.
- ``plans``: the register's jobs, from cleaning to published tables and
  analytics.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one function per named job, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
