"""Transit-trip analytics on Spark.

The package turns raw GPS trip exports and passenger records into one
deduplicated ``trips`` table, enriches it with weather and peak-hour flags,
and derives route dimensions, summaries, reports, data-quality checks and
flat-file exports.  Everything is expressed as DataFrame transformations so
that Catalyst plans the work and the cluster runs it.

Layout:

- ``functions``  column expressions (parsing, measures, keys, weather rules)
- ``operators``  DataFrame -> DataFrame steps (normalize, clean, enrich, ...)
- ``sources``    readers for landed files, CSV/Parquet layouts, weather cache
- ``sinks``      writers: Parquet tables, atomic publishing, CSV exports
- ``plans``      composite runs (unify, full rebuild, incremental merge, ...)
- ``streaming``  Structured Streaming versions of the passenger jobs
- ``jobs``       ready-to-run jobs over a folder of raw tables
"""

__all__ = ["schemas", "session"]
