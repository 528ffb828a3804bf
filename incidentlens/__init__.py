"""Spark jobs for a city's incident-report feed.

The package ingests a paged JSON feed into a keyed store, types and cleans
the records with quality metrics, assigns each incident to polygon zones with
a distributed point-in-polygon join, and computes the dashboard datasets
(faceted counts, daily trends, reporting-delay distributions and map tables).

Layout:

* ``functions`` - ``Column`` builders (timestamp rules, names, geometry text).
* ``sources``   - readers and writers (the paged feed as a Spark data source,
  feed landing, versioned store, zones and GeoJSON files, CSV, JDBC).
* ``operators`` - ``DataFrame -> DataFrame`` transformations (merge, cleaning,
  spatial join, aggregations).
* ``plans``     - the daily jobs and the dashboard datasets composed from the
  operators, plus ``tables`` functions that run each dataset over a folder of
  Parquet tables.
* ``streaming`` - the feed landing read as a stream and merged per batch.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
