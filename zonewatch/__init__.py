"""zonewatch: community-safety analytics on Spark.

Residents report incidents in named zones; zones carry a safety score and a
high-risk flag; administrators publish alerts; trips between two zones are
rated. This package turns those tables (and the web API's request log) into
DataFrame jobs: scoring and ranking zones, feeds and search, dashboards,
ingest of logged submissions, batch changes, data-quality checks and
Structured Streaming upkeep of the same results.

Every operator is a pure function from DataFrames to a DataFrame. Jobs that
read a folder of tables live in :mod:`zonewatch.plans`.
"""

__version__ = "0.1.0"
