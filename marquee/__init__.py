"""marquee: Spark-native analytics for streaming-media title catalogs.

The package turns a raw, text-typed title catalog (and a change feed of
corrections to it) into rankings, typical-title profiles, recommendations,
data-quality reports and catalog maintenance jobs.  Everything is a lazy
DataFrame transformation built from Spark's own operators, so Catalyst and
adaptive execution plan the work and it scales with the cluster.

Layout:

* ``marquee.functions``  column expressions (token lists, strict number parsing,
  rounding and formatting rules).
* ``marquee.sources``    table and CSV readers/writers.
* ``marquee.operators``  reusable DataFrame operators (frequency tables, top-k,
  newest-row picks, change-feed merging).
* ``marquee.plans``      end-to-end analyses and jobs; each ``*_job`` function
  takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``marquee.streaming``  Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
