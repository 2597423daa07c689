"""saltmarsh: skew-aware batch and streaming analytics on Spark DataFrames.

The package is a set of small, lazy ``DataFrame -> DataFrame`` operators and
the jobs built from them:

* ``functions``  column expressions (amount buckets, UTC dates, salts, sizes)
* ``sources``    table reads with declared schemas, sinks, file inventories,
                 reproducible synthetic data
* ``operators``  joins (broadcast, salted, adaptive), profiles, layout,
                 data checks, lineage, run-log and reliability analytics
* ``plans``      end-to-end jobs over a lake root (daily sales, restatement,
                 compaction, reports)
* ``streaming``  Structured Streaming versions of the ingest and daily jobs
"""

__version__ = "0.1.0"
