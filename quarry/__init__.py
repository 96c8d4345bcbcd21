"""quarry: batch and streaming analytics for web access logs, network
connection records, title ratings and account exports, written on the
Spark DataFrame, SQL, MLlib and Structured Streaming APIs.

Layout:

* ``quarry.sources``   -- line, delimited-file and JDBC scans; text sinks.
* ``quarry.functions`` -- column expressions for parsing and vector math.
* ``quarry.operators`` -- reusable DataFrame -> DataFrame operators
  (deduplication, skew-safe aggregation, ranking, lookups, sketches, merges).
* ``quarry.models``    -- feature encoding, k-means anomaly detection and
  ALS recommendation, each split into fit and transform steps.
* ``quarry.plans``     -- the jobs: one function per report, taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``quarry.streaming`` -- the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
