"""reqlens: sample-weighted analytics over API request logs, built on Spark.

Every report is a ``DataFrame -> DataFrame`` function. The request log is a
*sampled* log: each row stands for ``weight`` real requests, so counts are
weight sums and means are weight-corrected.

Sub-packages:

* ``reqlens.functions`` - column expressions: measures, rounding, time, labels.
* ``reqlens.sources``   - schemas, readers, the canonical log writer, exports.
* ``reqlens.operators`` - the reports: leaderboards, timelines, breakdowns,
  top values, geolocation, registry edits, rollups, heavy hitters.
* ``reqlens.plans``     - dashboard bundles and boards built from operators.
* ``reqlens.streaming`` - Structured Streaming versions of ingest and reports.
* ``reqlens.jobs``      - ready-to-run jobs over a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
