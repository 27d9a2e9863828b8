"""marketflow: marketplace data jobs on Spark.

Catalog ingestion and moderation, order analytics, document indexing and
search, topic mirroring, and broker monitoring with alerting, written as plain
DataFrame and Structured Streaming jobs.

Layout:

* ``functions``  column expressions shared by the jobs (JSON decoding,
  tokenizing, trimming, argument parsing).
* ``sources``    readers for the input tables and topics, batch or stream.
* ``operators``  DataFrame -> DataFrame transforms; the reusable building blocks.
* ``plans``      end-to-end jobs of ``(spark, data_dir)`` that read the tables
  under ``data_dir`` and return the result DataFrame.
* ``streaming``  long-running Structured Streaming jobs with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
