"""campusflow: campus data jobs on Apache Spark.

The package lands learning-management-system (LMS) batches, cleans grades and
attendance, computes per-student features and a dropout-risk score, checks
tables against data-quality expectations, serves point-in-time and latest-value
feature tables, and rolls the campus event topic up into windowed room counts.

Layout:

- ``functions``: column expressions (time parsing, typed JSON fields, scores).
- ``sources``: declared schemas, table readers and writers, message codecs.
- ``operators``: reusable DataFrame-to-DataFrame building blocks.
- ``plans``: the batch jobs, each a function of input DataFrames plus a
  ``run_*`` wrapper that reads the tables under a root folder.
- ``streaming``: Structured Streaming versions of the event and feature jobs.
"""

__version__ = "0.1.0"
