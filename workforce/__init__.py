"""Workforce analytics on Spark.

The package loads payroll, performance review, training and recruitment records, cleans and
type-checks them, keeps a keyed warehouse of employees, payments, reviews, trainings and candidates,
trains two logistic-regression classifiers (hiring and performance) and publishes four dashboard
marts. Every step is a DataFrame transformation, so the same code runs on a laptop session and on a
cluster.

Layout:

- ``functions``: column expressions (age bands, month keys, labels, JSON codec) and cleaning rules.
- ``sources``: readers and writers for Parquet, CSV, JSON documents, JDBC and text reports.
- ``operators``: keyed warehouse maintenance (latest row per key, upsert, insert-if-absent,
  surrogate ids, key and foreign-key checks, cascading deletes), snapshots and profiling.
- ``plans``: extracts, marts and the load jobs that chain them.
- ``models``: the hiring and performance classifiers as Spark ML pipelines.
- ``streaming``: the candidate message topic as a Structured Streaming source.
- ``catalog``: every job as a function of ``(spark, source_folder)``.
"""

__version__ = "0.1.0"
