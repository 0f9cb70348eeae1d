"""The hiring and performance classifiers as Spark ML pipelines."""
