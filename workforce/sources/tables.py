"""Reading the raw source tables from a folder of Parquet files.

Each source is stored as ``<folder>/<name>.parquet`` (a file or a folder of part files). Reads use
the declared schema, so a scan only decodes the columns a plan uses and filters reach the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from workforce import schemas

SOURCES: dict[str, T.StructType] = {
    "payroll": schemas.PAYROLL,
    "payroll_delta": schemas.PAYROLL,
    "reviews": schemas.REVIEWS,
    "trainings": schemas.TRAININGS,
    "candidates": schemas.CANDIDATES,
    "candidate_stream": schemas.CANDIDATE_STREAM,
    "candidate_delta": schemas.CANDIDATE_STREAM,
    "departures": schemas.DEPARTURES,
    "payment_archive": schemas.PAYMENT_ARCHIVE,
}


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw source table with its declared schema."""
    schema = SOURCES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(source_path(folder, name))
