"""Intermediate tables of multi-step operators, kept as Parquet in shared storage.

A stored table cuts the lineage: when an executor is lost, later steps read the files again instead
of repeating everything before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.session import work_folder


class Scratch:
    """Tables of one operator run, in a new folder of their own under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = work_folder(spark, label)
        self.count = 0

    def path(self) -> str:
        """A new folder for one table."""
        self.count += 1
        return f"{self.folder}/{self.count}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = self.path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
