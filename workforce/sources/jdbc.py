"""Relational sources read over JDBC.

A whole table is read in parallel slices of a numeric column; Spark adds open-ended first and last
slices, so rows outside the bounds are still read exactly once. A query is read as one relation.
The JDBC driver of the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
               slices: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``slices`` ranges of ``column`` between ``lower`` and ``upper``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=slices, properties=properties or {})


def read_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a source query."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**(properties or {})).load())


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: dict[str, str] | None = None) -> None:
    """Write (replace or append) a table with batched inserts."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
