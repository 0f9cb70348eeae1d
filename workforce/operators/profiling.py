"""Profiling operators used to inspect staged data: frequencies, counts, previews and samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value, most common first, ties by value (code-point order)."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(column)))


def row_counts(tables: Mapping[str, DataFrame], label: str = "source") -> DataFrame:
    """One row per named table with its row count; an empty table counts 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head(df: DataFrame, n: int = 5, order: str = "seq") -> DataFrame:
    """The first ``n`` rows in arrival order (a distributed top-n, not a global sort)."""
    return df.orderBy(order).limit(n)


def sample_rows(df: DataFrame, n: int = 10, seed: int = 0, key: str = "seq") -> DataFrame:
    """Exactly min(n, rows) distinct rows, every row equally likely, repeatable for one seed.

    Rows are ranked by a seeded hash of their unique key and the ``n`` smallest are kept, which
    Spark runs as a top-n per task followed by a merge of at most n rows per task.
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_rank", rank).orderBy("_rank", key).limit(n).drop("_rank")
