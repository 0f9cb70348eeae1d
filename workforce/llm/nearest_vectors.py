"""Nearest neighbours by cosine with cross-polytope hashing.

Fast pseudo-rotations (random signs and a Hadamard transform, three times) spread a unit vector over all
axes; its bucket is the signed axis it points to most. Every table rotates differently. A query looks into
the buckets of its best axes in each table and ranks all vectors there by their exact cosine. Queries that find
too few vectors there are compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

TABLES = 4
PROBES = 0.25  # share of a table's buckets that a query looks into
CELL = ["dims", "table", "bucket"]
BLOCK = 20_000  # vectors, and queries, of a bucket that one task compares at once


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Rotate the rows of ``x``, whose length is padded to a power of two."""
    width = 1 << max(x.shape[1] - 1, 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    draw = np.random.default_rng([table, width])
    for _ in range(3):
        x = x * draw.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
            half *= 2
        x /= np.sqrt(width)
    return x


def buckets(batches: Iterator[pd.DataFrame], probes: float | None) -> Iterator[pd.DataFrame]:
    """(id, vector, dims, table, bucket) of each vector's own bucket, or of its best ``probes``."""
    for batch in batches:
        sizes = batch["vector"].map(len)
        for dims, rows in batch.groupby(sizes):
            x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            for table in range(TABLES):
                turned = rotate(x, table)
                best = np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")
                best = best[:, :1 if probes is None else int(np.ceil(probes * best.shape[1]))]
                repeated = rows.loc[rows.index.repeat(best.shape[1])]
                yield repeated.assign(dims=dims, table=table, bucket=best.ravel())


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row, in double precision and the same for a pair in any block."""
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors ** 2).sum(axis=1)) * np.sqrt((query ** 2).sum()))


def nearest_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(vectors):
        x = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
        ids = vectors["id"].to_numpy()
        # Scaled so that squares of very small or large components stay finite; cosines don't change.
        x /= np.abs(x).max(axis=1, keepdims=True)
        for query, q in zip(queries["id"], queries["vector"], strict=True):
            q = np.asarray(q, np.float64)
            score = np.where(ids == query, -np.inf, cosines(q / np.abs(q).max(), x))
            floor = np.partition(score, -min(k, len(score)))[-min(k, len(score))]
            top = np.flatnonzero((score >= floor) & (score > -np.inf))
            top = top[np.lexsort((ids[top], -score[top]))][:k]
            found += [(query, i, s) for i, s in zip(ids[top], score[top], strict=True)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def in_parts(asked: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split crowded buckets: each part of a bucket's vectors meets each part of its queries."""
    counts = stored.groupBy(*CELL).count().withColumnRenamed("count", "n").unionByName(
        asked.groupBy(*CELL).agg(F.lit(0).alias("n"), F.count("*").alias("m")), allowMissingColumns=True)
    parts = counts.groupBy(*CELL).agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("rows"),
                                      F.ceil(F.coalesce(F.sum("m"), F.lit(0)) / BLOCK).cast("int").alias("columns"))
    parts = stored.sparkSession.createDataFrame(parts.where("rows > 0 and columns > 0").collect(), parts.schema)

    def dealt(df: DataFrame, own: str, every: str) -> DataFrame:
        """Put a row into one part of its own side and every part of the other side."""
        return df.join(F.broadcast(parts), CELL).withColumn(own, F.pmod(F.hash("id"), own)).withColumn(
            every, F.explode(F.sequence(F.lit(0), F.col(every) - 1)))

    return dealt(asked, "columns", "rows"), dealt(stored, "rows", "columns")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query, nearest first.

    Both tables hold (id, vector); a vector is never its own query's neighbour. Ties go to the smaller id.
    Vectors that are null, empty, all zero or hold a null or non-finite component take no part, and only
    vectors of equal length are compared. Rows that repeat an id and vector count once. A query gets fewer than
    ``k`` rows only if there are fewer vectors to compare.
    """
    spark = vectors.sparkSession
    usable = (F.size("vector") > 0) & F.exists("vector", lambda v: v != 0) & F.forall(
        "vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, vector array<double>, dims int, table int, bucket int"

    def bucketed(df: DataFrame, probes: float | None) -> DataFrame:
        df = df.select("id", F.col("vector").cast("array<double>")).where(F.col("id").isNotNull() & usable)
        return df.mapInPandas(lambda batches: buckets(batches, probes), schema)

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        return nearest_in_block(q, v, k)

    def compared(asked: DataFrame, stored: DataFrame) -> DataFrame:
        """The best of each query's buckets, a pair of ids once."""
        asked, stored = in_parts(asked, stored)
        block = [*CELL, "rows", "columns"]
        found = asked.groupBy(*block).cogroup(stored.groupBy(*block)).applyInPandas(
            search, f"query_id {kind}, vec_id {kind}, score double")
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    scratch = Scratch(spark, "nearest-vectors")
    stored, asked = bucketed(vectors, None), bucketed(queries, PROBES)
    near = scratch.store(compared(asked, stored))
    enough = near.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    # One table holds every vector once; a query that looks into all of its buckets misses none.
    short = scratch.store(bucketed(queries.join(enough, "id", "left_anti"), 1.0).where("table = 0"))
    if not short.isEmpty():
        rest = compared(short, stored.where("table = 0"))
        near = near.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
