"""Tables that a stream keeps current with one small folder per batch, merged now and then.

A batch writes only its own rows. ``merge`` turns the rows of any batches into what they amount to together, such as the
latest row of every key or the sum of every group, so merged rows can stand for the batches they come from. After every
``every`` batches their rows and the last merged ones are merged into a new snapshot; a reader takes that and the
batches after it. A batch that is retried writes the same folder and merges from the same snapshot as before, so neither a
retry nor a stop half-way changes what is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from workforce.operators import snapshots

# Batches take this many folders in turn. By the time of a folder's next turn its rows have long been merged.
FOLDERS = 128
MERGE_EVERY = 50


@dataclass(frozen=True)
class BatchTable:
    """A table in ``folder``; ``every`` may change between runs, the number of folders may not."""

    folder: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    every: int = MERGE_EVERY

    def __post_init__(self):
        if not 1 <= self.every <= FOLDERS // 2:
            raise ValueError(f"batches are merged after 1 to {FOLDERS // 2} of them")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch, or write it again; merges the table when it is time."""
        spark = rows.sparkSession
        (rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(f"{self.folder}/batches/slot={batch_id % FOLDERS}"))
        if (batch_id + 1) % self.every == 0:
            snapshots.write_snapshot(self._rows(spark, batch_id), f"{self.folder}/merged", version=batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark)

    def later(self, spark: SparkSession, merged: int | None, upto: int | None = None) -> DataFrame:
        """The rows of the batches after ``merged``, of all or of those up to ``upto``."""
        stored = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType()),
                               T.StructField("slot", T.IntegerType())])
        try:
            rows = spark.read.schema(stored).option("ignoreMissingFiles", True).parquet(f"{self.folder}/batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        if merged is not None:
            # Only these folders can hold later batches.
            slots = [(merged + 1 + i) % FOLDERS for i in range(FOLDERS // 2)]
            rows = rows.where(F.col("slot").isin(slots) & (F.col("batch_id") > merged))
        return rows.select(*self.schema.fieldNames())

    def _rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The merged rows of all batches, or of those up to ``upto``."""
        merged = snapshots.current_version(spark, f"{self.folder}/merged", before=upto)
        before = snapshots.read_snapshot(spark, f"{self.folder}/merged", self.schema, before=upto)
        return self.merge(before.unionByName(self.later(spark, merged, upto)))
