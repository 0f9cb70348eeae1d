"""Snapshot folders: a table whose every load writes a complete new version.

Parquet has no MERGE and cannot be overwritten by a plan that reads it, so each load writes the
table's next content to a folder of its own and then records it in ``<root>/_commits``. Readers take
the last commit. A load that fails half-way leaves a folder that nobody reads, so a table is loaded
entirely or not at all. A load may also name its version (a streaming batch id): a retry of that
batch starts from the same base.

Loads take the folders ``slot=0``, ``slot=1``... in turn and begin again after ``SLOTS`` of them, so the
table needs the space of ``SLOTS`` versions however often it is loaded. Whoever reads a version has until
the slot's next turn to finish; the last version is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

SLOTS = 4
_COMMITS = T.StructType([T.StructField("number", T.LongType(), False), T.StructField("version", T.LongType(), False)])


def _last_commit(spark: SparkSession, root: str, before: int | None = None) -> Row | None:
    """The last commit, or the last one of a version below ``before``; None when there is none."""
    try:
        # A commit may give way to a new one after the folder was listed.
        found = spark.read.schema(_COMMITS).option("ignoreMissingFiles", True).json(f"{root}/_commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max((r for r in found if before is None or r.version < before), key=lambda r: r.number, default=None)


def current_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The committed version, or the last one below ``before``; None when there is none."""
    commit = _last_commit(spark, root, before)
    return None if commit is None else commit.version


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType,
                  before: int | None = None) -> DataFrame:
    """The table's current content, or an empty frame with ``schema`` when nothing is committed."""
    commit = _last_commit(spark, root, before)
    if commit is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/slot={commit.number % SLOTS}")


def write_snapshot(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the table's next version (or as ``version``) and commit it."""
    spark = df.sparkSession
    last = _last_commit(spark, root)
    number = 0 if last is None else last.number + 1
    if version is None:
        version = 0 if last is None else last.version + 1
    df.write.mode("overwrite").parquet(f"{root}/slot={number % SLOTS}")
    spark.createDataFrame([(number, version)], _COMMITS).coalesce(1).write.mode("overwrite").json(
        f"{root}/_commits/slot={number % SLOTS}")
    return version
