"""File readers and writers: CSV sources, Parquet tables and marts, and text reports.

Row counts of loads are taken with ``DataFrame.observe`` while the data is written, so reporting
them costs no second pass over the input.
"""

from __future__ import annotations

import gzip
import os
import shutil
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from workforce.sources.csv_parts import read_records

# Marker for "no NULL spelling" when reading CSV: with it, an unquoted empty field is NULL while a
# quoted empty field ("") stays empty text.
_NO_NULL_TEXT = "\u0000"
# Spark's default size of the part of a file that one task reads.
SPLIT_BYTES = 1 << 27
_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                "nullValue": _NO_NULL_TEXT, "emptyValue": "", "nanValue": "NaN",
                "mode": "FAILFAST"}
_CSV_OUTPUT = {"escape": '"', "quoteAll": "false", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             multiline: bool = True, split_over: int = SPLIT_BYTES) -> DataFrame:
    """Read headed CSV files (one or many) with an explicit schema, or all columns as text.

    Quoted fields may hold commas, doubled quotes and line breaks; an unquoted empty field is
    NULL, a quoted empty field is empty text and ``NaN`` is NaN. ``multiline`` must stay on when
    fields can hold line breaks. Spark reads each such file in one task, so if one is larger than
    ``split_over`` bytes, the files are read in parts (see ``csv_parts``), with the same rows.
    """
    paths = path if isinstance(path, str) else list(path)
    reader = spark.read.options(**{**_CSV_OPTIONS, "multiLine": str(multiline).lower()})
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.csv(paths)
    sizes = spark.read.format("binaryFile").load(paths).select("length")
    if not multiline or sizes.where(F.col("length") > split_over).isEmpty():
        return rows
    return read_records(spark, paths, rows.schema, _CSV_OPTIONS)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write headed CSV (RFC 4180 quoting; NULL as an empty field, empty text as "").

    With ``single_file`` one task writes all rows; see ``write_large_csv`` for many rows.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(header="true", **_CSV_OUTPUT).csv(path)


def write_large_csv(df: DataFrame, path: str) -> None:
    """Write one headed CSV file, as ``write_csv`` does, to the new folder ``path`` by many tasks.

    Each task writes its rows to a compressed part, kept in ``_parts``, which readers of the folder skip. Then the parts
    are unpacked side by side, each at its place in the file. Only storage that is mounted on every machine lets several
    tasks write to one file; elsewhere one task writes it.
    """
    folder = Path(path.removeprefix("file:"))
    df.limit(0).write.options(header="true", compression="gzip", **_CSV_OUTPUT).csv(f"{path}/_parts/header")
    if not list(folder.glob("_parts/header/part-*")):
        write_csv(df, path, "append", single_file=True)
        return
    df.write.options(header="false", compression="gzip", **_CSV_OUTPUT).csv(f"{path}/_parts/rows")
    parts = sorted(map(str, folder.glob("_parts/*/part-*")))
    context = df.sparkSession.sparkContext
    starts = accumulate(context.parallelize(parts, len(parts)).map(_unpacked_size).collect(), initial=0)
    unfinished = str(folder / "_unfinished")
    places = list(zip(parts, starts))
    context.parallelize(places, len(places)).foreach(lambda place: _unpack(*place, unfinished))
    os.rename(unfinished, folder / "part-00000.csv")


def _unpacked_size(part: str) -> int:
    with gzip.open(part) as text:
        return sum(map(len, iter(lambda: text.read(1 << 20), b"")))


def _unpack(part: str, start: int, path: str) -> None:
    """Write the text of a part into the file ``path`` from byte ``start`` on, leaving the rest of the file as it is."""
    with gzip.open(part) as text, open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
        out.seek(start)
        shutil.copyfileobj(text, out, 1 << 20)


def load_csv_as_text(spark: SparkSession, csv_path: str, table_path: str,
                     multiline: bool = True) -> int:
    """Append a CSV file to a table whose columns are all text.

    The table is created from the file's header when absent; every data row is appended, so a
    second load appends the rows again. Returns the number of rows appended.
    """
    rows = read_csv(spark, csv_path, None, multiline)
    try:
        existing = spark.read.parquet(table_path).columns
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None and existing != rows.columns:
        raise ValueError(f"file header {rows.columns} does not match table columns {existing}")
    return append_table(rows, table_path)


def bulk_load_csv(spark: SparkSession, csv_paths: Sequence[str], table_paths: Sequence[str],
                  table_names: Sequence[str], mode: str = "append",
                  schemas: Sequence[T.StructType | None] | None = None) -> DataFrame:
    """Load each CSV file into its staging table, continuing past a failed file.

    Path and table lists of unequal length are refused before anything loads. Returns one row
    per pair: table, status ('loaded' or 'failed') and rows added (0 when failed).
    """
    if not (len(csv_paths) == len(table_paths) == len(table_names)):
        raise ValueError("each CSV file needs exactly one target table")
    schemas = list(schemas) if schemas is not None else [None] * len(csv_paths)
    outcomes = []
    for csv_path, table_path, name, schema in zip(csv_paths, table_paths, table_names, schemas):
        try:
            df = read_csv(spark, csv_path, schema)
            added = _write_observed(df, table_path, mode)
            outcomes.append((name, "loaded", added))
        except Exception:  # a missing or unreadable file fails this pair only
            outcomes.append((name, "failed", 0))
    return spark.createDataFrame(outcomes, "table string, status string, rows bigint")


def _write_observed(df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = ()) -> int:
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get["rows"])


def replace_table(df: DataFrame, path: str) -> int:
    """Replace a table, schema included, with ``df``; returns the rows written.

    ``df`` must not read ``path`` itself (write a snapshot for that case).
    """
    return _write_observed(df, path, "overwrite")


def store_checked(conformed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write checked rows in one pass, those with a reason in ``failed`` apart, in place of earlier ones.

    Returns the valid and the rejected rows as stored, both with the column ``failed``.
    """
    side = F.when(F.col("failed").isNull(), "valid").otherwise("rejected")
    (conformed.withColumn("side", side).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("side").parquet(path))
    schema = T.StructType([*conformed.schema.fields, T.StructField("side", T.StringType())])
    stored = conformed.sparkSession.read.schema(schema).parquet(path)
    valid, rejected = (stored.filter(F.col("side") == s).drop("side") for s in ("valid", "rejected"))
    return valid, rejected


def append_table(df: DataFrame, path: str) -> int:
    """Append rows to a table without removing duplicates; returns the rows appended."""
    return _write_observed(df, path, "append")


def overwrite_parquet(df: DataFrame, path: str) -> int:
    """Replace a mart folder's content with Snappy Parquet; returns the rows written."""
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return int(observation.get["rows"])


def append_by_run_date(df: DataFrame, path: str, run_date: str) -> int:
    """Add a mart run to a history partitioned by ``run_date``; rerunning a date replaces it.

    Relies on dynamic partition overwrite, so only the run date's partition is rewritten.
    """
    dated = df.select(F.lit(run_date).cast("date").alias("run_date"), *df.columns)
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        return _write_observed(dated, path, "overwrite", ["run_date"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A run-date partitioned history with ``run_date`` first."""
    full = T.StructType([T.StructField("run_date", T.DateType()), *schema.fields])
    df = spark.read.schema(full).parquet(path)
    return df.select("run_date", *schema.fieldNames())


def export_report(df: DataFrame, path: str) -> None:
    """Write a mart as one headed CSV report, every cell as text, replacing any earlier report.

    Marts have one row per month or per demographic group, so a single output file stays small.
    """
    from workforce.functions.expressions import stringify
    write_csv(stringify(df), path, mode="overwrite", single_file=True)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A text report's data rows as text; an empty cell reads as empty text."""
    return spark.read.options(header="true", escape='"', multiLine="true",
                              nullValue=_NO_NULL_TEXT, emptyValue="").csv(path).fillna("")
