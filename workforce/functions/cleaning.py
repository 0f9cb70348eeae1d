"""Cleaning and type conformance of staged rows before they enter the warehouse.

The conform functions never drop a row: each returns every input row with its typed values and a
``failed`` column naming the first column that does not fit the warehouse (NULL for a passing row).
``split_rejects`` then separates the valid rows from the quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.functions.expressions import is_finite, strict_date
from workforce.schemas import TEXT_LIMITS


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns; names the frame lacks are ignored."""
    return df.drop(*columns)


def nonfinite_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN and both infinities into NULL in floating-point columns.

    Only DOUBLE and FLOAT columns are touched (all of them when ``columns`` is None); text that
    reads 'NaN' is left alone.
    """
    floating = {f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    chosen = floating if columns is None else floating.intersection(columns)
    return df.select([F.when(is_finite(F.col(c)) | F.col(c).isNull(), F.col(c)).alias(c)
                      if c in chosen else F.col(c) for c in df.columns])


def select_features(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select a model's input columns in their saved order; a missing column is an error."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks model columns: {missing}")
    return df.select(*columns)


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in checks:
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr


def _too_long(col: str, limit: int) -> Column:
    return F.coalesce(F.length(col) > limit, F.lit(False))


def conform_payroll(payroll: DataFrame) -> DataFrame:
    """Check payroll rows against the employee table's limits.

    ``failed`` is 'EmployeeID' for a NULL id, else the first of Name, Gender, Department, Position
    whose text is longer than its limit (counted in characters).
    """
    limits = TEXT_LIMITS["fact_employee"]
    checks = [("EmployeeID", F.col("EmployeeID").isNull())]
    checks += [(c, _too_long(c, limits[c])) for c in ("Name", "Gender", "Department", "Position")]
    return payroll.withColumn("failed", _first_failure(checks))


def conform_rating(rating: Column) -> Column:
    """A finite rating rounded half up to DECIMAL(3,2); NULL when missing or when it cannot fit."""
    return F.when(is_finite(rating) & (F.abs(rating) < 10),
                  F.round(rating, 2).try_cast(T.DecimalType(3, 2)))


def conform_reviews(reviews: DataFrame) -> DataFrame:
    """Coerce review ratings to DECIMAL(3,2).

    NULL, NaN and infinite ratings become NULL and pass; finite ratings that do not fit fail
    'Rating'; a ReviewPeriod over the limit fails 'ReviewPeriod'. Failing rows keep a NULL Rating.
    """
    rating = F.col("Rating")
    fixed = conform_rating(rating)
    bad_rating = is_finite(rating) & fixed.isNull()
    limit = TEXT_LIMITS["dim_performance"]["ReviewPeriod"]
    failed = _first_failure([("Rating", bad_rating),
                             ("ReviewPeriod", _too_long("ReviewPeriod", limit))])
    return (reviews.withColumn("failed", failed)
            .withColumn("Rating", F.when(F.col("failed").isNull(), fixed)))


_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def text_to_id(text: Column) -> Column:
    """Trimmed decimal text rounded half away from zero to BIGINT; NULL when not a number."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # The first decimal digit decides the rounding; more digits would round twice.
    number = F.regexp_replace(trimmed, r"(\.[0-9])[0-9]+$", "$1").try_cast(T.DecimalType(38, 1))
    return F.when(trimmed.rlike(_DECIMAL_TEXT), F.round(number, 0).try_cast("bigint"))


def conform_trainings(trainings: DataFrame) -> DataFrame:
    """Convert text-staged training rows to warehouse types.

    EmployeeID must be a decimal number once trimmed (rounded half away from zero), the dates
    valid yyyy-MM-dd dates, Status at most 50 characters and TrainingProgram at most 255. NULL
    passes everywhere. ``failed`` names the first failing column in the order EmployeeID,
    TrainingProgram, StartDate, EndDate, Status; typed columns are NULL on failing rows. Text is
    not trimmed or recased.

    The conversions are exploded from an array of one, so that the optimizer doesn't copy them into
    every column that depends on ``failed``.
    """
    limits = TEXT_LIMITS["dim_training"]
    emp_text, start_text, end_text = F.col("EmployeeID"), F.col("StartDate"), F.col("EndDate")
    typed = F.struct(text_to_id(emp_text).alias("emp"), strict_date(start_text).alias("start"),
                     strict_date(end_text).alias("end"))
    emp, start, end = (F.col("_typed").getField(c) for c in ("emp", "start", "end"))
    checks = [
        ("EmployeeID", emp_text.isNotNull() & emp.isNull()),
        ("TrainingProgram", _too_long("TrainingProgram", limits["TrainingProgram"])),
        ("StartDate", start_text.isNotNull() & start.isNull()),
        ("EndDate", end_text.isNotNull() & end.isNull()),
        ("Status", _too_long("Status", limits["Status"])),
    ]
    failed = _first_failure(checks)
    ok = failed.isNull()
    return trainings.select("*", F.explode(F.array(typed)).alias("_typed")).select(
        "seq",
        F.when(ok, emp).alias("EmployeeID"),
        "Name",
        F.when(ok, F.col("TrainingProgram")).alias("TrainingProgram"),
        F.when(ok, start).alias("StartDate"),
        F.when(ok, end).alias("EndDate"),
        F.when(ok, F.col("Status")).alias("Status"),
        failed.alias("failed"),
    )


def conform_candidates(candidates: DataFrame) -> DataFrame:
    """Check candidates against the candidate table's text limits, white space included.

    ``failed`` names the first column that is too long; a reason given before is kept.
    """
    limits = TEXT_LIMITS["dim_candidate"]
    failed = _first_failure([(c, _too_long(c, limits[c])) for c in limits])
    if "failed" in candidates.columns:
        failed = F.coalesce("failed", failed)
    return candidates.withColumn("failed", failed)


def split_rejects(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without ``failed``, rejected rows with ``failed``)."""
    return (conformed.filter(F.col("failed").isNull()).drop("failed"),
            conformed.filter(F.col("failed").isNotNull()))
