"""Scalar column expressions used by the marts, the models and the exports.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Age bands of the demographics dashboards: inclusive bounds, anything else (50 and over, under
# 20, negative, unknown) falls into the last label.
AGE_BANDS = ((20, 29, "20-29"), (30, 39, "30-39"), (40, 49, "40-49"))
AGE_BAND_OTHER = "50+"


def age_range(age: Column | str, under_label: str | None = None,
              unknown_label: str | None = None) -> Column:
    """Dashboard age band of an age.

    By default ages under 20 and unknown ages fall into the last band, as the dashboards count
    them; ``under_label`` and ``unknown_label`` give them bands of their own instead.
    """
    age = F.col(age) if isinstance(age, str) else age
    branches = []
    if unknown_label is not None:
        branches.append((age.isNull(), unknown_label))
    if under_label is not None:
        branches.append((age < AGE_BANDS[0][0], under_label))
    branches += [(age.between(low, high), label) for low, high, label in AGE_BANDS]
    expr = None
    for cond, label in branches:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(AGE_BAND_OTHER)


def month_key(date: Column | str) -> Column:
    """A date as 'yyyy-MM'; NULL stays NULL."""
    return F.date_format(date, "yyyy-MM")


def total_pay(salary: Column | str = "Salary", overtime: Column | str = "OvertimePay") -> Column:
    """Exact decimal sum of salary and overtime; NULL when either is NULL."""
    salary = F.col(salary) if isinstance(salary, str) else salary
    overtime = F.col(overtime) if isinstance(overtime, str) else overtime
    return salary + overtime


def is_finite(value: Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    return (value.isNotNull() & ~F.isnan(value)
            & ~value.isin(float("inf"), float("-inf")))


def hired_label(offer_status: Column | str = "OfferStatus") -> Column:
    """1 when the offer status is exactly 'Hired', else 0 (NULL included)."""
    offer = F.col(offer_status) if isinstance(offer_status, str) else offer_status
    return F.when(offer == "Hired", 1).otherwise(0).cast("int")


# The comment that marks a low performer regardless of rating, and the rating threshold of the
# performance model's label.
NEEDS_IMPROVEMENT = "Needs improvement"
PERFORMANCE_LABEL_THRESHOLD = 2.0


def performance_label(rating: Column | str = "Rating", comments: Column | str = "Comments",
                      threshold: float = PERFORMANCE_LABEL_THRESHOLD) -> Column:
    """0 for 'Needs improvement', else 1 when the rating is at least the threshold, else 0.

    A NULL or NaN rating gives 0 (Spark orders NaN above every number, so it is excluded
    explicitly).
    """
    rating = F.col(rating) if isinstance(rating, str) else rating
    comments = F.col(comments) if isinstance(comments, str) else comments
    good = rating.isNotNull() & ~F.isnan(rating) & (rating >= threshold)
    return (F.when(comments == NEEDS_IMPROVEMENT, 0).when(good, 1).otherwise(0)).cast("int")


# Prediction texts stored by the two models for class 1 and class 0.
HIRING_CLASSES = ("Hired", "Not Hired")
PERFORMANCE_CLASSES = ("Good Performance", "Low Performance")


def prediction_text(cls: Column | str, positive: str, negative: str) -> Column:
    """Map class 1 to ``positive`` and 0 to ``negative``; anything else is NULL."""
    cls = F.col(cls) if isinstance(cls, str) else cls
    return F.when(cls == 1, positive).when(cls == 0, negative)


def stringify(df: DataFrame) -> DataFrame:
    """Every column cast to text under its own name (decimals keep their scale, dates ISO)."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def strict_date(text: Column | str) -> Column:
    """A DATE when the text is a valid calendar date written exactly yyyy-MM-dd, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def round_to_int(value: Column) -> Column:
    """A finite double rounded half away from zero to INT; NULL for NaN, infinities or overflow."""
    return F.when(is_finite(value), F.round(value, 0).try_cast("int"))
