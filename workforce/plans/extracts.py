"""Extracts: the staged sources reshaped into the rows each warehouse table takes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.expressions import round_to_int, strict_date
from workforce.operators.keys import latest_per_key
from workforce.schemas import FACT_EMPLOYEE

EMPLOYEE_COLUMNS = tuple(f.name for f in FACT_EMPLOYEE)
# Placeholder stored as a review's Prediction until a performance model scores it.
PLACEHOLDER_PREDICTION = "SAMPLE"


def payroll_extract(payroll: DataFrame) -> DataFrame:
    """Payment events: seq, EmployeeID and PaymentDate; the amounts stay with the employee."""
    return payroll.select("seq", "EmployeeID", "PaymentDate")


def performance_extract(reviews: DataFrame) -> DataFrame:
    """Reviews for the review table, without Name, with the placeholder Prediction."""
    return reviews.select("seq", "EmployeeID", "ReviewPeriod", "Rating", "Comments",
                          F.lit(PLACEHOLDER_PREDICTION).alias("Prediction"))


def training_extract(trainings: DataFrame) -> DataFrame:
    """Training records for the training table, without Name, still as text."""
    return trainings.drop("Name")


def candidate_extract(candidates: DataFrame) -> DataFrame:
    """Candidate rows with warehouse types and an empty Prediction.

    Age (a float in the file) is rounded half away from zero, NaN giving NULL; the two dates must
    be valid yyyy-MM-dd dates, anything else gives NULL.
    """
    return candidates.select(
        "CandidateID", "Name", "Gender",
        round_to_int(F.col("Age").cast("double")).alias("Age"),
        "Position",
        strict_date("ApplicationDate").alias("ApplicationDate"),
        "Status",
        strict_date("InterviewDate").alias("InterviewDate"),
        "OfferStatus",
        F.lit(None).cast("string").alias("Prediction"),
    )


def employee_distinct(payroll: DataFrame) -> DataFrame:
    """Distinct employee attribute rows of payroll with the last arrival (LastSeq) of each."""
    return payroll.groupBy(*EMPLOYEE_COLUMNS).agg(F.max("seq").alias("LastSeq"))


def employees(payroll: DataFrame, order: str = "seq") -> DataFrame:
    """The employee table: per non-NULL EmployeeID, the attributes of its latest payroll row."""
    rows = payroll.filter(F.col("EmployeeID").isNotNull()).select(order, *EMPLOYEE_COLUMNS)
    return latest_per_key(rows, ["EmployeeID"], order).select(*EMPLOYEE_COLUMNS)


def payments(payroll: DataFrame) -> DataFrame:
    """Distinct (EmployeeID, PaymentDate) payment events with a known employee.

    A NULL PaymentDate forms one event per employee.
    """
    return (payroll.filter(F.col("EmployeeID").isNotNull())
            .select("EmployeeID", "PaymentDate").distinct())
