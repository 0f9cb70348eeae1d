"""Reports about single employees over time: profiles, position history and the effect of trainings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.operators.keys import latest_per_key

# What a change of makes a new version in an employee's history.
VERSIONED = ("Department", "Position", "Salary")
HISTORY_COLUMNS = ("seq", "EmployeeID", "PaymentDate", *VERSIONED)


def _is_completed() -> Column:
    return F.coalesce(F.lower(F.regexp_replace("Status", r"^\s+|\s+$", "")) == "completed", F.lit(False))


def employee_profile(payroll: DataFrame, reviews: DataFrame, trainings: DataFrame) -> DataFrame:
    """One row per employee with current attributes, payments, reviews and trainings.

    ``reviews`` are the ones the performance mart counts and ``trainings`` the training table's rows.
    Every source is reduced to a row per employee before the joins.
    """
    latest = ("Name", "Department", "Position")
    # A distinct count beside other aggregates would send the names once per payment date; a set of dates stays small.
    dates, undated = F.size(F.collect_set("PaymentDate")), F.bool_or(F.col("PaymentDate").isNull()).cast("int")
    employees = payroll.filter(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID").agg(
        F.max_by(F.struct(*latest), "seq").alias("latest"), (dates + undated).cast("bigint").alias("Payments"),
        F.max("PaymentDate").alias("LastPayment"))
    rated = reviews.filter(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID").agg(
        F.count("*").alias("Reviews"), F.avg("Rating").cast("decimal(7,6)").alias("AverageRating"))
    trained = trainings.filter(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID").agg(
        F.count("*").alias("Trainings"), F.count_if(_is_completed()).alias("TrainingsCompleted"))
    return (employees.join(rated, "EmployeeID", "left").join(trained, "EmployeeID", "left")
            .fillna(0, ["Reviews", "Trainings", "TrainingsCompleted"])
            .select("EmployeeID", "latest.*", "Payments", "LastPayment", "Reviews", "AverageRating", "Trainings",
                    "TrainingsCompleted"))


def dated_positions(payroll: DataFrame) -> DataFrame:
    """The latest payroll row of every employee and payment date, with what the history records."""
    dated = payroll.filter(F.col("EmployeeID").isNotNull() & F.col("PaymentDate").isNotNull())
    return latest_per_key(dated.select(*HISTORY_COLUMNS), ["EmployeeID", "PaymentDate"], "seq")


def employee_history(positions: DataFrame) -> DataFrame:
    """Versions of each employee's department, position and salary with the dates they held.

    A version starts when one of the three differs from the payment date before, and ends where the
    next one starts. An employee has one row per date here, so no window holds more rows than dates.
    """
    by_date = Window.partitionBy("EmployeeID").orderBy("PaymentDate")
    values = F.struct(*VERSIONED)
    starts = positions.withColumn("before", F.lag(values).over(by_date)).filter(
        F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    return starts.select("EmployeeID", F.col("PaymentDate").alias("ValidFrom"),
                         F.lead("PaymentDate").over(by_date).alias("ValidTo"), *VERSIONED)


def training_effect(trainings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean ratings before and after the completed courses of each training program.

    Before counts the employee's rating in the last quarter that ended before the course, after the one
    in the first quarter that began after it; courses without either are left out. An employee's
    ratings are joined as one list, which has at most an entry per quarter.
    """
    written = F.col("ReviewPeriod").rlike(r"^Q[1-4] [0-9]{4}\z")
    month = F.substring("ReviewPeriod", 2, 1).try_cast("int") * 3 - 2
    begin = F.when(written, F.make_date(F.substring("ReviewPeriod", 4, 4).try_cast("int"), month, F.lit(1)))
    rated = reviews.filter(written & F.col("EmployeeID").isNotNull() & F.col("Rating").isNotNull())
    ratings = rated.groupBy("EmployeeID").agg(
        F.array_sort(F.collect_list(F.struct(begin.alias("begin"), "Rating"))).alias("ratings"))
    courses = trainings.filter(_is_completed() & (F.col("EndDate") >= F.col("StartDate")))
    earlier = F.filter("ratings", lambda r: F.add_months(r["begin"], 3) <= F.col("StartDate"))
    later = F.filter("ratings", lambda r: r["begin"] > F.col("EndDate"))
    return (courses.join(ratings, "EmployeeID")
            .select("TrainingProgram", F.try_element_at(earlier, F.lit(-1))["Rating"].alias("before"),
                    F.try_element_at(later, F.lit(1))["Rating"].alias("after"))
            .dropna(subset=["before", "after"]).groupBy("TrainingProgram")
            .agg(F.count("*").alias("Courses"), F.avg("before").cast("decimal(7,6)").alias("RatingBefore"),
                 F.avg("after").cast("decimal(7,6)").alias("RatingAfter")))
