"""The four dashboard marts and the payment-to-employee join they share.

* employee demographics: employees by gender and age band;
* candidate demographics: candidates, hired candidates and predicted hires by gender and age band;
* staff cost (``hr_costs``): salary, overtime and their sum charged per distinct payment, by month;
* employee performance: average rating and count of low ratings per review period.

Money stays in exact decimals until the final cast to the mart's declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.cleaning import conform_rating
from workforce.functions.expressions import age_range, month_key
from workforce.operators.keys import latest_per_key
from workforce.plans.extracts import EMPLOYEE_COLUMNS

# Rating below which a review counts as low performing in the performance mart.
LOW_RATING = 3
# Label the candidate mart counts as a predicted hire. Scored candidates carry 'Hired' or
# 'Not Hired', so with this default the predicted count is 0; pass 'Hired' to count predictions.
DEFAULT_PREDICTED_LABEL = "SAMPLE"

# The employee demographics mart as SQL text over a view named fact_employee.
EMPLOYEE_DEMOGRAPHICS_SQL = """
SELECT Gender,
       CASE WHEN Age BETWEEN 20 AND 29 THEN '20-29'
            WHEN Age BETWEEN 30 AND 39 THEN '30-39'
            WHEN Age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50+' END AS AgeRange,
       COUNT(*) AS TotalEmployees
FROM fact_employee
GROUP BY 1, 2
"""


def employee_demographics(employees: DataFrame) -> DataFrame:
    """Employees counted by Gender (exactly as stored, NULL a group) and age band."""
    return (employees.groupBy("Gender", age_range("Age").alias("AgeRange"))
            .agg(F.count(F.lit(1)).alias("TotalEmployees")))


def employee_demographics_sql(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """The employee demographics mart run as SQL text over the employee table's view."""
    employees.createOrReplaceTempView("fact_employee")
    return spark.sql(EMPLOYEE_DEMOGRAPHICS_SQL)


def candidate_demographics(candidates: DataFrame,
                           predicted_label: str = DEFAULT_PREDICTED_LABEL) -> DataFrame:
    """Candidates, hired candidates and predicted hires by Gender and age band.

    ``candidates`` holds one row per candidate with Gender, Age, OfferStatus and Prediction.
    """
    return (candidates.groupBy("Gender", age_range("Age").alias("AgeRange"))
            .agg(F.count(F.lit(1)).alias("TotalCandidates"),
                 F.count_if(F.col("OfferStatus") == "Hired").alias("PotentialCandidates"),
                 F.count_if(F.col("Prediction") == predicted_label)
                 .alias("PredictedPotentialCandidates")))


def monthly_payment_counts(payment_events: DataFrame) -> DataFrame:
    """Distinct payments per employee and month (MonthYear NULL for a NULL date).

    Repeated events count once and a NULL PaymentDate counts as one payment. Spark removes
    repeated (employee, month, date) triples inside each task before shuffling them, then moves
    only per-task counts for the final sum, so a hot employee is spread over its dates and months.
    """
    events = payment_events.filter(F.col("EmployeeID").isNotNull())
    # Months stay dates until the payments are counted; only a NULL month has no date to count.
    counts = (events.groupBy("EmployeeID", F.trunc("PaymentDate", "month").alias("month"))
              .agg(F.greatest(F.count_distinct("PaymentDate"), F.lit(1)).alias("payments")))
    return counts.select("EmployeeID", month_key("month").alias("MonthYear"), "payments")


def hr_costs(employees: DataFrame, payment_events: DataFrame) -> DataFrame:
    """Monthly staff cost: each distinct payment is charged its employee's stored amounts.

    TotalSalary and TotalOvertimePay skip NULL amounts; TotalCost only sums payments where both
    are present, so it can be below their sum. A month with no non-NULL term has a NULL total.
    Payments are first counted per employee and month, so the join with the employee table
    carries one row per employee-month rather than one per payment.
    """
    return _monthly_costs(employees, payment_events, ["MonthYear"])


def department_costs(employees: DataFrame, payment_events: DataFrame) -> DataFrame:
    """The monthly staff cost split by department, in lower case and without white space around it.

    A payment counts for the employee's current department, so a move rewrites past months.
    """
    department = F.lower(F.regexp_replace("Department", r"^\s+|\s+$", ""))
    return _monthly_costs(employees.withColumn("Department", department), payment_events, ["MonthYear", "Department"])


def _monthly_costs(employees: DataFrame, payment_events: DataFrame, groups: list[str]) -> DataFrame:
    counts = monthly_payment_counts(payment_events)
    amounts = employees.select("EmployeeID", "Salary", "OvertimePay", *groups[1:])
    n = F.col("payments").cast("decimal(20,0)")
    salary, overtime = F.col("Salary"), F.col("OvertimePay")
    return (counts.join(amounts, "EmployeeID")
            .groupBy(*groups)
            .agg(F.sum(salary * n).cast("decimal(25,2)").alias("TotalSalary"),
                 F.sum(overtime * n).cast("decimal(25,2)").alias("TotalOvertimePay"),
                 F.sum((salary + overtime) * n).cast("decimal(26,2)").alias("TotalCost")))


def payroll_reversals(payroll: DataFrame) -> DataFrame:
    """Payments with a negative salary per employee and month, and the sum they take back.

    Rows that repeat a payment in every column but their arrival number count once.
    """
    reversals = payroll.filter(F.col("Salary") < 0).drop("seq").distinct()
    return (reversals.groupBy("EmployeeID", month_key("PaymentDate").alias("MonthYear"))
            .agg(F.count("*").alias("Reversals"), F.sum(-F.col("Salary")).cast("decimal(25,2)").alias("ReversedSalary")))


def training_completion(trainings: DataFrame) -> DataFrame:
    """Courses started, completed, cancelled and still open per program and start month."""
    status = F.coalesce(F.lower(F.regexp_replace("Status", r"^\s+|\s+$", "")), F.lit(""))
    return (trainings.groupBy("TrainingProgram", month_key("StartDate").alias("StartMonth"))
            .agg(F.count("*").alias("Started"), F.count_if(status == "completed").alias("Completed"),
                 F.count_if(status == "cancelled").alias("Cancelled"),
                 F.count_if(~status.isin("completed", "cancelled")).alias("StillOpen")))


def payroll_employee_join(employees: DataFrame, payments: DataFrame) -> DataFrame:
    """Each distinct payment with its employee's current attributes."""
    return (payments.select("EmployeeID", "PaymentDate")
            .join(employees, "EmployeeID")
            .select("EmployeeID", "PaymentDate", *EMPLOYEE_COLUMNS[1:]))


def mart_reviews(reviews: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Reviews as the performance mart counts them.

    NaN ratings read as NULL; ratings of absolute value 10 or more and reviews of unknown
    employees are left out; Rating becomes DECIMAL(3,2); per (EmployeeID, ReviewPeriod) the
    latest review stays. Reviews without an employee are kept apart from the join so that their
    NULL key never gathers in one shuffle partition.
    """
    rating = F.col("Rating")
    fits = ~F.coalesce(F.abs(rating) >= 10, F.lit(False)) | F.isnan(rating)
    kept = reviews.filter(fits).withColumn("Rating", conform_rating(rating))
    ids = employee_ids.select(F.col("EmployeeID").alias("_eid")).distinct()
    known = kept.filter(F.col("EmployeeID").isNotNull()).join(
        ids, F.col("EmployeeID") == F.col("_eid"), "left_semi")
    unowned = kept.filter(F.col("EmployeeID").isNull())
    return latest_per_key(known.unionByName(unowned), ["EmployeeID", "ReviewPeriod"], "seq")


def employee_performance(reviews: DataFrame, low_rating: float = LOW_RATING) -> DataFrame:
    """Average rating (DECIMAL(7,6), NULL ratings skipped) and low-rating count per period."""
    return (reviews.groupBy("ReviewPeriod")
            .agg(F.avg("Rating").alias("AverageRating"),
                 F.count_if(F.col("Rating") < low_rating).alias("LowPerformingEmployees")))
