"""Reports for workforce planning: pay equity, headcount with joiners and leavers, and waiting times in recruitment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions.expressions import month_key


def _trimmed(column: str) -> Column:
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def exact_medians(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The groups with ``rows``, their number of rows, and ``median``: for an even number, the mean of the middle two.

    Equal values are counted first and the counts added up in order, so no task holds the values of a group.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*groups)
    counts = counts.withColumn("upto", F.sum("n").over(group.orderBy(value))).withColumn("rows", F.sum("n").over(group))
    middle = [F.min(F.when(reached, F.col(value))) for reached in (2 * F.col("upto") >= F.col("rows"), 2 * F.col("upto") > F.col("rows"))]
    return counts.groupBy(*groups, "rows").agg(((middle[0] + middle[1]) / F.lit(2.0)).alias("median"))


def pay_gap(employees: DataFrame) -> DataFrame:
    """Median salaries of women and men per position that has both, and the gap in percent of the men's."""
    gender = F.when(_trimmed("Gender").isin("female", "f"), "Women").when(_trimmed("Gender").isin("male", "m"), "Men")
    # In hundredths, so that halves are exact.
    paid = employees.where("Salary > 0").select("Position", gender.alias("gender"), (F.col("Salary") * 100).cast("bigint").alias("pay"))
    medians = exact_medians(paid.where("gender is not null"), ["Position", "gender"], "pay")
    both = medians.groupBy("Position").agg(*(
        F.max(F.when(F.col("gender") == g, F.col(c))).alias(f"{c}{g}") for c in ("rows", "median") for g in ("Women", "Men")))

    def amount(column: str) -> Column:
        return (F.round(column).cast("decimal(17,0)") / 100).cast("decimal(15,2)")

    gap = 100 * (F.col("medianMen") - F.col("medianWomen")) / F.col("medianMen")
    return both.where("rowsWomen > 0 and rowsMen > 0").select(
        "Position", F.col("rowsWomen").alias("Women"), F.col("rowsMen").alias("Men"), amount("medianWomen").alias("MedianWomen"),
        amount("medianMen").alias("MedianMen"), gap.alias("GapPercent"))


def workforce_flow(payroll: DataFrame) -> DataFrame:
    """Headcount, joiners and leavers per month and department.

    An employee is employed from the first to the last payment's month, in the latest department. Nobody joins
    in the first month of all or leaves in the last one. Employees are counted by first and last month before
    anything is spread over months, so that step's size depends on months and departments alone.
    """
    employees = payroll.where("EmployeeID is not null").groupBy("EmployeeID").agg(
        F.trunc(F.min("PaymentDate"), "month").alias("first"), F.trunc(F.max("PaymentDate"), "month").alias("last"),
        F.max_by("Department", "seq").alias("Department")).where("first is not null")
    stays = employees.groupBy(_trimmed("Department").alias("Department"), "first", "last").agg(F.count("*").alias("n"))
    every = Window.partitionBy()
    stays = stays.withColumn("begin", F.min("first").over(every)).withColumn("end", F.max("last").over(every))
    month = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")

    def counted(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return stays.select("*", month).groupBy(month_key("month").alias("Month"), "Department").agg(
        F.sum("n").alias("Headcount"),
        counted((F.col("month") == F.col("first")) & (F.col("month") > F.col("begin"))).alias("Joiners"),
        counted((F.col("month") == F.col("last")) & (F.col("month") < F.col("end"))).alias("Leavers"))


def hiring_stage_times(messages: DataFrame) -> DataFrame:
    """How often candidates move from one recruitment stage to the next, and the median time before, per position.

    ``messages`` are decoded candidate messages with ``arrived_at``. A candidate's stage is 'Hired' or else the
    status; messages that repeat it begin no new one.
    """
    own = Window.partitionBy("CandidateID").orderBy("msg_offset")
    stage = F.when(F.col("OfferStatus") == "Hired", "Hired").otherwise(F.col("Status"))
    staged = messages.select("CandidateID", "msg_offset", "Position", stage.alias("ToStage"), F.unix_micros("arrived_at").alias("at"))
    before = F.lag(F.struct("ToStage")).over(own)
    begun = staged.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.ToStage").eqNullSafe(F.col("ToStage")))
    moves = begun.select("Position", "ToStage", F.col("before.ToStage").alias("FromStage"), F.col("before").isNotNull().alias("moved"),
                         (F.col("at") - F.lag("at").over(own)).alias("time")).where("moved")
    return exact_medians(moves, ["Position", "FromStage", "ToStage"], "time").select(
        "Position", "FromStage", "ToStage", F.col("rows").alias("Moves"), (F.col("median") / 86_400_000_000).alias("MedianDays"))
