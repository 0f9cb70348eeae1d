"""Physical plans: columns are pruned at the scan and repeated keys are combined before shuffles."""

from __future__ import annotations

import contextlib
import io
from datetime import date

from pyspark.sql import functions as F

from workforce import catalog
from workforce.functions import cleaning
from workforce.operators import keys
from workforce.plans import marts, people
from workforce.sources.tables import read_source


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_staff_cost_reads_only_needed_columns(spark, small):
    plan = _plan(catalog.hr_costs(spark, small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("Name" not in s and "Department" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(EmployeeID)]" in plan


def test_latest_row_is_combined_before_the_shuffle(spark, small):
    plan = _plan(catalog.employee_demographics(spark, small))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_marts_avoid_python(spark, small):
    for name in ("hr_costs", "employee_performance", "candidate_demographics", "json_decode",
                 "upsert", "conform_trainings"):
        plan = _plan(getattr(catalog, name)(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_trainings_are_converted_once(spark, small):
    trainings = cleaning.conform_trainings(read_source(spark, small, "trainings"))
    executed = _plan(trainings).split("(1) ", 1)[1]
    # The input and the output of an operator may both be listed, but each date is parsed in one place.
    assert 0 < executed.count("gettimestamp(StartDate") <= 2


def test_unseen_payments_are_found_without_a_join(spark):
    known = spark.createDataFrame([(1, None), (2, 5)], "a int, b int")
    batch = spark.createDataFrame([(1, None), (1, 5), (1, 5), (None, None)], "a int, b int")
    fresh = keys.unseen(batch, known, ["a", "b"])
    assert "Join" not in _plan(fresh)
    assert sorted(map(str, map(tuple, fresh.collect()))) == ["(1, 5)", "(None, None)"]


def test_repeated_and_missing_payment_dates_count_once(spark):
    rows = spark.sql("""SELECT id, date(day) AS day FROM VALUES (1, '2024-01-31'), (1, '2024-01-31'), (1, '2024-01-01'),
                        (1, '2024-02-01'), (1, NULL), (1, NULL), (NULL, NULL) AS t(id, day)""").toDF("EmployeeID", "PaymentDate")
    counts = marts.monthly_payment_counts(rows)
    assert sorted(map(str, map(tuple, counts.collect()))) == ["(1, '2024-01', 2)", "(1, '2024-02', 1)", "(1, None, 1)"]


def test_orphans_are_flagged_in_one_pass(spark, small):
    reviews = read_source(spark, small, "reviews").select("seq", F.when(F.col("seq") % 3 > 0, F.col("seq")).alias("id"),
                                                          F.lit(None).cast("string").alias("failed"))
    flagged = keys.flag_orphans(reviews, spark.range(0, 10**6, 2), "id")
    assert _plan(flagged).count("ReadSchema") == 1
    rows = flagged.collect()
    assert len(rows) == reviews.count()
    assert all((r.failed == "orphan") == (r.id is not None and r.id % 2 == 1) for r in rows)


def test_employee_profile_counts_dates_in_the_shuffle_of_names(spark):
    """Names are shuffled by employee alone, and a missing date, name or review counts as before."""
    day, later = date(2024, 1, 31), date(2024, 2, 29)
    payroll = spark.createDataFrame([
        (1, 7, "Old", "A", "P", day), (2, 7, "New", None, "Q", day), (3, 7, None, "B", "Q", later), (4, 8, "Twice", "A", "P", None),
        (5, 8, "Twice", "A", "P", None), (6, None, "Nobody", "A", "P", day), (7, 9, "Both", "A", "P", None), (8, 9, "Both", "A", "P", day)],
        "seq bigint, EmployeeID bigint, Name string, Department string, Position string, PaymentDate date")
    reviews = spark.createDataFrame([(7, None), (None, 3)], "EmployeeID bigint, Rating int")
    trainings = spark.createDataFrame([(8, " Completed "), (8, None)], "EmployeeID bigint, Status string")
    profile = people.employee_profile(payroll, reviews, trainings)
    assert _plan(profile).count("hashpartitioning") == 3  # one for each source
    assert sorted(map(tuple, profile.collect())) == [
        (7, None, "B", "Q", 2, later, 1, None, 0, 0), (8, "Twice", "A", "P", 1, None, 0, None, 2, 1), (9, "Both", "A", "P", 2, day, 0, None, 0, 0)]
    assert people.employee_profile(payroll.limit(0), reviews, trainings).count() == 0
