"""Hand-computed cases for the expressions, cleaning rules, marts and keyed operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from workforce.functions import cleaning, expressions
from workforce.operators import keys, profiling
from workforce.plans import extracts, marts
from workforce.schemas import PAYROLL, REVIEWS, TRAININGS

D = dt.date
M = Decimal

# Payroll rows made up for the test: repeated employees, a NULL age, a NULL overtime, a repeated
# payment and a NULL payment date.
PAYROLL_ROWS = [
    (1, 1, "A", "Female", 29, "Ops", "Clerk", M("1000.00"), M("100.00"), D(2023, 1, 31)),
    (2, 1, "A", "Female", 30, "Ops", "Clerk", M("1200.00"), M("50.00"), D(2023, 2, 28)),
    (3, 2, "B", "Male", 19, "Ops", "Clerk", M("800.00"), None, D(2023, 1, 31)),
    (4, 3, "C", "Male", None, "Ops", "Clerk", M("500.00"), M("10.00"), D(2023, 1, 15)),
    (5, 3, "C", "Male", None, "Ops", "Clerk", M("500.00"), M("10.00"), D(2023, 1, 31)),
    (6, 3, "C", "Male", None, "Ops", "Clerk", M("500.00"), M("10.00"), D(2023, 1, 31)),
    (7, 4, "D", "Female", 49, "Ops", "Clerk", M("700.00"), M("0.00"), None),
]


def _payroll(spark, rows=PAYROLL_ROWS):
    return spark.createDataFrame(rows, PAYROLL)


def test_age_range_bands(spark):
    ages = [(19,), (20,), (29,), (30,), (39,), (40,), (49,), (50,), (None,), (-1,), (150,)]
    got = [r[0] for r in spark.createDataFrame(ages, "Age int")
           .select(expressions.age_range("Age")).collect()]
    assert got == ["50+", "20-29", "20-29", "30-39", "30-39", "40-49", "40-49", "50+", "50+",
                   "50+", "50+"]


def test_employee_demographics(spark):
    employees = extracts.employees(_payroll(spark))
    got = {tuple(r) for r in marts.employee_demographics(employees).collect()}
    assert got == {("Female", "30-39", 1), ("Female", "40-49", 1), ("Male", "50+", 2)}


def test_hr_costs_charges_stored_amounts_per_distinct_payment(spark):
    payroll = _payroll(spark)
    got = {r.MonthYear: (r.TotalSalary, r.TotalOvertimePay, r.TotalCost)
           for r in marts.hr_costs(extracts.employees(payroll), payroll).collect()}
    assert got == {"2023-01": (M("3000.00"), M("70.00"), M("2270.00")),
                   "2023-02": (M("1200.00"), M("50.00"), M("1250.00")),
                   None: (M("700.00"), M("0.00"), M("700.00"))}


def test_marts_of_empty_input_have_no_rows_and_full_schema(spark):
    payroll = _payroll(spark, [])
    mart = marts.hr_costs(extracts.employees(payroll), payroll)
    assert mart.count() == 0
    assert mart.schema.simpleString() == ("struct<MonthYear:string,TotalSalary:decimal(25,2),"
                                          "TotalOvertimePay:decimal(25,2),TotalCost:decimal(26,2)>")
    assert marts.employee_demographics(extracts.employees(payroll)).count() == 0


def test_employee_performance_average_and_low_count(spark):
    reviews = spark.createDataFrame(
        [(1, 1, "a", "Q1 2023", 2.99, "x"), (2, 2, "b", "Q1 2023", 3.0, "x"),
         (3, 3, "c", "Q1 2023", None, "x")], REVIEWS)
    ids = spark.createDataFrame([(1,), (2,), (3,)], "EmployeeID bigint")
    row = marts.employee_performance(marts.mart_reviews(reviews, ids)).first()
    assert (row.AverageRating, row.LowPerformingEmployees) == (M("2.995000"), 1)


def test_candidate_demographics_predicted_label(spark):
    rows = spark.createDataFrame([("Female", 25, "Hired", "Hired"), ("Female", 26, None, "Not Hired")],
                                 "Gender string, Age int, OfferStatus string, Prediction string")
    default = marts.candidate_demographics(rows).first()
    assert (default.TotalCandidates, default.PotentialCandidates,
            default.PredictedPotentialCandidates) == (2, 1, 0)
    assert marts.candidate_demographics(rows, "Hired").first().PredictedPotentialCandidates == 1


def test_performance_label_threshold_two(spark):
    rows = [(1.9, "Good performance"), (2.0, "Good performance"), (4.7, "Needs improvement"),
            (None, None), (3.0, None), (float("nan"), "Good performance")]
    got = [r[0] for r in spark.createDataFrame(rows, "Rating double, Comments string")
           .select(expressions.performance_label()).collect()]
    assert got == [0, 1, 0, 0, 1, 0]


def test_nonfinite_to_null_leaves_text(spark):
    df = spark.createDataFrame([(float("nan"), "NaN"), (float("inf"), "x"), (float("-inf"), "y"),
                                (1.0, "z")], "r double, t string")
    got = [tuple(r) for r in cleaning.nonfinite_to_null(df).collect()]
    assert got == [(None, "NaN"), (None, "x"), (None, "y"), (1.0, "z")]


def test_conform_rejects(spark):
    reviews = spark.createDataFrame([(1, 1, "a", "Q1 2023", 10.0, "x"),
                                     (2, 1, "a", "Q1 2023", 2.345, "x")], REVIEWS)
    got = {r.seq: (r.Rating, r.failed) for r in cleaning.conform_reviews(reviews).collect()}
    assert got == {1: (None, "Rating"), 2: (M("2.35"), None)}
    payroll = _payroll(spark, [(1, 1, "A", "F" * 11, 29, "Ops", "Clerk", M("1.00"), None, None),
                               (2, None, "A", "F", 29, "Ops", "Clerk", M("1.00"), None, None)])
    got = {r.seq: r.failed for r in cleaning.conform_payroll(payroll).collect()}
    assert got == {1: "Gender", 2: "EmployeeID"}
    trainings = spark.createDataFrame(
        [(1, " 12.5 ", "n", "p", "Q1 2023", None, "Completed"),
         (2, "29.0", "n", "p", "2023-02-28", "2023-02-30", "Completed"),
         (3, "N/A", "n", "p", "2023-02-28", None, "Completed"),
         (4, "7", "n", "p", "2023-02-28", "2023-01-01", "x" * 51)], TRAININGS)
    got = {r.seq: (r.EmployeeID, r.failed) for r in cleaning.conform_trainings(trainings).collect()}
    assert got == {1: (None, "StartDate"), 2: (None, "EndDate"), 3: (None, "EmployeeID"),
                   4: (None, "Status")}
    ok = spark.createDataFrame([(5, " 12.5 ", "n", "p", "2023-02-28", "2023-01-01", "Done")],
                               TRAININGS)
    row = cleaning.conform_trainings(ok).first()
    assert (row.EmployeeID, row.StartDate, row.EndDate, row.failed) == (
        13, D(2023, 2, 28), D(2023, 1, 1), None)


def test_upsert_and_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, None, 1), (3, "c", 1), (3, "d", 2)],
                                  "k int, v string, seq int")
    up = sorted(tuple(r) for r in keys.upsert(target, batch, ["k"], order="seq").collect())
    assert up == [(1, "a"), (2, None), (3, "d")]
    pairs = spark.createDataFrame([(2, "x"), (3, "c"), (3, "c")], "k int, v string").select("k")
    ins = sorted(r.k for r in keys.insert_if_absent(target.select("k"), pairs, ["k"]).collect())
    assert ins == [1, 2, 3]


def test_null_keys_match_null(spark):
    target = spark.createDataFrame([(None, "a")], "k int, v string")
    batch = spark.createDataFrame([(None, "b")], "k int, v string")
    assert [tuple(r) for r in keys.upsert(target, batch, ["k"]).collect()] == [(None, "b")]
    assert keys.insert_if_absent(target, batch, ["k"]).count() == 1


def test_surrogate_ids_stay_and_grow(spark):
    first = spark.createDataFrame([(1, D(2023, 1, 31)), (2, None)], "EmployeeID bigint, PaymentDate date")
    empty = spark.createDataFrame([], "EmployeeID bigint, PaymentDate date, PayrollID bigint")
    loaded = keys.assign_surrogate_ids(empty, first, ["EmployeeID", "PaymentDate"], "PayrollID")
    ids = {(r.EmployeeID, r.PaymentDate): r.PayrollID for r in loaded.collect()}
    assert sorted(ids.values()) == [1, 2]
    second = spark.createDataFrame([(2, None), (3, D(2023, 2, 28))], "EmployeeID bigint, PaymentDate date")
    fresh = keys.assign_surrogate_ids(loaded, second, ["EmployeeID", "PaymentDate"], "PayrollID")
    assert [(r.EmployeeID, r.PayrollID) for r in fresh.collect()] == [(3, 3)]


def test_key_and_foreign_key_checks(spark):
    reviews = spark.createDataFrame([(1, 1, "a", "Q1", 3.0, "x"), (2, 1, "a", "Q1", 3.0, "x"),
                                     (3, None, "b", "Q1", 3.0, "x"), (4, None, "b", "Q1", 3.0, "x"),
                                     (5, 9, "c", None, 3.0, "x")], REVIEWS)
    got = {(r.rule, r.EmployeeID, r.ReviewPeriod, r.rows)
           for r in keys.key_check(reviews, ["EmployeeID", "ReviewPeriod"]).collect()}
    assert got == {("duplicate_key", 1, "Q1", 2), ("duplicate_key", None, "Q1", 2),
                   ("null_key", None, "Q1", 2), ("null_key", 9, None, 1)}
    employees = spark.createDataFrame([(1,)], "EmployeeID bigint")
    orphans = keys.foreign_key_check(reviews, employees, "EmployeeID")
    assert [r.seq for r in orphans.collect()] == [5]


def test_cascade_delete(spark):
    employees = spark.createDataFrame([(1,), (2,)], "EmployeeID bigint")
    day = dt.date(2024, 1, 31)
    pair = "EmployeeID bigint, PaymentDate date"
    payments = spark.createDataFrame([(1, day), (1, None), (2, day), (2, None)], pair)
    archived = spark.createDataFrame([(1, None), (1, day), (1, day), (2, day)], pair)
    reviews = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "seq bigint, EmployeeID bigint")
    trainings = spark.createDataFrame([(20, " 1 "), (21, "2"), (22, "1.0"), (23, "1.2"), (24, None)],
                                      "seq bigint, EmployeeID string")
    requests = spark.createDataFrame([(1,), (1,), (2,), (3,)], "EmployeeID bigint")
    report = keys.removal_outcomes(requests, employees, payments, archived, reviews, trainings)
    got = {tuple(r) for r in report.collect()}
    assert got == {(1, "deleted", 2, 2), (2, "refused", 0, 0), (3, "absent", 0, 0)}
    assert sorted(r.seq for r in keys.without_removed(reviews, report).collect()) == [12]
    assert sorted(r.seq for r in keys.without_removed(trainings, report).collect()) == [21, 23, 24]


def test_latest_per_key_keeps_whole_row(spark):
    df = spark.createDataFrame([(1, "k", 1.0), (2, "k", float("nan")), (3, None, 2.0)],
                               "seq int, key string, r double")
    got = sorted((r.seq, r.key) for r in keys.latest_per_key(df, ["key"], "seq").collect())
    assert got == [(2, "k"), (3, None)]


def test_sample_and_head(spark):
    df = spark.range(100).withColumnRenamed("id", "seq")
    a = [r.seq for r in profiling.sample_rows(df, 10, 7).collect()]
    b = [r.seq for r in profiling.sample_rows(df, 10, 7).collect()]
    assert a == b and len(set(a)) == 10
    assert profiling.sample_rows(df.limit(3), 10, 7).count() == 3
    assert [r.seq for r in profiling.head(df, 5).collect()] == [0, 1, 2, 3, 4]


def test_value_counts_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("a",), ("c",)], "c string")
    assert [tuple(r) for r in profiling.value_counts(df, "c").collect()] == [
        ("a", 2), ("b", 2), ("c", 1)]


def test_month_key_and_total_pay(spark):
    df = _payroll(spark).select(expressions.month_key("PaymentDate").alias("m"),
                                expressions.total_pay().alias("t"))
    rows = df.collect()
    assert rows[0].m == "2023-01" and rows[6].m is None
    assert rows[2].t is None and rows[0].t == M("1100.00")
    assert df.schema["t"].dataType.simpleString() == "decimal(16,2)"


def test_select_features_requires_all_columns(spark):
    df = spark.createDataFrame([("F", 1.0)], "Gender string, Age double")
    try:
        cleaning.select_features(df, ["Gender", "Age", "Position"])
    except ValueError:
        pass
    else:
        raise AssertionError("missing column accepted")
    assert cleaning.drop_columns(df, ["Nope"]).columns == ["Gender", "Age"]


def test_age_range_optional_bands(spark):
    df = spark.createDataFrame([(19,), (None,), (25,), (60,)], "Age int")
    got = [r[0] for r in df.select(expressions.age_range("Age", "under 20", "unknown")).collect()]
    assert got == ["under 20", "unknown", "20-29", "50+"]
