"""Every source row of a load is accounted for."""

from __future__ import annotations

import pytest

from workforce import catalog, schemas
from workforce.plans import warehouse


def sources(spark) -> list:
    """Payroll, reviews, trainings and messages made up for the test."""
    payroll = [(1, 7, "A", "F", "D", "P", 30, None, None, None), (2, 7, "A", "F", "D", "P", 31, None, None, None),
               (3, 8, "B", "far too long", "D", "P", 30, None, None, None), (4, None, "C", "M", "D", "P", 30, None, None, None)]
    payroll = spark.createDataFrame(payroll, "seq bigint, EmployeeID bigint, Name string, Gender string, Department string, "
                                             "Position string, Age int, Salary decimal(15,2), OvertimePay decimal(15,2), PaymentDate date")
    reviews = [(1, 7, "A", "Q1 2023", 3.0, None), (2, 7, "A", "Q1 2023", 4.0, None), (3, 8, "B", None, float("nan"), None),
               (4, 9, "X", "Q1 2023", 3.0, None), (5, 9, "X", "Q1 2023", 10.0, None), (6, None, None, None, None, None),
               (7, None, None, None, 2.0, None)]
    trainings = [(1, " 7 ", "A", "T", "2023-01-01", None, "Planned"), (2, "7.0", "A", "U", "2023-01-01", None, "Planned"),
                 (3, "9", "X", "T", "2023-01-01", None, "Planned"), (4, "N/A", "X", "T", "2023-01-01", None, "Planned")]
    messages = ['{"CandidateID": 1, "Gender": "F"}', '{"CandidateID": 1, "Gender": "far too long"}', '{"CandidateID": 1}', "{oops", None]
    messages = spark.createDataFrame(list(enumerate(messages)), "msg_offset bigint, value string")
    return [payroll, spark.createDataFrame(reviews, schemas.REVIEWS),
            spark.createDataFrame(trainings, "seq bigint, EmployeeID string, Name string, TrainingProgram string, StartDate string, "
                                             "EndDate string, Status string"), messages]


def test_rows_are_rejected_superseded_or_stored(spark, tmp_path):
    wh, given = warehouse.Warehouse(str(tmp_path)), sources(spark)
    want = {("payroll", 4, 2, 0, 1, 1), ("reviews", 7, 1, 1, 2, 3), ("trainings", 4, 1, 1, 1, 1), ("candidates", 5, 3, 0, 1, 1)}
    for _ in range(2):
        assert {tuple(r) for r in warehouse.load_and_reconcile(*given, wh).collect()} == want


def test_empty_sources_give_zeros(spark, tmp_path):
    report = warehouse.load_and_reconcile(*(s.limit(0) for s in sources(spark)), warehouse.Warehouse(str(tmp_path)))
    assert {tuple(r) for r in report.collect()} == {(s, 0, 0, 0, 0, 0) for s in ("payroll", "reviews", "trainings", "candidates")}


def test_a_row_that_is_unaccounted_for_fails_the_load(spark):
    rows = spark.createDataFrame([(1, None)], "id bigint, failed string")
    with pytest.raises(ValueError, match="1 rows read, but 0 rejected"):
        warehouse.reconciled("rows", rows, rows, rows.limit(0), ["id"])


def test_stored_rows_are_those_of_the_single_loads(spark, odd):
    stored = {r.Source: r.Stored for r in catalog.load_reconciliation(spark, odd).collect()}
    assert stored["payroll"] == catalog.load_employees(spark, odd).count()
    assert stored["trainings"] == catalog.load_training_table(spark, odd).count()
    assert stored["candidates"] == catalog.load_candidates(spark, odd).count()
