"""Cost, reversal and training reports, message rules and topics stored in parts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from workforce import catalog
from workforce.functions.cleaning import text_to_id
from workforce.functions.json_codec import decode_candidates
from workforce.operators import keys
from workforce.plans import marts
from workforce.sources.tables import source_path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_department_costs_add_up_to_the_monthly_costs(spark, odd):
    split = {}
    for r in catalog.department_costs(spark, odd).collect():
        total = split.setdefault(r.MonthYear, [None, None, None])
        for i, value in enumerate((r.TotalSalary, r.TotalOvertimePay, r.TotalCost)):
            if value is not None:
                total[i] = (total[i] or 0) + value
        assert r.Department is None or r.Department == r.Department.strip().lower()
    assert split == {r.MonthYear: list(r)[1:] for r in catalog.hr_costs(spark, odd).collect()}


def test_reversals_count_repeated_rows_once(spark):
    schema = "seq bigint, EmployeeID bigint, Salary decimal(15,2), PaymentDate date"
    paid = spark.createDataFrame([
        (1, 7, Decimal("-5.50"), date(2024, 1, 31)), (2, 7, Decimal("-5.50"), date(2024, 1, 31)),
        (3, 7, Decimal("-1.00"), date(2024, 1, 15)), (4, 7, Decimal("9.00"), date(2024, 1, 31)),
        (5, None, Decimal("-2.00"), None)], schema)
    assert rows(marts.payroll_reversals(paid)) == [
        (7, "2024-01", 2, Decimal("6.50")), (None, None, 1, Decimal("2.00"))]


def test_training_completion(spark):
    courses = spark.createDataFrame(
        [("A", date(2024, 1, 1), " completed "), ("A", date(2024, 1, 9), "Planned"), ("A", date(2024, 1, 2), None),
         ("A", None, "CANCELLED")], "TrainingProgram string, StartDate date, Status string")
    assert rows(marts.training_completion(courses)) == [("A", "2024-01", 3, 1, 0, 2), ("A", None, 1, 0, 1, 0)]


@pytest.mark.parametrize(("text", "number"), [
    ("12.4999999", 12), ("12.5", 13), ("-2.5", -3), (" 7 ", 7), (".5", 1), ("5.", 5), ("1234.0", 1234), ("x", None)])
def test_ids_are_rounded_once(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(text_to_id(F.col("t"))).first()[0] == number


def test_single_quotes_are_not_json(spark):
    messages = spark.createDataFrame([(1, "{'CandidateID': 1}"), (2, '{"CandidateID": 1, "Age": NaN}')],
                                     "msg_offset bigint, value string")
    decoded = decode_candidates(messages)
    assert rows(decoded.select("msg_offset", "rejected")) == [(1, True), (2, False)]
    plan = decoded.filter("not rejected")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_upsert_matches_null_keys_and_rereads_only_keys(spark, tmp_path, capsys):
    spark.createDataFrame([(2, 1, "new"), (1, 1, "old"), (3, None, None), (4, 9, "added")],
                          "seq int, k int, v string").write.parquet(str(tmp_path / "batch"))
    target = spark.createDataFrame([(1, "a"), (None, "b"), (5, "kept")], "k int, v string")
    result = keys.upsert(target, spark.read.parquet(str(tmp_path / "batch")), ["k"], "seq")
    result.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert len(scans) == 2 and "ReadSchema: struct<k:int>" in scans[0]
    assert rows(result) == [(1, "new"), (5, "kept"), (9, "added"), (None, None)]


def test_a_topic_may_be_one_file_or_a_folder_of_part_files(spark, small, tmp_path):
    spark.read.parquet(source_path(small, "candidate_stream")).repartition(5).write.parquet(
        source_path(str(tmp_path), "candidate_stream"))
    assert rows(catalog.stream_subscribe(spark, str(tmp_path))) == rows(catalog.stream_subscribe(spark, small)) != []
