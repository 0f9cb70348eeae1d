"""Warehouse loads: reruns change nothing, ids stay, refused loads write nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import warehouse_sql
from workforce import catalog
from workforce.operators import snapshots
from workforce.plans import warehouse
from workforce.schemas import REVIEWS
from workforce.sources import files
from workforce.sources.tables import read_source


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_employee_load_is_idempotent(spark, small, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path))
    payroll = read_source(spark, small, "payroll")
    first = _rows(warehouse.load_employees(payroll, wh))
    assert _rows(warehouse.load_employees(payroll, wh)) == first
    quarantined = spark.read.parquet(wh.quarantine_path("fact_employee"))
    assert quarantined.filter(F.col("EmployeeID").isNull()).count() == \
        payroll.filter(F.col("EmployeeID").isNull()).count()


def test_training_ids_survive_a_reload(spark, odd, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path))
    trainings = read_source(spark, odd, "trainings")
    ids = read_source(spark, odd, "payroll").select("EmployeeID")
    first = {(r.EmployeeID, r.StartDate): r.TrainingID
             for r in warehouse.load_trainings(trainings, ids, wh).collect()}
    second = {(r.EmployeeID, r.StartDate): r.TrainingID
              for r in warehouse.load_trainings(trainings, ids, wh).collect()}
    assert first == second
    assert len(set(first.values())) == len(first) and min(first.values()) > 0


def test_surrogate_key_laws(spark, odd):
    rows = catalog.surrogate_keys(spark, odd).collect()
    firsts = [r for r in rows if r.FirstLoadID is not None]
    seconds = [r for r in rows if r.FirstLoadID is None]
    assert all(r.PayrollID == r.FirstLoadID for r in firsts)
    assert seconds and min(r.PayrollID for r in seconds) > max(r.PayrollID for r in firsts)
    assert len({r.PayrollID for r in rows}) == len(rows)
    keys = {(r.EmployeeID, r.PaymentDate) for r in rows}
    assert len(keys) == len(rows)


def test_refused_load_leaves_target_unchanged(spark, odd, tmp_path):
    target = str(tmp_path / "reviews")
    existing = spark.createDataFrame([(1, 1, "a", "Q1 2023", 3.0, "ok")], REVIEWS)
    snapshots.write_snapshot(existing, target)
    reviews = read_source(spark, odd, "reviews")
    payroll_ids = read_source(spark, odd, "payroll").select("EmployeeID")
    violations = warehouse.checked_review_load(reviews, payroll_ids, target)
    assert violations.count() > 0
    assert _rows(snapshots.read_snapshot(spark, target, REVIEWS)) == _rows(existing)
    clean = reviews.join(violations.select("seq"), "seq", "left_anti")
    assert warehouse.checked_review_load(clean, payroll_ids, target).count() == 0
    loaded = snapshots.read_snapshot(spark, target, REVIEWS)
    assert loaded.filter(F.isnan("Rating")).count() == 0


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    # Rows made up for the test: separators, quotes, line breaks, padding, empty text and NaN.
    rows = [(1, 1, 'a, "quoted" name', " padded ", float("nan"), "line\nbreak"),
            (2, None, "", None, 2.5, "ünïcödé 名前"),
            (3, 3, None, "Q1 2023", None, "x" * 300)]
    df = spark.createDataFrame(rows, REVIEWS)
    path = str(tmp_path / "csv")
    files.write_csv(df.repartition(2), path)
    back = files.read_csv(spark, path, REVIEWS).collect()
    got = {r.seq: r for r in back}
    assert len(back) == 3
    assert got[1].Name == 'a, "quoted" name' and got[1].ReviewPeriod == " padded "
    assert got[1].Comments == "line\nbreak" and got[1].Rating != got[1].Rating
    assert got[2].Name == "" and got[2].ReviewPeriod is None and got[2].EmployeeID is None
    assert got[3].Comments == "x" * 300 and got[3].Rating is None


def test_report_export_text(spark, small):
    report = catalog.report_export(spark, small)
    mart = catalog.hr_costs(spark, small)
    assert report.count() == mart.count()
    assert all(c == "string" for _, c in report.dtypes)
    sample = report.filter(F.col("TotalSalary") != "").first()
    assert "." in sample.TotalSalary and len(sample.TotalSalary.split(".")[1]) == 2


def test_bulk_load_refuses_unequal_lists(spark):
    try:
        files.bulk_load_csv(spark, ["a", "b"], ["t"], ["t"])
    except ValueError:
        return
    raise AssertionError("unequal lists accepted")


def test_training_table_content_matches_sql(spark, odd, medium):
    from tests.oracle import assert_same_rows
    for folder in (odd, medium):
        table = catalog.load_training_table(spark, folder).drop("TrainingID")
        assert_same_rows(table, folder, warehouse_sql.TRAINING_TABLE_CONTENT_SQL)


def test_review_table_content_and_ids(spark, odd, medium):
    from tests.oracle import assert_same_rows
    for folder in (odd, medium):
        table = catalog.review_table(spark, folder)
        ids = [r.PerformanceID for r in table.collect()]
        assert len(set(ids)) == len(ids) and min(ids) > 0
        assert_same_rows(table.drop("PerformanceID"), folder, warehouse_sql.REVIEW_TABLE_CONTENT_SQL)


def test_payment_and_candidate_tables_have_one_row_per_key(spark, odd):
    payments = catalog.payment_table(spark, odd)
    assert payments.count() == payments.select("EmployeeID", "PaymentDate").distinct().count()
    assert payments.select("PayrollID").distinct().count() == payments.count()
    candidates = catalog.candidate_table(spark, odd)
    assert candidates.count() == candidates.select("CandidateID").distinct().count()
    assert candidates.count() == catalog.stream_replay_dedup(spark, odd).count()
