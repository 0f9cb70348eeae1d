"""Leaving risk, the live recruitment funnel, later candidate batches and the scored review table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import warehouse_sql
from tests.oracle import duckdb_rows, normalized
from tests.solver import fit_logistic
from workforce import catalog
from workforce.functions.expressions import month_key
from workforce.functions.json_codec import accepted, decode_candidates
from workforce.models import churn, classifiers
from workforce.operators.keys import latest_per_key
from workforce.plans import warehouse
from workforce.sources.tables import read_source
from workforce.streaming import candidates as stream


def test_leaving_model_reaches_the_optimum(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = [(i, None if i % 9 == 0 else float(20 + i % 40), None if i % 5 == 0 else 1 + i % 4 * 1.0,
             ["Male", "Female", None][i % 3], f"D{i % 2}", "P", float(draw.random() < 0.2 + 0.3 * (i % 2)))
            for i in range(200)]
    schema = "EmployeeID bigint, Age double, AverageRating double, Gender string, Department string, Position string, label double"
    df = spark.createDataFrame(rows, schema)
    got = {r.EmployeeID: r.Probability for r in churn.score(classifiers.save(churn.train(df), str(tmp_path / "model")), df).collect()}

    def scaled(column):
        x = np.array([np.nan if r[column] is None else r[column] for r in rows])
        return np.nan_to_num((x - np.nanmean(x)) / np.nanstd(x))

    flags = [[r[c] == v for r in rows] for c, v in ((3, "Female"), (3, "Male"), (4, "D0"), (4, "D1"), (5, "P"))]
    x = np.column_stack([scaled(1), scaled(2), *np.array(flags, float)])
    intercept, weights = fit_logistic(x, np.array([r[6] for r in rows]))
    assert [got[i] for i in range(200)] == pytest.approx(list(1 / (1 + np.exp(-x @ weights - intercept))), rel=1e-4)
    alike = churn.score(classifiers.save(churn.train(df.withColumn("label", F.lit(0.0))), str(tmp_path / "alike")), df)
    assert alike.agg(F.max("Probability")).first()[0] == 0


def test_funnel_is_the_same_in_any_batches(spark, odd, tmp_path):
    messages = read_source(spark, odd, "candidate_stream")
    latest = latest_per_key(accepted(decode_candidates(messages)), ["CandidateID"], "msg_offset")
    want = latest.groupBy("Position", month_key("ApplicationDate").alias("ApplicationMonth")).agg(
        F.count("*").alias("Candidates"), F.count("InterviewDate").alias("Interviewed"),
        F.count_if(F.col("Status") == "Rejected").alias("Rejected"),
        F.count_if(F.col("OfferStatus") == "Hired").alias("Hired"))
    topic, funnel, checkpoint = (str(tmp_path / n) for n in ("topic", "funnel", "checkpoint"))
    # Late messages first, then the rest after a stop, several batches each.
    for late in (True, False):
        part = messages.filter((F.col("msg_offset") % 3 == 0) == late)
        part.repartition(2).write.parquet(f"{topic}/{late}")
        stream.keep_funnel(stream.read_topic_files(spark, f"{topic}/*", max_files_per_trigger=1), funnel,
                           checkpoint).awaitTermination()
    got = normalized(map(tuple, stream.read_funnel(spark, funnel).collect()))
    assert got == normalized(map(tuple, want.collect())) != []


def test_funnel_state_holds_many_candidates_at_once(spark, tmp_path):
    topic, funnel, checkpoint = (str(tmp_path / n) for n in ("topic", "funnel", "checkpoint"))
    # Messages made up for the test: 200 candidates apply, then every other one is hired elsewhere.
    for run, (step, position) in enumerate([(1, "Cook"), (2, "Baker")]):
        fields = F.struct(F.col("id").alias("CandidateID"), F.lit(position).alias("Position"))
        spark.range(0, 200, step).select(
            (F.col("id") + 200 * run).alias("msg_offset"), F.lit(0).alias("topic_partition"), F.current_timestamp().alias("arrived_at"),
            F.lit(None).cast("string").alias("msg_key"), F.to_json(fields).alias("value")).write.parquet(f"{topic}/{run}")
        query = stream.keep_funnel(stream.read_topic_files(spark, f"{topic}/*"), funnel, checkpoint, buckets=3)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    got = {(r.Position, r.ApplicationMonth): r.Candidates for r in stream.read_funnel(spark, funnel).collect()}
    assert got == {("Cook", None): 100, ("Baker", None): 100}


def test_candidates_keep_their_last_fitting_message(spark, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path))
    schema = "msg_offset bigint, value string"
    # Messages made up for the test.
    first = spark.createDataFrame([(1, '{"CandidateID": 1, "Gender": "Male"}'), (2, '{"CandidateID": 2, "Name": " b "}'),
                                   (3, "{oops")], schema)
    later = spark.createDataFrame([(4, '{"CandidateID": 1, "Gender": "ABCDEFGHIJK"}'), (5, '{"CandidateID": 2}'),
                                   (6, '{"CandidateID": 3, "Status": "' + "x" * 51 + '"}')], schema)
    for batch in (first, later, later, first):
        table = warehouse.load_candidate_messages(batch, wh)
    assert sorted((r.CandidateID, r.Name, r.Gender) for r in table.collect()) == [(1, None, "Male"), (2, None, None)]
    rejected = spark.read.parquet(wh.quarantine_path("dim_candidate")).select("msg_offset", "failed").distinct()
    assert sorted(map(tuple, rejected.collect())) == [(3, "value"), (4, "Gender"), (6, "Status")]


def test_every_stored_review_is_scored(spark, odd):
    table = catalog.load_scored_reviews(spark, odd)
    rows = table.collect()
    assert {r.Prediction for r in rows if r.Rating is not None} == {"Good Performance", "Low Performance"}
    assert all(r.Prediction is None for r in rows if r.Rating is None)
    assert len({r.PerformanceID for r in rows}) == len(rows)
    # The same reviews as without a model, but of all employees in payroll.
    sql = warehouse_sql.REVIEW_TABLE_CONTENT_SQL.split("), ok AS (", 1)[1]
    sql = "WITH employees AS (SELECT EmployeeID FROM payroll WHERE EmployeeID IS NOT NULL), ok AS (" + sql
    want = [r[:4] for r in duckdb_rows(odd, sql)[1]]
    assert normalized(tuple(r)[:4] for r in rows) == normalized(want)


def test_a_second_nightly_run_leaves_the_marts_as_they_are(spark, small, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path))
    sources = {"raw_payroll": "payroll", "raw_performance": "reviews", "raw_training": "trainings"}
    sizes = warehouse.full_load(
        spark, wh, {k: read_source(spark, small, v) for k, v in sources.items()},
        stream.read_topic_files(spark, f"{small}/candidate_stream.parquet"), read_source(spark, small, "candidates"))
    sizes = {r.table: r[1] for r in sizes.collect()}
    assert sizes["dim_candidate"] == catalog.score_candidates(spark, small).count()
    assert sizes["fact_employee"] > 0 and sizes["dim_payroll"] > sizes["fact_employee"]
    marts = []
    for run in (1, 2):
        published = {r.mart: r[1] for r in warehouse.daily_refresh(spark, wh, "2025-02-01").collect()}
        marts.append({m: normalized(map(tuple, warehouse.read_mart(spark, wh, m).collect())) for m in published})
        assert all(published[m] == len(rows) for m, rows in marts[-1].items()) and len(published) == 4
    assert marts[0] == marts[1]
    assert marts[0]["dash_employee_performance"] == normalized(map(tuple, catalog.employee_performance(spark, small).collect()))
