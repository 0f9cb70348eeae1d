"""Warehouse load jobs: staging, checked loads of the five tables, marts and their publication.

A warehouse lives under one root folder:

* ``<root>/staging/<raw_table>``: the sources as received, replaced on each staging run;
* ``<root>/tables/<table>``: the five warehouse tables: the insert-only payment table as a plain
  folder that loads append to, the others as snapshot tables;
* ``<root>/checked/<table>``: the last load's rows after their checks, valid and rejected ones apart;
* ``<root>/quarantine/<table>``: rejected rows, each in the folder of the load that met it first;
* ``<root>/marts/<mart>``, ``<root>/history/<mart>``, ``<root>/reports/<mart>``: the marts, their
  append-only history and their text reports.

Every load of a snapshot table reads the current snapshot, computes the table's next content and
commits it as a new snapshot, so a load is all-or-nothing and a rerun with the same input leaves
the same rows. Payments are only ever inserted, so their load appends just the unseen payments
(one job commit) and costs what the batch costs, not what the table costs.

Loading the same sources night after night takes no more space: snapshot tables keep a few versions
(see ``operators.snapshots``), checked rows give way to those of the next load, and a row that is
rejected again is not stored again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from workforce import schemas
from workforce.functions import cleaning
from workforce.functions.json_codec import decode_candidates
from workforce.models.dictionary import DictionaryModel
from workforce.operators import keys, snapshots
from workforce.plans import extracts, marts, people
from workforce.sources import files


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse."""

    root: str

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def history_path(self, name: str) -> str:
        return f"{self.root}/history/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The table's current content (empty with its schema before the first load)."""
        schema = schemas.WAREHOUSE[name]
        if name in schemas.INSERT_ONLY:
            try:
                return spark.read.schema(schema).parquet(self.table_path(name))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return spark.createDataFrame([], schema)
        return snapshots.read_snapshot(spark, self.table_path(name), schema)

    def write(self, df: DataFrame, name: str) -> int:
        """Commit ``df`` as the table's next snapshot; returns the snapshot's version."""
        if name in schemas.INSERT_ONLY:
            raise ValueError(f"{name} only takes appended rows")
        cols = schemas.WAREHOUSE[name].fieldNames()
        return snapshots.write_snapshot(df.select(*cols), self.table_path(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to an insert-only table; the rows become visible when the job commits."""
        cols = schemas.WAREHOUSE[name].fieldNames()
        df.select(*cols).write.mode("append").parquet(self.table_path(name))

    def staged(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(schemas.STAGING[name]).parquet(self.staging_path(name))

    def checked(self, conformed: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """A load's valid rows and its rejects (with ``failed``), computed once and stored until the next load."""
        valid, rejects = files.store_checked(conformed, f"{self.root}/checked/{name}")
        return valid.drop("failed"), rejects

    def last_checked(self, spark: SparkSession, name: str) -> DataFrame:
        """The key columns of the last load's checked rows, with ``failed``."""
        fields = [f for f in schemas.WAREHOUSE[name] if f.name in schemas.KEYS[name]]
        schema = T.StructType([*fields, T.StructField("failed", T.StringType())])
        return spark.read.schema(schema).parquet(f"{self.root}/checked/{name}")

    def quarantine(self, rejects: DataFrame, name: str) -> None:
        """Add the rejects that are not in the quarantine yet."""
        path = self.quarantine_path(name)
        try:
            known = rejects.sparkSession.read.schema(rejects.schema).parquet(path)
            rejects = rejects.subtract(known.select(*rejects.columns))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        rejects.write.parquet(f"{path}/load={uuid.uuid4().hex[:12]}")


def create_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create the empty staging and warehouse tables with their declared schemas.

    Returns one row per table: its name, kind and column list.
    """
    made = []
    for name, schema in schemas.STAGING.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(wh.staging_path(name))
        made.append((name, "staging", ", ".join(schema.fieldNames())))
    for name, schema in schemas.WAREHOUSE.items():
        if name in schemas.INSERT_ONLY:
            wh.append(spark.createDataFrame([], schema), name)
        elif snapshots.current_version(spark, wh.table_path(name)) is None:
            wh.write(spark.createDataFrame([], schema), name)
        made.append((name, "warehouse", ", ".join(schema.fieldNames())))
    return spark.createDataFrame(made, "table string, kind string, columns string")


def stage_sources(sources: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Copy sources whole into their staging tables, replacing them; returns (table, rows)."""
    spark = next(iter(sources.values())).sparkSession
    counts = [(name, files.replace_table(df, wh.staging_path(name)))
              for name, df in sources.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")


def load_employees(raw_payroll: DataFrame, wh: Warehouse) -> DataFrame:
    """Upsert the employee table from staged payroll.

    Rows with a NULL EmployeeID or text over the column limits go to the quarantine; among the
    rest, each employee's latest row (greatest seq) replaces all of its columns, NULLs included.
    Payroll is the largest source, so it is scanned twice (the quarantine scan keeps only failing
    rows) rather than cached whole.
    """
    valid, rejects = cleaning.split_rejects(cleaning.conform_payroll(raw_payroll))
    upsert_employees(extracts.employees(valid), wh)
    wh.quarantine(rejects, "fact_employee")
    return wh.read(raw_payroll.sparkSession, "fact_employee")


def upsert_employees(batch: DataFrame, wh: Warehouse) -> None:
    """Upsert one row per employee, stored first so that payroll is reduced only once."""
    spark, path = batch.sparkSession, f"{wh.root}/checked/fact_employee"
    files.replace_table(batch, path)
    batch = spark.read.schema(batch.schema).parquet(path)
    wh.write(keys.upsert(wh.read(spark, "fact_employee"), batch, ["EmployeeID"]), "fact_employee")


def load_payments(raw_payroll: DataFrame, wh: Warehouse) -> DataFrame:
    """Add unseen (EmployeeID, PaymentDate) payments of known employees, with new PayrollIDs.

    The payment table is insert-only, so a load appends just the new payments; its cost follows
    the batch, not the table. Payments of employees missing from the employee table go to the
    quarantine.
    """
    spark = raw_payroll.sparkSession
    pairs = extracts.payments(raw_payroll).withColumn("failed", F.lit(None).cast("string"))
    valid, orphans = wh.checked(keys.flag_orphans(pairs, wh.read(spark, "fact_employee"), "EmployeeID"),
                                "dim_payroll")
    current = wh.read(spark, "dim_payroll")
    wh.append(keys.assign_surrogate_ids(current, valid, ["EmployeeID", "PaymentDate"],
                                        "PayrollID"), "dim_payroll")
    wh.quarantine(orphans, "dim_payroll")
    return wh.read(spark, "dim_payroll")


def _upsert_with_ids(current: DataFrame, rows: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Rows keep the id of their key when known, else get a new one; other keys stay."""
    with_ids = keys.keep_or_assign_ids(current, rows, key, id_col)
    return keys.anti_join(current, rows, key).unionByName(with_ids.select(*current.columns))


def load_reviews(raw_performance: DataFrame, employee_ids: DataFrame, wh: Warehouse,
                 model: DictionaryModel | None = None) -> DataFrame:
    """Upsert the review table: conformed ratings, known employees, latest review per key.

    Rows that fail conformance, and rows whose non-NULL EmployeeID is not among ``employee_ids``,
    go to the quarantine with the reason in ``failed``. Without a model the Prediction is the
    placeholder; with one, each review is scored as it was staged.
    """
    spark = raw_performance.sparkSession
    if model is None:
        scored = raw_performance.withColumn("Prediction", F.lit(extracts.PLACEHOLDER_PREDICTION))
    else:
        scored = model.score(raw_performance).drop("Probability")
    valid, rejects = wh.checked(keys.flag_orphans(cleaning.conform_reviews(scored), employee_ids, "EmployeeID"),
                                "dim_performance")
    latest = keys.latest_per_key(valid.drop("Name"), ["EmployeeID", "ReviewPeriod"], "seq")
    current = wh.read(spark, "dim_performance")
    key = list(schemas.KEYS["dim_performance"])
    wh.write(_upsert_with_ids(current, latest.drop("seq"), key, "PerformanceID"), "dim_performance")
    wh.quarantine(rejects, "dim_performance")
    return wh.read(spark, "dim_performance")


def check_trainings(raw_training: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """Training records with warehouse types; ``failed`` says why a record can't be loaded."""
    return keys.flag_orphans(cleaning.conform_trainings(raw_training), employee_ids, "EmployeeID")


def latest_trainings(valid: DataFrame) -> DataFrame:
    """The content of the training table: of courses with one employee and start date, the last to arrive."""
    return keys.latest_per_key(valid.drop("Name"), list(schemas.KEYS["dim_training"]), "seq").drop("seq")


def load_trainings(raw_training: DataFrame, employee_ids: DataFrame, wh: Warehouse) -> DataFrame:
    """Load conformed training records, one per (EmployeeID, StartDate), with stable TrainingIDs.

    Rows that fail conformance, and rows whose non-NULL EmployeeID is not among ``employee_ids``,
    go to the quarantine with the reason in ``failed``. Two courses starting on one day collapse
    to the later arrival.
    """
    spark = raw_training.sparkSession
    valid, rejects = wh.checked(check_trainings(raw_training, employee_ids), "dim_training")
    current = wh.read(spark, "dim_training")
    wh.write(_upsert_with_ids(current, latest_trainings(valid), list(schemas.KEYS["dim_training"]), "TrainingID"),
             "dim_training")
    wh.quarantine(rejects, "dim_training")
    return wh.read(spark, "dim_training")


def load_candidates(raw_recruitment: DataFrame, wh: Warehouse) -> DataFrame:
    """Upsert the candidate table with the latest fitting record (by msg_offset) per candidate.

    Records over the column limits, and those that already have a reason in ``failed``, go to the
    quarantine, so a candidate keeps its last fitting record. The table remembers the offsets, so
    loading a batch again, or an older one late, changes nothing.
    """
    spark = raw_recruitment.sparkSession
    path = wh.table_path("dim_candidate")
    valid, rejects = wh.checked(cleaning.conform_candidates(raw_recruitment), "dim_candidate")
    current = snapshots.read_snapshot(spark, path, schemas.CANDIDATE_TABLE)
    both = current.unionByName(valid.select(*current.columns))
    snapshots.write_snapshot(keys.latest_per_key(both, ["CandidateID"], "msg_offset"), path)
    wh.quarantine(rejects, "dim_candidate")
    return wh.read(spark, "dim_candidate")


def load_candidate_messages(messages: DataFrame, wh: Warehouse) -> DataFrame:
    """Upsert the candidate table from a batch of topic messages, without predictions.

    Messages that can't be decoded go to the quarantine with their text and the reason 'value'.
    """
    decoded = decode_candidates(messages, keep=("msg_offset", "value"))
    return load_candidates(decoded.select(
        "*", F.when(F.col("rejected"), "value").alias("failed"), F.lit(None).cast("string").alias("Prediction"))
        .drop("rejected"), wh)


def reconciled(source: str, received: DataFrame, checked: DataFrame, table: DataFrame, key: list[str]) -> tuple:
    """What became of the rows of one source: (source, rows read, rejected, orphans, superseded, stored).

    ``checked`` are the rows with the reason they ``failed`` for, and ``table`` is what the load left. Raises
    ValueError if a row is unaccounted for.
    """
    passed, orphan = F.col("failed").isNull(), F.col("failed") == "orphan"
    counts = checked.agg(F.count_if(~passed & ~orphan).alias("rejected"), F.count_if(orphan).alias("orphans"),
                         F.count_if(passed).alias("valid"),
                         F.count_distinct(F.when(passed, F.struct(*key))).alias("keys")).first()
    read, stored, superseded = received.count(), table.count(), counts["valid"] - counts["keys"]
    if read != counts["rejected"] + counts["orphans"] + superseded + stored:
        raise ValueError(f"{source}: {read} rows read, but {counts['rejected']} rejected, {counts['orphans']} without "
                         f"an employee, {superseded} superseded and {stored} stored")
    return source, read, counts["rejected"], counts["orphans"], superseded, stored


def load_and_reconcile(payroll: DataFrame, reviews: DataFrame, trainings: DataFrame, messages: DataFrame,
                       wh: Warehouse) -> DataFrame:
    """Load employees, reviews, trainings and candidates, and account for every source row.

    The tables must be empty or hold nothing but the same sources. Reviews and trainings need an employee of
    ``payroll``, even one whose own rows are rejected. Rows that are set aside go to the quarantine.
    """
    spark = payroll.sparkSession
    load_employees(payroll, wh)
    load_reviews(reviews, payroll, wh)
    load_trainings(trainings, payroll, wh)
    load_candidate_messages(messages, wh)
    # The other loads store their checked rows; payroll, the largest source, is checked again instead.
    loads = [("payroll", payroll, "fact_employee", cleaning.conform_payroll(payroll))]
    loads += [(source, received, name, wh.last_checked(spark, name)) for source, received, name in (
        ("reviews", reviews, "dim_performance"), ("trainings", trainings, "dim_training"),
        ("candidates", messages, "dim_candidate"))]
    report = [reconciled(source, received, checked, wh.read(spark, name), list(schemas.KEYS[name]))
              for source, received, name, checked in loads]
    return spark.createDataFrame(report, "Source string, RowsRead bigint, Rejected bigint, Orphans bigint, "
                                         "Superseded bigint, Stored bigint")


def load_history(payroll: DataFrame, wh: Warehouse) -> DataFrame:
    """Add a payroll batch to the employees' stored history; returns the history.

    A load appends one row per employee and payment date of its batch. Reading takes the latest row of
    each date, so late rows fall into place and a repeated batch changes nothing.
    """
    spark, path = payroll.sparkSession, f"{wh.root}/positions"
    people.dated_positions(payroll).write.mode("append").parquet(path)
    stored = spark.read.schema(schemas.PAYROLL).parquet(path)
    return people.employee_history(people.dated_positions(stored))


def load_dimensions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Upsert every warehouse table from the staging tables; returns the tables' sizes.

    Employees load first, so payments, reviews and trainings are checked against them.
    """
    raw_payroll = wh.staged(spark, "raw_payroll")
    load_employees(raw_payroll, wh)
    load_payments(raw_payroll, wh)
    employee_ids = wh.read(spark, "fact_employee").select("EmployeeID")
    load_reviews(wh.staged(spark, "raw_performance"), employee_ids, wh)
    load_trainings(wh.staged(spark, "raw_training"), employee_ids, wh)
    load_candidates(wh.staged(spark, "raw_recruitment"), wh)
    return table_sizes(spark, wh)


def stage_recruitment(spark: SparkSession, wh: Warehouse, messages: DataFrame,
                      model: PipelineModel) -> DataFrame:
    """Drain the candidate topic into the document store, score every stored document and
    replace the raw recruitment staging table with the scored documents."""
    from workforce.models.classifiers import HIRING, score
    from workforce.streaming import candidates as stream
    documents, rejects = f"{wh.root}/documents", f"{wh.root}/rejects"
    stream.store_messages(messages, documents, rejects,
                          f"{wh.root}/checkpoints/documents").awaitTermination()
    stored = cleaning.nonfinite_to_null(stream.read_store(spark, documents))
    scored = score(model, stored, HIRING).drop("Probability")
    files.replace_table(scored, wh.staging_path("raw_recruitment"))
    return wh.staged(spark, "raw_recruitment")


def full_load(spark: SparkSession, wh: Warehouse, sources: dict[str, DataFrame],
              messages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Create the warehouse, stage the relational sources, stage the scored candidate documents
    of the topic ``messages`` with a hiring model trained on ``candidates`` (stored under
    ``<root>/models/hiring``), then load every table. Returns the tables' sizes."""
    from workforce.models.classifiers import HIRING, train_and_save
    create_tables(spark, wh)
    stage_sources(sources, wh)
    model = train_and_save(candidates, HIRING, f"{wh.root}/models/hiring")
    stage_recruitment(spark, wh, messages, model)
    return load_dimensions(spark, wh)


def daily_refresh(spark: SparkSession, wh: Warehouse, run_date: str | None = None) -> DataFrame:
    """The nightly run: upsert the warehouse from staging, rebuild the marts and publish them.

    Returns the rows appended to each mart's history."""
    load_dimensions(spark, wh)
    build_marts(spark, wh)
    return publish_marts(spark, wh, run_date)


def review_violations(reviews: DataFrame, employee_ids: DataFrame) -> DataFrame:
    """``reviews`` with ``rules``, the rules that a row breaks: 'orphan', 'bad_rating' and 'too_long'."""
    rating, limit = F.col("Rating"), schemas.TEXT_LIMITS["dim_performance"]["ReviewPeriod"]
    flagged = keys.flag_orphans(reviews.withColumn("rules", F.lit(None).cast("string")), employee_ids, "EmployeeID", "rules")
    return flagged.withColumn("rules", F.array_compact(F.array(
        "rules", F.when(~F.isnan(rating) & (F.abs(rating) >= 10), "bad_rating"),
        F.when(F.length("ReviewPeriod") > limit, "too_long"))))


def checked_review_load(reviews: DataFrame, employee_ids: DataFrame, target: str) -> DataFrame:
    """Load reviews into ``target`` all or nothing.

    Returns every (seq, rule) that the batch breaks. The batch is stored beside the table, its violations
    being counted on the way. When there are any, the target keeps its content; when there are none, it gets
    the latest review per (EmployeeID, ReviewPeriod) of the stored batch, NaN ratings as NULL.
    """
    spark, path, audit = reviews.sparkSession, f"{target}/_batch", Observation()
    flagged = review_violations(reviews, employee_ids)
    flagged.observe(audit, F.sum(F.size("rules")).alias("violations")).write.mode("overwrite").parquet(path)
    batch = spark.read.schema(flagged.schema).parquet(path)
    if not audit.get["violations"]:
        rows = cleaning.nonfinite_to_null(batch.drop("rules"), ["Rating"])
        snapshots.write_snapshot(keys.latest_per_key(rows, ["EmployeeID", "ReviewPeriod"], "seq"), target)
    return batch.select("seq", F.explode("rules").alias("rule"))


def build_marts(spark: SparkSession, wh: Warehouse, candidate_label: str = marts.DEFAULT_PREDICTED_LABEL
                ) -> DataFrame:
    """Compute the four marts from the warehouse tables and overwrite their folders."""
    employees = wh.read(spark, "fact_employee")
    payments = wh.read(spark, "dim_payroll")
    reviews = wh.read(spark, "dim_performance")
    candidates = wh.read(spark, "dim_candidate")
    built = {
        "dash_employee_demographics": marts.employee_demographics(employees),
        "dash_candidate_demographics": marts.candidate_demographics(candidates, candidate_label),
        "dash_hr_costs": marts.hr_costs(employees, payments),
        "dash_employee_performance": marts.employee_performance(reviews),
    }
    counts = [(name, files.overwrite_parquet(df, wh.mart_path(name))) for name, df in built.items()]
    return spark.createDataFrame(counts, "mart string, rows bigint")


def read_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return spark.read.schema(schemas.MARTS[name]).parquet(wh.mart_path(name))


def publish_marts(spark: SparkSession, wh: Warehouse, run_date: str | None = None) -> DataFrame:
    """Append each stored mart to its history table and export it as a text report.

    Without ``run_date`` every run appends a full copy of each mart; with it the history is
    partitioned by run date and rerunning a date replaces that date's rows.
    """
    counts = []
    for name in schemas.MARTS:
        mart = read_mart(spark, wh, name)
        if run_date is None:
            added = files.append_table(mart, wh.history_path(name))
        else:
            added = files.append_by_run_date(mart, wh.history_path(name), run_date)
        files.export_report(mart, wh.report_path(name))
        counts.append((name, added))
    return spark.createDataFrame(counts, "mart string, rows bigint")


def table_sizes(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count of every warehouse table's current snapshot."""
    from workforce.operators.profiling import row_counts
    return row_counts({n: wh.read(spark, n) for n in schemas.WAREHOUSE}, label="table")
