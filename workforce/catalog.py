"""Every job of the package as a function of ``(spark, source_folder)``.

``source_folder`` holds the raw sources as ``<name>.parquet`` (see ``workforce.sources.tables``).
Jobs that write tables (warehouse loads, stores, reports, stream checkpoints) write them to a new
folder under the session's shared ``spark.checkpoint.dir`` and return what they wrote, read back.
Each function returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions import cleaning, expressions, json_codec
from workforce.models import churn, classifiers, dictionary, low_ratings, validation
from workforce.operators import keys, profiling, snapshots
from workforce.plans import extracts, marts, people, planning, warehouse
from workforce.schemas import EMPLOYEE_PERFORMANCE, HR_COSTS, STAGING
from workforce.session import work_folder
from workforce.sources import files
from workforce.sources.tables import read_source, source_path
from workforce.streaming import candidates as stream

# Columns removed from candidate rows before training: identifiers and dates.
TRAINING_DROP_COLUMNS = ("CandidateID", "Name", "ApplicationDate", "InterviewDate")
# Rows shown by the payroll preview, and the size and seed of the review sample.
PREVIEW_ROWS = 5
SAMPLE_SIZE = 10
SAMPLE_SEED = 42
REVIEW_KEY = ("EmployeeID", "ReviewPeriod")


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


# --- extracts and expressions -------------------------------------------------------------------

def payroll_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Payment events of staged payroll without the amounts."""
    return extracts.payroll_extract(_src(spark, folder, "payroll"))


def performance_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews for the review table with the placeholder prediction."""
    return extracts.performance_extract(_src(spark, folder, "reviews"))


def training_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Training records for the training table, without the name."""
    return extracts.training_extract(_src(spark, folder, "trainings"))


def candidate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows with warehouse types."""
    return extracts.candidate_extract(_src(spark, folder, "candidates"))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows without identifiers and dates, as the models train on them."""
    return cleaning.drop_columns(_src(spark, folder, "candidates"), TRAINING_DROP_COLUMNS)


def nonfinite_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with NaN and infinite ratings turned into NULL."""
    return cleaning.nonfinite_to_null(_src(spark, folder, "reviews"), ["Rating"])


def feature_select(spark: SparkSession, folder: str) -> DataFrame:
    """The hiring model's input columns of every candidate, in their saved order."""
    return cleaning.select_features(_src(spark, folder, "candidates"), classifiers.HIRING.inputs)


def _quarantined(spark: SparkSession, conformed: DataFrame, label: str) -> DataFrame:
    """Write the valid rows and the rejects of a conformed table to separate folders of a new
    work folder, and return the conformed rows read back from them."""
    valid, rejects = files.store_checked(conformed, work_folder(spark, label))
    return valid.unionByName(rejects)


def conform_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Each payroll row marked valid or with the first column breaking a warehouse limit.

    Rejected rows are kept apart from valid ones in a quarantine folder.
    """
    conformed = cleaning.conform_payroll(_src(spark, folder, "payroll"))
    return _quarantined(spark, conformed, "conform-payroll").select("seq", "failed")


def conform_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review ratings coerced to DECIMAL(3,2), with rejects kept apart in a quarantine folder."""
    conformed = cleaning.conform_reviews(_src(spark, folder, "reviews"))
    return _quarantined(spark, conformed, "conform-reviews").select("seq", "Rating", "failed")


def conform_trainings(spark: SparkSession, folder: str) -> DataFrame:
    """Text-staged training rows converted to warehouse types, rejects kept in a quarantine."""
    conformed = cleaning.conform_trainings(_src(spark, folder, "trainings"))
    return _quarantined(spark, conformed, "conform-trainings").select(
        "seq", "EmployeeID", "StartDate", "EndDate", "Status", "failed")


def age_range(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard age band of each payroll row."""
    return _src(spark, folder, "payroll").select(
        "seq", "Age", expressions.age_range("Age").alias("AgeRange"))


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """The year and month of each payment date."""
    return _src(spark, folder, "payroll").select(
        "seq", expressions.month_key("PaymentDate").alias("MonthYear"))


def total_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Salary plus overtime of each payroll row, in exact decimals."""
    return _src(spark, folder, "payroll").select(
        "seq", expressions.total_pay().alias("TotalPay"))


def hired_label(spark: SparkSession, folder: str) -> DataFrame:
    """The hiring model's training label of each candidate row."""
    return _src(spark, folder, "candidates").select(
        "CandidateID", "OfferStatus", expressions.hired_label().alias("label"))


def performance_label(spark: SparkSession, folder: str) -> DataFrame:
    """The performance model's training label of each review."""
    return _src(spark, folder, "reviews").select(
        "seq", expressions.performance_label().alias("label"))


def prediction_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's performance class as the text stored in Prediction."""
    good, low = expressions.PERFORMANCE_CLASSES
    return (_src(spark, folder, "reviews")
            .select("seq", expressions.performance_label().alias("class"))
            .withColumn("Prediction", expressions.prediction_text("class", good, low)))


def stringify(spark: SparkSession, folder: str) -> DataFrame:
    """Every payroll column rendered as text for a worksheet export."""
    return expressions.stringify(_src(spark, folder, "payroll"))


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate row as one JSON object message."""
    return json_codec.encode_candidates(_src(spark, folder, "candidates"))


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate messages decoded into typed rows, undecodable ones flagged.

    The undecodable messages are also written, unchanged, to a reject folder.
    """
    messages = _src(spark, folder, "candidate_stream")
    decoded = json_codec.decode_candidates(messages, keep=("msg_offset", "value"))
    files.replace_table(decoded.filter(F.col("rejected")).select("msg_offset", "value"),
                        f"{work_folder(spark, 'json-decode')}/rejects")
    return decoded.drop("value")


# --- profiling ----------------------------------------------------------------------------------

def head(spark: SparkSession, folder: str) -> DataFrame:
    """The first payroll rows in arrival order."""
    return profiling.head(_src(spark, folder, "payroll"), PREVIEW_ROWS, "seq")


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A small repeatable random sample of reviews."""
    return profiling.sample_rows(_src(spark, folder, "reviews"), SAMPLE_SIZE, SAMPLE_SEED, "seq")


def comments_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each review comment, most common first."""
    return profiling.value_counts(_src(spark, folder, "reviews"), "Comments")


def extract_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each staged source."""
    names = ("payroll", "reviews", "trainings", "candidates")
    return profiling.row_counts({n: _src(spark, folder, n) for n in names})


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll read back as stored."""
    return _src(spark, folder, "payroll")


# --- marts and joins ----------------------------------------------------------------------------

def employee_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct employee attribute rows of payroll with their last arrival."""
    return extracts.employee_distinct(_src(spark, folder, "payroll"))


def employee_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Employees by gender and age band."""
    return marts.employee_demographics(extracts.employees(_src(spark, folder, "payroll")))


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """The employee demographics mart as SQL text over a registered employee view."""
    employees = extracts.employees(_src(spark, folder, "payroll"))
    return marts.employee_demographics_sql(spark, employees)


def hr_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly staff cost charged per distinct payment."""
    payroll = _src(spark, folder, "payroll")
    return marts.hr_costs(extracts.employees(payroll), payroll)


def department_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly staff cost by the employees' departments."""
    payroll = _src(spark, folder, "payroll")
    return marts.department_costs(extracts.employees(payroll), payroll)


def pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Median salaries of women and men in the same position."""
    return planning.pay_gap(extracts.employees(_src(spark, folder, "payroll")))


def workforce_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly headcount, joiners and leavers per department."""
    return planning.workforce_flow(_src(spark, folder, "payroll"))


def hiring_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Median time that candidates wait in each recruitment stage, per position."""
    messages = json_codec.decode_candidates(_src(spark, folder, "candidate_stream"), keep=("msg_offset", "arrived_at"))
    return planning.hiring_stage_times(json_codec.accepted(messages))


def payroll_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Reversed salary payments per employee and month."""
    return marts.payroll_reversals(_src(spark, folder, "payroll"))


def training_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the courses in the training table per program and start month."""
    return marts.training_completion(_trainings(spark, folder))


def _trainings(spark: SparkSession, folder: str) -> DataFrame:
    """The content of the training table, computed without loading it."""
    checked = warehouse.check_trainings(_src(spark, folder, "trainings"), _src(spark, folder, "payroll"))
    return warehouse.latest_trainings(cleaning.split_rejects(checked)[0])


def _counted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews that the performance mart counts, one per employee and period."""
    return marts.mart_reviews(_src(spark, folder, "reviews"), _src(spark, folder, "payroll"))


def employee_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One record per employee from payroll, reviews and trainings."""
    return people.employee_profile(_src(spark, folder, "payroll"), _counted_reviews(spark, folder),
                                   _trainings(spark, folder))


def training_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Employees' mean ratings before and after each training program."""
    return people.training_effect(_trainings(spark, folder), _counted_reviews(spark, folder))


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Employees' past departments, positions and salaries after payroll and its later batch."""
    wh = _warehouse(spark, "employee-history")
    warehouse.load_history(_src(spark, folder, "payroll"), wh)
    return warehouse.load_history(_src(spark, folder, "payroll_delta"), wh)


def payroll_employee_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct payment with its employee's current attributes."""
    payroll = _src(spark, folder, "payroll")
    return marts.payroll_employee_join(extracts.employees(payroll), extracts.payments(payroll))


def employee_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Average rating and count of low ratings per review period."""
    return marts.employee_performance(_counted_reviews(spark, folder))


def _stream_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The latest accepted message per candidate of the candidate topic, decoded."""
    decoded = json_codec.accepted(
        json_codec.decode_candidates(_src(spark, folder, "candidate_stream")))
    return keys.latest_per_key(decoded, ["CandidateID"], "msg_offset")


def candidate_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates, hired candidates and predicted hires by gender and age band.

    The candidates are not scored here: the mart's default predicted label is one no scored
    candidate carries, so the predicted count does not depend on the model.
    """
    candidates = _stream_candidates(spark, folder).withColumn(
        "Prediction", F.lit(None).cast("string"))
    return marts.candidate_demographics(candidates)


# --- keyed maintenance --------------------------------------------------------------------------

def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with repeated (EmployeeID, ReviewPeriod) collapsed to the last arrival."""
    return keys.latest_per_key(_src(spark, folder, "reviews"), REVIEW_KEY, "seq")


def key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Unique-key and not-null violations of the review table's key."""
    return keys.key_check(_src(spark, folder, "reviews"), REVIEW_KEY)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose employee is unknown to payroll."""
    return keys.foreign_key_check(_src(spark, folder, "reviews"),
                                  _src(spark, folder, "payroll"), "EmployeeID").select(
        "seq", "EmployeeID")


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The employee table after upserting the later payroll batch."""
    target = extracts.employees(_src(spark, folder, "payroll"))
    batch = _src(spark, folder, "payroll_delta").filter(F.col("EmployeeID").isNotNull())
    return keys.upsert(target, batch.select("seq", *extracts.EMPLOYEE_COLUMNS), ["EmployeeID"],
                       order="seq")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The payment table after adding the later batch's unseen payments."""
    target = extracts.payments(_src(spark, folder, "payroll"))
    batch = extracts.payments(_src(spark, folder, "payroll_delta"))
    return keys.insert_if_absent(target, batch, ["EmployeeID", "PaymentDate"])


# --- models -------------------------------------------------------------------------------------

def one_hot_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted category list of candidates' Position."""
    return classifiers.category_positions(_src(spark, folder, "candidates"), "Position")


def one_hot_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Employees' Position encoded with the categories learned from candidates."""
    payroll = _src(spark, folder, "payroll").select("seq", "Position")
    return classifiers.one_hot(payroll, _src(spark, folder, "candidates"), "Position").select(
        "seq", "indicators")


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of candidate ages."""
    return classifiers.scaler_stats(_src(spark, folder, "candidates"), classifiers.HIRING)


def scaler_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate ages standardized with the learned mean and scale."""
    spec = classifiers.HIRING
    candidates = _src(spark, folder, "candidates")
    _, mean, scale = classifiers.fit_scaler(candidates, spec)
    stage = classifiers.scaler_stage(spec, mean if mean is not None else 0.0,
                                     scale if scale is not None else 1.0)
    return stage.transform(candidates).select("CandidateID", "Age",
                                              F.col("_scaled").alias("AgeScaled"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The hiring model's feature vector of every candidate row, fitted on all candidates."""
    candidates = _src(spark, folder, "candidates").withColumn("label", expressions.hired_label())
    return classifiers.feature_arrays(candidates, classifiers.HIRING).select(
        "CandidateID", "label", "features")


def _hiring_model(spark: SparkSession, folder: str):
    """Fit the hiring model, store it in a new work folder and load it back."""
    return classifiers.train_and_save(_src(spark, folder, "candidates"), classifiers.HIRING, f"{work_folder(spark, 'model')}/model")


def _performance_model(spark: SparkSession, folder: str) -> dictionary.DictionaryModel:
    """Fit the performance model, whose comments are free texts, and store it in a new work folder."""
    return dictionary.train_and_save(_src(spark, folder, "reviews"), classifiers.PERFORMANCE, f"{work_folder(spark, 'model')}/model")


def train_hiring_model(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the hiring classifier fitted on candidates, saved as one model."""
    return classifiers.coefficients(spark, _hiring_model(spark, folder), classifiers.HIRING)


def train_performance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of the performance classifier fitted on reviews, saved as one model."""
    return _performance_model(spark, folder).coefficients()


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate scored by the hiring model after saving and reloading it."""
    scored = classifiers.score(_hiring_model(spark, folder), _src(spark, folder, "candidates"),
                               classifiers.HIRING)
    return scored.select("CandidateID", "Probability", "Prediction")


def hiring_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The hiring model's predictions against actual outcomes on its training rows."""
    scored = classifiers.score(_hiring_model(spark, folder), _src(spark, folder, "candidates"),
                               classifiers.HIRING)
    return (scored.groupBy(expressions.hired_label().alias("label"), "Prediction")
            .agg(F.count(F.lit(1)).alias("count")))


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The latest message of every candidate on the topic, scored by the hiring model."""
    model = _hiring_model(spark, folder)
    scored = classifiers.score(model, _stream_candidates(spark, folder), classifiers.HIRING)
    return scored.select("CandidateID", "Probability", "Prediction")


def candidate_demographics_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate mart counting the hiring model's 'Hired' predictions."""
    model = _hiring_model(spark, folder)
    scored = classifiers.score(model, _stream_candidates(spark, folder), classifiers.HIRING)
    return marts.candidate_demographics(scored, predicted_label=expressions.HIRING_CLASSES[0])


def score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every review scored by the performance model trained on the reviews."""
    return _performance_model(spark, folder).score(_src(spark, folder, "reviews")).select("seq", "Probability", "Prediction")


def review_prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the performance model's predictions spread over all reviews."""
    scored = score_reviews(spark, folder)
    return (scored.filter(F.col("Prediction").isNotNull()).groupBy("Prediction")
            .agg(F.count(F.lit(1)).alias("count")))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee's probability of leaving, learned from past removal requests."""
    root = work_folder(spark, "churn")
    inputs = churn.leaving_inputs(extracts.employees(_src(spark, folder, "payroll")), _counted_reviews(spark, folder),
                                  _src(spark, folder, "departures"))
    files.replace_table(inputs, f"{root}/inputs")
    rows = spark.read.schema(inputs.schema).parquet(f"{root}/inputs")
    if rows.isEmpty():
        return rows.select("EmployeeID", F.lit(None).cast("double").alias("Probability"))
    return churn.score(classifiers.save(churn.train(rows), f"{root}/model"), rows)


def low_rating_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every reviewed employee's probability of a low next rating, learned from earlier reviews."""
    root = work_folder(spark, "low-ratings")
    inputs = low_ratings.review_inputs(_counted_reviews(spark, folder))
    files.replace_table(inputs, f"{root}/inputs")
    return low_ratings.next_review_risk(spark.read.schema(inputs.schema).parquet(f"{root}/inputs"), f"{root}/model")


def hiring_model_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How well hiring models predict the fifth of the candidates that they were not trained on."""
    return validation.cross_validate(_src(spark, folder, "candidates"), classifiers.HIRING, "CandidateID",
                                     work_folder(spark, "validation")).withColumnRenamed("Positives", "Hired")


# --- warehouse loads ----------------------------------------------------------------------------

def _warehouse(spark: SparkSession, label: str):
    return warehouse.Warehouse(work_folder(spark, label))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Payment ids after a first load from payroll and a second, repeated, from the later batch."""
    wh = _warehouse(spark, "surrogate-keys")

    def load(source: str) -> int:
        """Append the unseen payments; returns the greatest id."""
        fresh = keys.assign_surrogate_ids(wh.read(spark, "dim_payroll"), extracts.payments(_src(spark, folder, source)),
                                          ["EmployeeID", "PaymentDate"], "PayrollID")
        wh.append(fresh, "dim_payroll")
        return wh.read(spark, "dim_payroll").agg(F.max("PayrollID")).first()[0] or 0

    # Rows are only appended, so the ids up to this one are those of the first load.
    last = load("payroll")
    load("payroll_delta")
    load("payroll_delta")
    return wh.read(spark, "dim_payroll").select(
        "EmployeeID", "PaymentDate", F.when(F.col("PayrollID") <= last, F.col("PayrollID")).alias("FirstLoadID"),
        "PayrollID")


def hr_costs_after_delta(spark: SparkSession, folder: str) -> DataFrame:
    """The staff cost mart after loading payroll and then the later payroll batch."""
    wh = _warehouse(spark, "hr-costs-after-delta")
    for source in ("payroll", "payroll_delta"):
        raw = _src(spark, folder, source).filter(F.col("EmployeeID").isNotNull())
        warehouse.upsert_employees(extracts.employees(raw), wh)
        fresh = keys.assign_surrogate_ids(wh.read(spark, "dim_payroll"), extracts.payments(raw),
                                          ["EmployeeID", "PaymentDate"], "PayrollID")
        wh.append(fresh, "dim_payroll")
    mart = marts.hr_costs(wh.read(spark, "fact_employee"), wh.read(spark, "dim_payroll"))
    files.overwrite_parquet(mart, wh.mart_path("dash_hr_costs"))
    return warehouse.read_mart(spark, wh, "dash_hr_costs")


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    """The employee table after loading staged payroll twice (the rerun changes nothing)."""
    wh = _warehouse(spark, "load-employees")
    payroll = _src(spark, folder, "payroll")
    warehouse.load_employees(payroll, wh)
    return warehouse.load_employees(payroll, wh)


def load_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training table after loading conformed trainings twice, with stable TrainingIDs."""
    wh = _warehouse(spark, "load-trainings")
    trainings = _src(spark, folder, "trainings")
    employee_ids = _src(spark, folder, "payroll").select("EmployeeID")
    warehouse.load_trainings(trainings, employee_ids, wh)
    table = warehouse.load_trainings(trainings, employee_ids, wh)
    return table.select("EmployeeID", "StartDate", "TrainingProgram", "EndDate", "Status",
                        "TrainingID")


def checked_load(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of an all-or-nothing review load; the review table is written only if none."""
    wh = _warehouse(spark, "checked-load")
    return warehouse.checked_review_load(_src(spark, folder, "reviews"),
                                         _src(spark, folder, "payroll").select("EmployeeID"),
                                         wh.table_path("reviews"))


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each removal request; reviews and trainings of removed employees go too."""
    wh = _warehouse(spark, "cascade-delete")
    payroll = _src(spark, folder, "payroll")
    tables = {"employees": extracts.employees(payroll), "reviews": _src(spark, folder, "reviews"),
              "trainings": _src(spark, folder, "trainings")}
    outcomes = keys.removal_outcomes(_src(spark, folder, "departures"), payroll, payroll,
                                     _src(spark, folder, "payment_archive"), tables["reviews"], tables["trainings"])
    files.replace_table(outcomes, f"{wh.root}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{wh.root}/outcomes")
    if not outcomes.filter(F.col("outcome") == "deleted").isEmpty():
        for name, rows in tables.items():
            snapshots.write_snapshot(keys.without_removed(rows, outcomes), wh.table_path(name))
    return outcomes


def stage_relational(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the payroll, review and training staging tables after a full copy."""
    wh = _warehouse(spark, "stage-relational")
    sources = {"raw_payroll": _src(spark, folder, "payroll"),
               "raw_performance": _src(spark, folder, "reviews"),
               "raw_training": _src(spark, folder, "trainings")}
    warehouse.stage_sources(sources, wh)
    return warehouse.stage_sources(sources, wh)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The empty staging and warehouse tables with their declared columns."""
    return warehouse.create_tables(spark, _warehouse(spark, "create-tables"))


def mart_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """The staff cost mart's history after runs on two dates, the first one rerun."""
    wh = _warehouse(spark, "mart-history")
    mart = hr_costs(spark, folder)
    path = wh.history_path("dash_hr_costs")
    for run_date in ("2025-02-01", "2025-02-01", "2025-02-02"):
        files.append_by_run_date(mart, path, run_date)
    return files.read_history(spark, path, HR_COSTS)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """The review mart's history table after appending the mart twice."""
    wh = _warehouse(spark, "table-append")
    mart = employee_performance(spark, folder)
    path = wh.history_path("dash_employee_performance")
    files.append_table(mart, path)
    files.append_table(mart, path)
    return spark.read.schema(EMPLOYEE_PERFORMANCE).parquet(path)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """The staff cost mart exported twice as a text report, read back as text."""
    wh = _warehouse(spark, "report-export")
    mart = hr_costs(spark, folder)
    path = wh.report_path("dash_hr_costs")
    files.export_report(mart, path)
    files.export_report(mart, path)
    return files.read_report(spark, path)


def payment_table(spark: SparkSession, folder: str) -> DataFrame:
    """The payment table after loading payroll and then the later batch, with PayrollIDs."""
    wh = _warehouse(spark, "payment-table")
    for source in ("payroll", "payroll_delta"):
        raw = _src(spark, folder, source)
        warehouse.load_employees(raw, wh)
        warehouse.load_payments(raw, wh)
    return wh.read(spark, "dim_payroll")


def review_table(spark: SparkSession, folder: str) -> DataFrame:
    """The review table after loading employees and then the staged reviews."""
    wh = _warehouse(spark, "review-table")
    employees = warehouse.load_employees(_src(spark, folder, "payroll"), wh)
    return warehouse.load_reviews(_src(spark, folder, "reviews"), employees, wh)


def load_scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The review table with the performance model's prediction for every stored review."""
    wh = _warehouse(spark, "scored-reviews")
    table = warehouse.load_reviews(_src(spark, folder, "reviews"), _src(spark, folder, "payroll"), wh,
                                   _performance_model(spark, folder))
    return table.select("EmployeeID", "ReviewPeriod", "Rating", "Comments", "Prediction", "PerformanceID")


def candidate_table(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate table loaded from the scored documents of the candidate topic."""
    wh = _warehouse(spark, "candidate-table")
    staged = warehouse.stage_recruitment(spark, wh, _topic(spark, folder),
                                         _hiring_model(spark, folder))
    return warehouse.load_candidates(staged, wh)


def load_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate table after the topic's messages and a later batch of them."""
    wh = _warehouse(spark, "load-candidates")
    for source in ("candidate_stream", "candidate_delta"):
        table = warehouse.load_candidate_messages(_src(spark, folder, source), wh)
    return table.drop("Prediction")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every source row in a load of the warehouse: stored, superseded or set aside."""
    messages = _src(spark, folder, "candidate_stream").unionByName(_src(spark, folder, "candidate_delta"))
    return warehouse.load_and_reconcile(_src(spark, folder, "payroll"), _src(spark, folder, "reviews"),
                                        _src(spark, folder, "trainings"), messages, _warehouse(spark, "reconciliation"))


# --- streams ------------------------------------------------------------------------------------

def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return stream.read_topic_files(spark, source_path(folder, "candidate_stream"))


def _drained_store(spark: SparkSession, folder: str, label: str):
    """Drain the topic into a document store, stop, and restart from the checkpoint."""
    root = work_folder(spark, label)
    paths = (f"{root}/store", f"{root}/rejects", f"{root}/checkpoint")
    for _ in range(2):
        stream.store_messages(_topic(spark, folder), *paths).awaitTermination()
    return paths


def stream_subscribe(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable candidate message consumed from the topic, once each."""
    store, _, _ = _drained_store(spark, folder, "stream-subscribe")
    return stream.read_store(spark, store)


def stream_append(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only document store after the topic is drained."""
    store, _, _ = _drained_store(spark, folder, "stream-append")
    return stream.read_store(spark, store)


def stream_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate messages set aside because they cannot be decoded."""
    _, rejects, _ = _drained_store(spark, folder, "stream-rejects")
    return stream.read_rejects(spark, rejects)


def stream_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The document store collapsed to the latest message per candidate."""
    store, _, _ = _drained_store(spark, folder, "stream-dedup")
    latest = keys.latest_per_key(stream.read_store(spark, store), ["CandidateID"], "msg_offset")
    return latest.select("CandidateID", "msg_offset", "Name", "Gender", "Age", "Position",
                         "ApplicationDate", "Status", "InterviewDate", "OfferStatus")


def live_recruitment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates per position and application month, kept current from the topic."""
    root = work_folder(spark, "recruitment-funnel")
    stream.keep_funnel(_topic(spark, folder), f"{root}/funnel", f"{root}/checkpoint").awaitTermination()
    return stream.read_funnel(spark, f"{root}/funnel")


def stream_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate row published once as a keyed JSON message, read back from the topic."""
    topic = f"{work_folder(spark, 'stream-publish')}/topic"
    stream.publish(_src(spark, folder, "candidates"), topic)
    return spark.read.schema("msg_key string, value string").parquet(topic)


def stage_recruitment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candidate documents cleaned, scored and staged as raw recruitment."""
    wh = _warehouse(spark, "stage-recruitment")
    staged = warehouse.stage_recruitment(spark, wh, _topic(spark, folder),
                                         _hiring_model(spark, folder))
    return staged.select(*STAGING["raw_recruitment"].fieldNames())


# --- composite jobs -----------------------------------------------------------------------------

def _full_load(spark: SparkSession, folder: str, label: str) -> warehouse.Warehouse:
    """A warehouse in a new work folder, created, staged and loaded from the sources."""
    wh = _warehouse(spark, label)
    warehouse.full_load(spark, wh,
                        {"raw_payroll": _src(spark, folder, "payroll"),
                         "raw_performance": _src(spark, folder, "reviews"),
                         "raw_training": _src(spark, folder, "trainings")},
                        _topic(spark, folder), _src(spark, folder, "candidates"))
    return wh


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five warehouse tables after a full load from the sources."""
    return warehouse.table_sizes(spark, _full_load(spark, folder, "full-load"))


def load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the warehouse tables after loading every table, then loading again."""
    wh = _full_load(spark, folder, "load-dimensions")
    warehouse.load_dimensions(spark, wh)
    return warehouse.table_sizes(spark, wh)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four marts built from a freshly loaded warehouse."""
    return warehouse.build_marts(spark, _full_load(spark, folder, "build-marts"))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended to each mart's history table; each mart is also exported as a report."""
    wh = _full_load(spark, folder, "publish-marts")
    warehouse.build_marts(spark, wh)
    return warehouse.publish_marts(spark, wh)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly run over a loaded warehouse: upsert from staging, rebuild and publish the marts."""
    return warehouse.daily_refresh(spark, _full_load(spark, folder, "daily-refresh"))
