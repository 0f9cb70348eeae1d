"""Declared schemas of the sources, staging tables, warehouse tables and marts.

Warehouse tables follow the naming of the dashboards they feed: ``fact_employee`` holds one row per
employee and the ``dim_*`` tables hold events (payments, reviews, trainings) that point to it, plus
the candidate table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_DBL = T.DoubleType()
MONEY = T.DecimalType(15, 2)
RATING = T.DecimalType(3, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Raw sources as the loading jobs receive them.
PAYROLL = _schema(("seq", _L), ("EmployeeID", _L), ("Name", _S), ("Gender", _S), ("Age", _I),
                  ("Department", _S), ("Position", _S), ("Salary", MONEY), ("OvertimePay", MONEY),
                  ("PaymentDate", _D))
REVIEWS = _schema(("seq", _L), ("EmployeeID", _L), ("Name", _S), ("ReviewPeriod", _S),
                  ("Rating", _DBL), ("Comments", _S))
TRAININGS = _schema(("seq", _L), ("EmployeeID", _S), ("Name", _S), ("TrainingProgram", _S),
                    ("StartDate", _S), ("EndDate", _S), ("Status", _S))
CANDIDATES = _schema(("CandidateID", _L), ("Name", _S), ("Gender", _S), ("Age", _DBL),
                     ("Position", _S), ("ApplicationDate", _S), ("Status", _S),
                     ("InterviewDate", _S), ("OfferStatus", _S))
CANDIDATE_STREAM = _schema(("msg_offset", _L), ("topic_partition", _I),
                           ("arrived_at", T.TimestampType()), ("msg_key", _S), ("value", _S))
DEPARTURES = _schema(("EmployeeID", _L), ("requested_at", T.TimestampType()), ("reason", _S))
PAYMENT_ARCHIVE = _schema(("EmployeeID", _L), ("PaymentDate", _D))

# The nine fields of a candidate record, in message order.
CANDIDATE_FIELDS = ("CandidateID", "Name", "Gender", "Age", "Position", "ApplicationDate",
                    "Status", "InterviewDate", "OfferStatus")

# A candidate record after decoding and typing.
CANDIDATE_TYPED = _schema(("CandidateID", _L), ("Name", _S), ("Gender", _S), ("Age", _I),
                          ("Position", _S), ("ApplicationDate", _D), ("Status", _S),
                          ("InterviewDate", _D), ("OfferStatus", _S))

# Warehouse tables.
FACT_EMPLOYEE = _schema(("EmployeeID", _L), ("Name", _S), ("Gender", _S), ("Age", _I),
                        ("Department", _S), ("Position", _S), ("Salary", MONEY),
                        ("OvertimePay", MONEY))
DIM_PAYROLL = _schema(("PayrollID", _L), ("EmployeeID", _L), ("PaymentDate", _D))
DIM_PERFORMANCE = _schema(("PerformanceID", _L), ("EmployeeID", _L), ("ReviewPeriod", _S),
                          ("Rating", RATING), ("Comments", _S), ("Prediction", _S))
DIM_TRAINING = _schema(("TrainingID", _L), ("EmployeeID", _L), ("TrainingProgram", _S),
                       ("StartDate", _D), ("EndDate", _D), ("Status", _S))
DIM_CANDIDATE = _schema(("CandidateID", _L), ("Name", _S), ("Gender", _S), ("Age", _I),
                        ("Position", _S), ("ApplicationDate", _D), ("Status", _S),
                        ("InterviewDate", _D), ("OfferStatus", _S), ("Prediction", _S))

WAREHOUSE = {
    "fact_employee": FACT_EMPLOYEE,
    "dim_payroll": DIM_PAYROLL,
    "dim_performance": DIM_PERFORMANCE,
    "dim_training": DIM_TRAINING,
    "dim_candidate": DIM_CANDIDATE,
}

# The candidate table as stored: with the offset of the message that each row comes from, so that an
# older message never replaces a newer one.
CANDIDATE_TABLE = _schema(("msg_offset", _L), *[(f.name, f.dataType) for f in DIM_CANDIDATE])

# Unique keys each warehouse table is upserted on, and the surrogate id column where it has one.
KEYS = {
    "fact_employee": ("EmployeeID",),
    "dim_payroll": ("EmployeeID", "PaymentDate"),
    "dim_performance": ("EmployeeID", "ReviewPeriod"),
    "dim_training": ("EmployeeID", "StartDate"),
    "dim_candidate": ("CandidateID",),
}
SURROGATE_IDS = {"dim_payroll": "PayrollID", "dim_performance": "PerformanceID",
                 "dim_training": "TrainingID"}
# Tables whose rows are only ever inserted (payment events): loads append the new rows instead of
# rewriting the table.
INSERT_ONLY = frozenset({"dim_payroll"})

# Text length limits of the warehouse columns (VARCHAR sizes), in characters.
TEXT_LIMITS = {
    "fact_employee": {"Name": 255, "Gender": 10, "Department": 255, "Position": 255},
    "dim_performance": {"ReviewPeriod": 255},
    "dim_training": {"TrainingProgram": 255, "Status": 50},
    "dim_candidate": {"Name": 255, "Gender": 10, "Position": 255, "Status": 50,
                      "OfferStatus": 50},
}

# Staging tables hold the sources as received.
STAGING = {
    "raw_payroll": PAYROLL,
    "raw_performance": REVIEWS,
    "raw_training": TRAININGS,
    "raw_recruitment": CANDIDATE_TABLE,
}

# Marts.
EMPLOYEE_DEMOGRAPHICS = _schema(("Gender", _S), ("AgeRange", _S), ("TotalEmployees", _L))
CANDIDATE_DEMOGRAPHICS = _schema(("Gender", _S), ("AgeRange", _S), ("TotalCandidates", _L),
                                 ("PotentialCandidates", _L),
                                 ("PredictedPotentialCandidates", _L))
HR_COSTS = _schema(("MonthYear", _S), ("TotalSalary", T.DecimalType(25, 2)),
                   ("TotalOvertimePay", T.DecimalType(25, 2)), ("TotalCost", T.DecimalType(26, 2)))
EMPLOYEE_PERFORMANCE = _schema(("ReviewPeriod", _S), ("AverageRating", T.DecimalType(7, 6)),
                               ("LowPerformingEmployees", _L))
MARTS = {
    "dash_employee_demographics": EMPLOYEE_DEMOGRAPHICS,
    "dash_candidate_demographics": CANDIDATE_DEMOGRAPHICS,
    "dash_hr_costs": HR_COSTS,
    "dash_employee_performance": EMPLOYEE_PERFORMANCE,
}
