"""How likely employees are to leave: logistic regression on past removal requests.

Unlike the hiring and performance models, this one scores employees whose numbers are missing too: a
missing age or rating counts as average, which is 0 once standardized.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.models.classifiers import MAX_ITER, TOLERANCE

NUMBERS = ("Age", "AverageRating")
CATEGORIES = ("Gender", "Department", "Position")
INPUTS = (*NUMBERS, *CATEGORIES)


def leaving_inputs(employees: DataFrame, reviews: DataFrame, departures: DataFrame) -> DataFrame:
    """One row per employee: the model's inputs and ``label``, 1 for those whose removal was requested.

    ``reviews`` are the ones the performance mart counts.
    """
    rated = reviews.filter(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID").agg(
        F.avg(F.col("Rating").cast("double")).alias("AverageRating"))
    left = departures.filter(F.col("EmployeeID").isNotNull()).select("EmployeeID", F.lit(1.0).alias("label")).distinct()
    return (employees.join(rated, "EmployeeID", "left").join(left, "EmployeeID", "left").fillna(0.0, ["label"])
            .select("EmployeeID", F.col("Age").cast("double").alias("Age"), "AverageRating", *CATEGORIES, "label"))


def train(rows: DataFrame) -> PipelineModel:
    """Fit input list, scaler, encoders and classifier on the rows of ``leaving_inputs`` (at least one).

    The weights minimize half their squared norm plus the summed log-loss; the intercept is free.
    """
    stats = rows.agg(F.count("*").alias("n"), *(f(c).alias(f"{name}_{c}") for c in NUMBERS for name, f in (
        ("mean", F.avg), ("deviation", F.stddev_pop)))).first()
    scaled = ", ".join(
        f"coalesce(({c} - {stats[f'mean_{c}'] or 0.0!r}D) / {stats[f'deviation_{c}'] or 1.0!r}D, 0D) AS _{c}" for c in NUMBERS)
    scaler = SQLTransformer(statement=f"SELECT *, struct({', '.join(INPUTS)}) AS _inputs, {scaled} FROM __THIS__")
    index, flags = [f"_{c}_index" for c in CATEGORIES], [f"_{c}_flags" for c in CATEGORIES]
    indexer = StringIndexer(inputCols=list(CATEGORIES), outputCols=index, stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(rows)
    encoder = OneHotEncoder(inputCols=index, outputCols=flags, dropLast=True).fit(indexer.transform(rows))
    stages = [scaler, indexer, encoder,
              VectorAssembler(inputCols=[*(f"_{c}" for c in NUMBERS), *flags], outputCol="features")]
    classifier = LogisticRegression(regParam=1.0 / stats["n"], standardization=False, maxIter=MAX_ITER, tol=TOLERANCE,
                                    family="binomial")
    return PipelineModel([*stages, classifier.fit(PipelineModel(stages).transform(rows).select("features", "label"))])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(EmployeeID, Probability) of leaving."""
    return model.transform(rows).select("EmployeeID", vector_to_array("probability")[1].alias("Probability"))
