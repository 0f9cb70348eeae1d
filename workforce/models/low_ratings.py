"""How likely an employee's next review is to be low, from the ratings so far.

Every review but an employee's first is a training row that knows only the reviews of earlier quarters.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.models import classifiers
from workforce.models.classifiers import MAX_ITER, TOLERANCE
from workforce.plans.marts import LOW_RATING

INPUTS = ("LatestRating", "MeanRating")
QUARTER = r"^Q[1-4] [0-9]{4}\z"


def review_inputs(reviews: DataFrame) -> DataFrame:
    """(EmployeeID, LatestRating, MeanRating, label): what is known after each review, and whether the next was low.

    The label is NULL after an employee's last review. ``reviews`` are the ones the performance mart counts, so an
    employee has one per quarter; those without employee, rating or a period like 'Q3 2023' don't count.
    """
    # Ratings in hundredths: equal ratings then have exactly equal means.
    quarter = F.concat(F.substring("ReviewPeriod", 4, 4), F.substring("ReviewPeriod", 2, 1)).cast("int")
    rated = reviews.where(F.col("EmployeeID").isNotNull() & F.col("Rating").isNotNull() & F.col("ReviewPeriod").rlike(QUARTER))
    rated = rated.select("EmployeeID", quarter.alias("quarter"), (F.col("Rating") * 100).cast("bigint").alias("rating"))
    own = Window.partitionBy("EmployeeID").orderBy("quarter")
    upto = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = rated.select("EmployeeID", (F.col("rating") / 100.0).alias("LatestRating"),
                         (F.sum("rating").over(upto) / (F.count("*").over(upto) * 100.0)).alias("MeanRating"),
                         F.lead("rating").over(own).alias("next"))
    return known.select("EmployeeID", *INPUTS, (F.col("next") < LOW_RATING * 100).cast("double").alias("label"))


def train(rows: DataFrame) -> PipelineModel:
    """Fit input list, scaler and classifier on labelled rows, of which there must be some with either label.

    The weights minimize half their squared norm plus the summed log-loss; the intercept is free.
    """
    stats = rows.agg(F.count("*").alias("n"), *(f(c).alias(f"{name}{c}") for c in INPUTS for name, f in (
        ("mean", F.avg), ("deviation", F.stddev_pop)))).first()
    scaled = ", ".join(f"({c} - {stats[f'mean{c}']!r}D) / {stats[f'deviation{c}'] or 1.0!r}D AS _{c}" for c in INPUTS)
    scaler = SQLTransformer(statement=f"SELECT *, struct({', '.join(INPUTS)}) AS _inputs, {scaled} FROM __THIS__")
    stages = [scaler, VectorAssembler(inputCols=[f"_{c}" for c in INPUTS], outputCol="features")]
    classifier = LogisticRegression(regParam=1.0 / stats["n"], standardization=False, maxIter=MAX_ITER, tol=TOLERANCE,
                                    family="binomial")
    return PipelineModel([*stages, classifier.fit(PipelineModel(stages).transform(rows).select("features", "label"))])


def next_review_risk(inputs: DataFrame, path: str) -> DataFrame:
    """(EmployeeID, Probability) that the next review is low, by a model stored at ``path``.

    If all reviews so far have one label, every probability is that label; without any, it is NULL.
    """
    past, coming = inputs.where("label is not null"), inputs.where("label is null")
    lowest, highest = past.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        return coming.select("EmployeeID", F.lit(lowest).cast("double").alias("Probability"))
    return classifiers.save(train(past), path).transform(coming).select(
        "EmployeeID", vector_to_array("probability")[1].alias("Probability"))
