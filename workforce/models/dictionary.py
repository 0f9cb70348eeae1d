"""Classifiers over texts with any number of distinct values, such as free comments.

The model is the one of ``classifiers``: a standardized number, one indicator per distinct value, penalized logistic
regression. What differs is where the values live. They are a table here, numbered in order by ranges, and rows are
encoded and scored by joins with it; the driver holds the weights alone. Equal training rows are counted first, so a
value that most rows share weighs no more in the joins than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.models.classifiers import MAX_ITER, TOLERANCE, ModelSpec, fit_scaler, training_rows, usable
from workforce.operators.numbering import numbered
from workforce.session import work_folder

VALUES = "column string, value string, weight double"
SETTINGS = "inputs array<string>, mean double, scale double, intercept double, weight double"


@dataclass(frozen=True)
class DictionaryModel:
    """A stored model: its values with their weights, and one row with the input list, scaler and other weights."""

    spec: ModelSpec
    values: DataFrame
    settings: Row

    def coefficients(self) -> DataFrame:
        """One row per fitted weight: 'intercept', the numeric input, and column=value indicators."""
        own = [("intercept", self.settings.intercept), (self.spec.numeric, self.settings.weight)]
        named = self.values.select(F.concat_ws("=", "column", "value").alias("feature"), "weight")
        return self.values.sparkSession.createDataFrame(own, "feature string, weight double").unionByName(named)

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with Probability (of class 1) and Prediction text; NULL where the number is missing.

        NULL and unknown values have no weight.
        """
        s, spec = self.settings, self.spec
        number = F.when(usable(spec), (F.col(spec.numeric).cast("double") - s.mean) / s.scale)
        total, joined = F.lit(s.intercept) + s.weight * number, df
        for i, column in enumerate(spec.categoricals):
            values = self.values.where(F.col("column") == column).select(
                F.col("value").alias(f"_value{i}"), F.col("weight").alias(f"_weight{i}"))
            joined = joined.join(values, F.col(column) == F.col(f"_value{i}"), "left")
            total = total + F.coalesce(f"_weight{i}", F.lit(0.0))
        positive, negative = spec.classes
        return joined.select(*df.columns, (1 / (1 + F.exp(-total))).alias("Probability")).withColumn(
            "Prediction", F.when(F.col("Probability") > 0.5, positive).when(F.col("Probability").isNotNull(), negative))


def encode(rows: DataFrame, values: DataFrame, spec: ModelSpec, mean: float, scale: float, size: int) -> DataFrame:
    """Counted training rows with ``features`` in the stored form of a sparse vector of ``size`` places.

    The number comes first; then every value has the place of its number in ``values``.
    """
    places = []
    for i, column in enumerate(spec.categoricals):
        known = values.where(F.col("column") == column).select(F.col("value").alias(f"_value{i}"), F.col("place").alias(f"_place{i}"))
        rows = rows.join(known, F.col(column) == F.col(f"_value{i}"), "left")
        places.append(F.col(f"_place{i}").cast("int"))
    held = F.array_compact(F.array(F.lit(0), *places))
    ones = F.transform(held, lambda place: F.when(place == 0, (F.col(spec.numeric) - mean) / scale).otherwise(1.0))
    return rows.select("label", "n", F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"), held.alias("indices"), ones.alias("values")).alias("features"))


def train_and_save(df: DataFrame, spec: ModelSpec, path: str) -> DictionaryModel:
    """Fit the classifier on the usable rows of ``df``, store it at ``path`` and return the stored model."""
    spark, folder = df.sparkSession, work_folder(df.sparkSession, "training")
    rows = training_rows(df, spec)
    total, mean, scale = fit_scaler(rows, spec)
    if mean is None:
        raise ValueError(f"no usable {spec.numeric} values to fit on")
    number = F.col(spec.numeric).cast("double").alias(spec.numeric)
    counted = rows.groupBy(number, *spec.categoricals, "label").agg(F.count("*").cast("double").alias("n"))
    counted.write.parquet(f"{folder}/rows")
    counted = spark.read.schema(counted.schema).parquet(f"{folder}/rows")

    # In the order of the inputs, so that a row's places ascend as a sparse vector needs them.
    pairs = F.array(*(F.struct(F.lit(i).alias("input"), F.lit(c).alias("column"), F.col(c).alias("value"))
                      for i, c in enumerate(spec.categoricals)))
    distinct = counted.select(F.explode(pairs).alias("pair")).select("pair.*").where("value is not null").distinct()
    values = numbered(distinct, [F.asc("input"), F.asc("value")], "place", f"{folder}/values")

    encoded = encode(counted, values, spec, mean, scale, values.count() + 1)
    encoded.write.parquet(f"{folder}/features")
    vectors = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("n", T.DoubleType()),
                            T.StructField("features", VectorUDT())])
    regression = LogisticRegression(weightCol="n", regParam=1.0 / total, standardization=False, maxIter=MAX_ITER,
                                    tol=TOLERANCE, family="binomial")
    fitted = regression.fit(spark.read.schema(vectors).parquet(f"{folder}/features"))

    weights = fitted.coefficients.toArray()
    by_place = spark.createDataFrame(pd.DataFrame({"place": range(1, len(weights)), "weight": weights[1:]}),
                                     "place bigint, weight double")
    values.join(by_place, "place").select("column", "value", "weight").write.mode("overwrite").parquet(f"{path}/values")
    settings = [(list(spec.inputs), mean, scale, float(fitted.intercept), float(weights[0]))]
    spark.createDataFrame(settings, SETTINGS).coalesce(1).write.mode("overwrite").parquet(f"{path}/settings")
    return load(spark, spec, path)


def load(spark: SparkSession, spec: ModelSpec, path: str) -> DictionaryModel:
    """The model stored at ``path``, which must have been trained on the same inputs."""
    settings = spark.read.schema(SETTINGS).parquet(f"{path}/settings").first()
    if settings.inputs != list(spec.inputs):
        raise ValueError(f"the model at {path} takes {settings.inputs}")
    return DictionaryModel(spec, spark.read.schema(VALUES).parquet(f"{path}/values"), settings)
