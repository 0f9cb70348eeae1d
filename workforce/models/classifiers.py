"""Logistic-regression classifiers for hiring and for performance, as Spark ML pipelines.

Both models share one recipe:

* one numeric input standardized by the training rows' mean and *population* standard deviation
  (a deviation of 0 is read as 1). Spark's ``StandardScaler`` divides by the sample deviation, so
  the scaler is a ``SQLTransformer`` holding the fitted constants;
* one indicator per distinct non-NULL value of each categorical input, in ascending order. A
  ``StringIndexer`` with ``handleInvalid='keep'`` sends NULL and unseen values to an extra index
  that ``OneHotEncoder(dropLast=True)`` drops, so they set no indicator;
* L2-penalized logistic regression with an unpenalized intercept minimizing
  ``0.5 * |w|^2 + sum(log-loss)``. Spark minimizes ``mean(log-loss) + regParam/2 * |w|^2``, which
  has the same optimum for ``regParam = 1/n`` with ``standardization=False``.

The fitted stages are saved together as one ``PipelineModel``; rows whose numeric input is missing
get a NULL probability and prediction and are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.expressions import (HIRING_CLASSES, PERFORMANCE_CLASSES, hired_label,
                                             is_finite, performance_label)

# Optimizer settings: a tight tolerance so the fitted weights reach the exact optimum.
MAX_ITER = 1000
TOLERANCE = 1e-12


@dataclass(frozen=True)
class ModelSpec:
    """Inputs, label and class texts of one classifier."""

    numeric: str
    categoricals: tuple[str, ...]
    inputs: tuple[str, ...]
    label: Callable[[], Column]
    classes: tuple[str, str]


# The hiring model: was the candidate hired, from age, gender, position and interview status.
HIRING = ModelSpec("Age", ("Gender", "Position", "Status"), ("Gender", "Age", "Position", "Status"),
                   hired_label, HIRING_CLASSES)
# The performance model: good or low performance from rating, review period and comment.
PERFORMANCE = ModelSpec("Rating", ("ReviewPeriod", "Comments"),
                        ("ReviewPeriod", "Rating", "Comments"), performance_label,
                        PERFORMANCE_CLASSES)

_SCALED = "_scaled"
_FEATURES = "features"
_INPUTS = "_inputs"


def _number(spec: ModelSpec) -> Column:
    return F.col(spec.numeric).cast("double")


def usable(spec: ModelSpec) -> Column:
    """Rows whose numeric input is present and finite."""
    return is_finite(_number(spec))


def scaler_stats(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row (rows, mean, scale) over the usable rows: the mean and population deviation of the
    numeric input, a deviation of 0 read as 1. With no usable rows, mean and scale are NULL."""
    x = _number(spec)
    std = F.stddev_pop(x)
    return df.filter(usable(spec)).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(x).alias("mean"),
        F.when(std == 0, F.lit(1.0)).otherwise(std).alias("scale"))


def fit_scaler(df: DataFrame, spec: ModelSpec) -> tuple[int, float | None, float | None]:
    """(rows, mean, scale) of ``scaler_stats`` as Python values."""
    row = scaler_stats(df, spec).first()
    return row["rows"], row["mean"], row["scale"]


def scaler_stage(spec: ModelSpec, mean: float, scale: float) -> SQLTransformer:
    """Standardization with fixed constants; NULL for a missing or non-finite input."""
    x = f"CAST(`{spec.numeric}` AS DOUBLE)"
    statement = (f"SELECT *, CASE WHEN {x} IS NULL OR isnan({x}) OR abs({x}) = double('inf') "
                 f"THEN NULL ELSE ({x} - {mean!r}) / {scale!r} END AS {_SCALED} FROM __THIS__")
    return SQLTransformer(statement=statement)


def inputs_stage(spec: ModelSpec) -> SQLTransformer:
    """First stage of every model: records the saved input column list, in order, and fails on
    input that lacks one of them. Nothing reads its column, so Spark prunes it from plans."""
    cols = ", ".join(f"`{c}`" for c in spec.inputs)
    return SQLTransformer(statement=f"SELECT *, struct({cols}) AS {_INPUTS} FROM __THIS__")


def fit_feature_stages(df: DataFrame, spec: ModelSpec,
                       stats: tuple[int, float | None, float | None] | None = None) -> list:
    """Fitted scaler, indexer, encoder and assembler over the rows of ``df``.

    ``stats`` are the scaler's (rows, mean, scale) when the caller has them already.
    """
    _, mean, scale = stats if stats is not None else fit_scaler(df, spec)
    if mean is None:
        raise ValueError(f"no usable {spec.numeric} values to fit on")
    scaler = scaler_stage(spec, mean, scale)
    indexed_cols = [f"_{c}_index" for c in spec.categoricals]
    onehot_cols = [f"_{c}_onehot" for c in spec.categoricals]
    indexer = StringIndexer(inputCols=list(spec.categoricals), outputCols=indexed_cols,
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)
    encoder = OneHotEncoder(inputCols=indexed_cols, outputCols=onehot_cols, dropLast=True,
                            handleInvalid="error").fit(indexer.transform(df))
    assembler = VectorAssembler(inputCols=[_SCALED, *onehot_cols], outputCol=_FEATURES,
                                handleInvalid="keep")
    return [inputs_stage(spec), scaler, indexer, encoder, assembler]


def _indexer(stages: list) -> StringIndexerModel:
    return next(s for s in stages if isinstance(s, StringIndexerModel))


def feature_names(stages: list, spec: ModelSpec) -> list[str]:
    """Names of the feature vector's slots: the numeric input, then column=value indicators."""
    indexer = _indexer(stages)
    names = [spec.numeric]
    for col, labels in zip(spec.categoricals, indexer.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names


def training_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows a model trains on: usable numeric input, with the label column."""
    return df.filter(usable(spec)).withColumn("label", spec.label().cast("double"))


def fit(rows: DataFrame, spec: ModelSpec, stats: tuple[int, float | None, float | None],
        weight: str | None = None) -> PipelineModel:
    """Fit scaler, encoders and classifier on rows with ``label``, given the scaler's ``stats``.

    ``weight`` names a column that says how many equal training rows a row stands for.
    """
    stages = fit_feature_stages(rows, spec, stats)
    kept = [_FEATURES, "label"] + ([weight] if weight else [])
    prepared = PipelineModel(stages).transform(rows).select(*kept)
    lr = LogisticRegression(featuresCol=_FEATURES, labelCol="label", regParam=1.0 / stats[0],
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=MAX_ITER, tol=TOLERANCE, family="binomial")
    if weight:
        lr.setWeightCol(weight)
    return PipelineModel([*stages, lr.fit(prepared)])


def train(df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit the classifier on the usable rows of ``df``; returns scaler, encoders and classifier."""
    rows = training_rows(df, spec)
    return fit(rows, spec, fit_scaler(rows, spec))


def coefficients(spark: SparkSession, model: PipelineModel, spec: ModelSpec) -> DataFrame:
    """One row per fitted weight: 'intercept', the numeric input, and column=value indicators.

    The rows are the model's parameters (one per feature), not table data.
    """
    lr = model.stages[-1]
    names = feature_names(model.stages, spec)
    rows = [("intercept", float(lr.intercept))]
    rows += [(n, float(w)) for n, w in zip(names, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "feature string, weight double")


def input_columns(model: PipelineModel) -> list[str]:
    """The model's saved input column list, in order."""
    statement = model.stages[0].getStatement()
    inside = statement.split("struct(", 1)[1].split(f") AS {_INPUTS}", 1)[0]
    return [c.strip().strip("`") for c in inside.split(",")]


def score(model: PipelineModel, df: DataFrame, spec: ModelSpec) -> DataFrame:
    """``df`` with Probability (of class 1) and Prediction text; NULL for a missing input."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability")).getItem(1)
    prob = F.when(F.col(_SCALED).isNotNull() & ~F.isnan(p), p)
    positive, negative = spec.classes
    return (scored.select(*[F.col(c) for c in df.columns], prob.alias("Probability"))
            .withColumn("Prediction", F.when(F.col("Probability") > 0.5, positive)
                        .when(F.col("Probability").isNotNull(), negative)))


def save(model: PipelineModel, path: str) -> PipelineModel:
    """Write the whole fitted pipeline (scaler, encoders, classifier) as one unit.

    Returns the model read back from ``path``; score with that copy, not with the object that was
    written.
    """
    model.write().overwrite().save(path)
    return load(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def train_and_save(df: DataFrame, spec: ModelSpec, path: str) -> PipelineModel:
    """Fit the classifier, store it at ``path`` and return the stored copy."""
    return save(train(df, spec), path)


def feature_arrays(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """``df`` with ``features`` as an array of doubles, fitted on ``df`` itself.

    The numeric input is standardized over the usable rows and the indicator blocks cover every
    distinct non-NULL value of ``df``; ``features`` is NULL when the numeric input is missing.
    """
    stages = fit_feature_stages(df, spec)
    out = PipelineModel(stages).transform(df)
    arr = F.when(F.col(_SCALED).isNotNull(), vector_to_array(F.col(_FEATURES)))
    return out.select(*[F.col(c) for c in df.columns], arr.alias("features"))


def category_positions(df: DataFrame, column: str) -> DataFrame:
    """The sorted category list of a column: (category, 1-based position); NULL is no category."""
    stages = fit_feature_stages_for(df, column)
    labels = stages.labelsArray[0]
    session = df.sparkSession
    return session.createDataFrame([(v, i + 1) for i, v in enumerate(labels)],
                                   "category string, position int")


def fit_feature_stages_for(df: DataFrame, column: str):
    """A fitted ascending-order indexer of one column (NULL and unseen values kept apart)."""
    return StringIndexer(inputCols=[column], outputCols=[f"_{column}_index"],
                         stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)


def one_hot(df: DataFrame, fitted_on: DataFrame, column: str) -> DataFrame:
    """``df`` with ``indicators``: an INT array with a 1 at the row's category, learned on
    ``fitted_on``; NULL and unseen values give all zeros."""
    indexer = fit_feature_stages_for(fitted_on, column)
    indexed = indexer.transform(df)
    encoder = OneHotEncoder(inputCols=[f"_{column}_index"], outputCols=["_onehot"],
                            dropLast=True, handleInvalid="error").fit(indexer.transform(fitted_on))
    arr = F.transform(vector_to_array(F.col("_onehot")), lambda x: x.cast("int"))
    return encoder.transform(indexed).select(*[F.col(c) for c in df.columns],
                                             arr.alias("indicators"))
