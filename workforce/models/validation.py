"""Cross-validation: how well a classifier predicts rows that it was not trained on.

Equal rows are counted first. Models are fitted on the counts and score each distinct row once, so only the count
itself reads all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.models import classifiers
from workforce.models.classifiers import ModelSpec

FOLDS = 5


def cross_validate(df: DataFrame, spec: ModelSpec, id_column: str, folder: str) -> DataFrame:
    """(Fold, Rows, Positives, AUC, Accuracy) of every fold that has training rows.

    A row's fold is its id modulo 5; it is scored by a model of the other folds, stored under ``folder``. If those
    have one label only, every probability is that label; if they are empty, AUC and Accuracy are NULL.
    """
    spark = df.sparkSession
    rows = classifiers.training_rows(df, spec).withColumn("Fold", F.pmod(id_column, F.lit(FOLDS)).cast("int"))
    number = F.col(spec.numeric).cast("double")
    counted = rows.groupBy("Fold", number.alias(spec.numeric), *spec.categoricals, "label").agg(
        F.count("*").cast("double").alias("n"))
    counted.write.parquet(f"{folder}/rows")
    counted = spark.read.schema(counted.schema).parquet(f"{folder}/rows")

    others = {fold: F.col("Fold") != fold for fold in range(FOLDS)}
    stats = rows.agg(*(value.alias(f"{name}{fold}") for fold, other in others.items() for name, value in {
        "rows": F.count_if(other), "positives": F.count_if(other & (F.col("label") == 1)),
        "mean": F.avg(F.when(other, number)), "deviation": F.stddev_pop(F.when(other, number))}.items())).first()
    scored = []
    for fold, other in others.items():
        total, positives, mean, deviation = (stats[f"{name}{fold}"] for name in ("rows", "positives", "mean", "deviation"))
        own = counted.where(F.col("Fold") == fold)
        if 0 < positives < total:
            model = classifiers.fit(counted.where(other), spec, (total, mean, deviation or 1.0), weight="n")
            own = classifiers.score(classifiers.save(model, f"{folder}/model{fold}"), own, spec)
        else:
            own = own.withColumn("Probability", F.lit(positives / total if total else None).cast("double"))
        scored.append(own.select("Fold", "Probability", "label", "n"))
    everything = scored[0]
    for part in scored[1:]:
        everything = everything.unionByName(part)
    return fold_measures(everything)


def fold_measures(scored: DataFrame) -> DataFrame:
    """AUC and accuracy per fold of rows (Fold, Probability, label, n), where n counts equal rows.

    AUC is the share of pairs of a positive and a negative row in which the positive one has the higher probability,
    ties counting half. It is NULL without such pairs.
    """
    positive = F.col("label") == 1
    levels = scored.groupBy("Fold", "Probability").agg(
        F.sum(F.when(positive, F.col("n")).otherwise(0.0)).alias("positives"),
        F.sum(F.when(positive, 0.0).otherwise(F.col("n"))).alias("negatives"))
    before = Window.partitionBy("Fold").orderBy("Probability").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("negatives").over(before), F.lit(0.0))
    known = F.col("Probability").isNotNull()
    won = F.when(known, F.col("positives") * (F.col("lower") + F.col("negatives") / 2))
    right = F.when(known, F.when(F.col("Probability") > 0.5, F.col("positives")).otherwise(F.col("negatives")))
    rows = F.sum(F.col("positives") + F.col("negatives"))
    return levels.withColumn("lower", lower).groupBy("Fold").agg(
        rows.cast("bigint").alias("Rows"), F.sum("positives").cast("bigint").alias("Positives"),
        F.try_divide(F.sum(won), F.sum("positives") * F.sum("negatives")).alias("AUC"),
        (F.sum(right) / rows).alias("Accuracy"))
