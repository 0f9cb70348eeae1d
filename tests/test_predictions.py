"""Predictions for rows that a model has not seen, against exact NumPy solutions."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from tests.solver import fit_logistic
from workforce import catalog
from workforce.models import classifiers, low_ratings, validation


def fold_probabilities(rows: pd.DataFrame, fold: int) -> np.ndarray:
    """Probabilities of a fold's rows by a model of the others, with the values that these have."""
    own, rest = rows[rows.CandidateID % 5 == fold], rows[rows.CandidateID % 5 != fold]
    mean, scale = rest.Age.mean(), rest.Age.std(ddof=0) or 1.0

    def design(part: pd.DataFrame) -> np.ndarray:
        flags = [(part[c] == v).fillna(False).astype(float) for c in ("Gender", "Position", "Status") for v in sorted(rest[c].dropna().unique())]
        return np.column_stack([(part.Age - mean) / scale, *flags])

    intercept, weights = fit_logistic(design(rest), (rest.OfferStatus == "Hired").astype(float).to_numpy())
    return 1 / (1 + np.exp(-(intercept + design(own) @ weights)))


def test_folds_are_scored_by_models_of_the_others(spark, odd):
    got = {r.Fold: r for r in catalog.hiring_model_validation(spark, odd).collect()}
    rows = pd.read_parquet(f"{odd}/candidates.parquet")
    rows = rows[np.isfinite(rows.Age)]
    assert set(got) == set(rows.CandidateID % 5)
    for fold, found in got.items():
        p = fold_probabilities(rows, fold).round(7)
        hired = (rows[rows.CandidateID % 5 == fold].OfferStatus == "Hired").to_numpy()
        pairs = p[hired][:, None] - p[~hired][None, :]
        assert (found.Rows, found.Hired) == (len(p), hired.sum())
        assert found.Accuracy == pytest.approx(((p > 0.5) == hired).mean())
        assert found.AUC == pytest.approx(((pairs > 0) + (pairs == 0) / 2).mean(), abs=1e-6) if pairs.size else found.AUC is None


def test_folds_without_anything_to_learn(spark, tmp_path):
    columns = "CandidateID bigint, Gender string, Age double, Position string, Status string, OfferStatus string"

    def measured(rows: list, name: str) -> list:
        found = validation.cross_validate(spark.createDataFrame(rows, columns), classifiers.HIRING, "CandidateID", str(tmp_path / name))
        return sorted(tuple(r) for r in found.collect())

    hired, applied = ("F", 30.0, "Clerk", "Interviewed", "Hired"), ("M", 40.0, None, "Applied", None)
    assert measured([], "empty") == []
    assert measured([(-1, *hired), (4, *applied)], "one fold") == [(4, 2, 1, None, None)]
    assert measured([(0, *hired), (5, *applied), (1, *hired)], "one label")[0] == (0, 2, 1, 0.5, 0.5)


def test_low_rating_risk(spark, odd):
    got = {r.EmployeeID: r.Probability for r in catalog.low_rating_risk(spark, odd).collect()}
    history: dict = {}
    for r in catalog._counted_reviews(spark, odd).collect():
        if r.EmployeeID is not None and r.Rating is not None and re.fullmatch("Q[1-4] [0-9]{4}", r.ReviewPeriod or ""):
            history.setdefault(r.EmployeeID, []).append((r.ReviewPeriod[3:], r.ReviewPeriod, float(r.Rating)))
    ratings = {e: [rating for *_, rating in sorted(h)] for e, h in history.items()}
    past = np.array([(h[i - 1], np.mean(h[:i]), h[i] < 3) for h in ratings.values() for i in range(1, len(h))])
    mean, scale = past[:, :2].mean(axis=0), past[:, :2].std(axis=0)
    intercept, weights = fit_logistic((past[:, :2] - mean) / scale, past[:, 2])
    want = {e: 1 / (1 + np.exp(-(intercept + ((h[-1], np.mean(h)) - mean) / scale @ weights))) for e, h in ratings.items()}
    assert got == pytest.approx(want, rel=1e-4) and len(past) > 10


def test_low_rating_risk_without_two_labels(spark, tmp_path):
    def risk(rows: list, name: str) -> dict:
        reviews = spark.createDataFrame(rows, "EmployeeID bigint, ReviewPeriod string, Rating double")
        reviews = reviews.withColumn("Rating", reviews.Rating.cast("decimal(3,2)"))
        found = low_ratings.next_review_risk(low_ratings.review_inputs(reviews), str(tmp_path / name))
        return {r.EmployeeID: r.Probability for r in found.collect()}

    first = [(1, "Q4 2022", 4.0), (2, "Q1 2023", 2.0), (3, "Q5 2023", 2.0), (4, "Q1 2023\n", 2.0), (None, "Q1 2023", 1.0)]
    assert risk([], "empty") == {}
    assert risk(first, "first reviews") == {1: None, 2: None}
    assert risk([*first, (1, "Q1 2023", 2.5)], "all low") == {1: 1.0, 2: 1.0}
