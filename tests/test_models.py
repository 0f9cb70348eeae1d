"""The classifiers against an exact NumPy solution of the same objective."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.solver import design, fit_logistic
from workforce import catalog
from workforce.models import classifiers, dictionary


def _reference(frame: pd.DataFrame, numeric: str, categoricals: list[str], label) -> dict:
    x, names = design(frame, numeric, categoricals)
    b0, b = fit_logistic(x, label)
    return {"intercept": b0, **dict(zip(names, b))}


def _close(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    for k, w in want.items():
        assert abs(got[k] - w) <= max(1e-4 * abs(w), 1e-6), (k, got[k], w)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_hiring_weights(spark, data_dir, folder_name):
    folder = str(data_dir / folder_name)
    got = {r.feature: r.weight for r in catalog.train_hiring_model(spark, folder).collect()}
    c = pd.read_parquet(f"{folder}/candidates.parquet")
    c = c[np.isfinite(c.Age)]
    y = (c.OfferStatus == "Hired").astype(float).to_numpy()
    _close(got, _reference(c, "Age", ["Gender", "Position", "Status"], y))


def test_performance_weights(spark, small):
    got = {r.feature: r.weight for r in catalog.train_performance_model(spark, small).collect()}
    r = pd.read_parquet(f"{small}/reviews.parquet")
    r = r[np.isfinite(r.Rating)]
    y = np.where(r.Comments == "Needs improvement", 0, np.where(r.Rating >= 2, 1, 0)).astype(float)
    _close(got, _reference(r, "Rating", ["ReviewPeriod", "Comments"], y))


def test_scoring_probabilities_and_missing_age(spark, small):
    scored = {r.CandidateID: r for r in catalog.model_roundtrip(spark, small).collect()}
    c = pd.read_parquet(f"{small}/candidates.parquet")
    usable = c[np.isfinite(c.Age)]
    x, names = design(usable, "Age", ["Gender", "Position", "Status"])
    y = (usable.OfferStatus == "Hired").astype(float).to_numpy()
    b0, b = fit_logistic(x, y)
    p = 1 / (1 + np.exp(-(b0 + x @ b)))
    for cid, prob in zip(usable.CandidateID, p):
        got = scored[cid].Probability
        assert abs(got - prob) <= 1e-4 * prob + 1e-9
    for cid in c[~np.isfinite(c.Age)].CandidateID:
        assert scored[cid].Probability is None and scored[cid].Prediction is None
    for r in scored.values():
        if r.Probability is not None:
            assert r.Prediction == ("Hired" if r.Probability > 0.5 else "Not Hired")


def test_reloaded_model_scores_identically(spark, small, tmp_path):
    candidates = spark.read.parquet(f"{small}/candidates.parquet")
    model = classifiers.train_and_save(candidates, classifiers.HIRING, str(tmp_path / "m1"))
    again = classifiers.save(model, str(tmp_path / "m2"))
    cols = ["CandidateID", "Probability", "Prediction"]
    a = classifiers.score(model, candidates, classifiers.HIRING).select(cols).collect()
    b = classifiers.score(again, candidates, classifiers.HIRING).select(cols).collect()
    assert a == b
    assert classifiers.input_columns(again) == ["Gender", "Age", "Position", "Status"]


def test_free_comments_are_encoded_by_their_table(spark, tmp_path):
    # Reviews made up for the test: most share a comment, the others have one of their own or none.
    rows = [(i, "Q1 2023" if i % 4 else None, 1.0 + i % 9 / 2, "fine" if i % 3 else f"own {i % 40}, \u00fc" if i % 2 else None)
            for i in range(600)]
    reviews = spark.createDataFrame(rows + [(600, "Q1 2023", float("nan"), "no rating")],
                                    "seq bigint, ReviewPeriod string, Rating double, Comments string")
    dictionary.train_and_save(reviews, classifiers.PERFORMANCE, str(tmp_path))
    model = dictionary.load(spark, classifiers.PERFORMANCE, str(tmp_path))
    frame = pd.DataFrame(rows, columns=["seq", "ReviewPeriod", "Rating", "Comments"])
    y = (frame.Rating >= 2).astype(float).to_numpy()
    want = _reference(frame, "Rating", ["ReviewPeriod", "Comments"], y)
    _close({r.feature: r.weight for r in model.coefficients().collect()}, want)

    x, names = design(frame, "Rating", ["ReviewPeriod", "Comments"])
    p = 1 / (1 + np.exp(-(want["intercept"] + x @ np.array([want[n] for n in names]))))
    unseen = spark.createDataFrame([(601, "Q9", 1.0, "unseen")], reviews.schema)
    scored = {r.seq: r.Probability for r in model.score(reviews.union(unseen)).collect()}
    assert [scored[i] for i in range(600)] == pytest.approx(list(p), rel=1e-4)
    assert scored[600] is None and 0 < scored[601] < 0.5


def test_feature_arrays(spark, small):
    rows = {i: r for i, r in enumerate(catalog.assemble_features(spark, small).collect())}
    c = pd.read_parquet(f"{small}/candidates.parquet")
    usable = c[np.isfinite(c.Age)]
    mean, std = usable.Age.mean(), usable.Age.std(ddof=0)
    cats = {col: sorted(c[col].dropna().unique()) for col in ["Gender", "Position", "Status"]}
    for i, (_, src) in enumerate(c.iterrows()):
        got = rows[i]
        if not np.isfinite(src.Age):
            assert got.features is None
            continue
        want = [(src.Age - mean) / std]
        for col, values in cats.items():
            want += [1.0 if src[col] == v else 0.0 for v in values]
        assert np.allclose(got.features, want)
        assert got.label == (1 if src.OfferStatus == "Hired" else 0)


def test_one_hot_unseen_and_null(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "Position string")
    apply = spark.createDataFrame([("a",), ("c",), ("z",), (None,)], "Position string")
    got = [r.indicators for r in classifiers.one_hot(apply, fit, "Position").collect()]
    assert got == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "Age double")
    rows, mean, scale = classifiers.fit_scaler(df, classifiers.HIRING)
    stage = classifiers.scaler_stage(classifiers.HIRING, mean, scale)
    got = [round(r._scaled, 6) for r in stage.transform(df).collect()]
    assert got == [-1.224745, 0.0, 1.224745]
    constant = spark.createDataFrame([(5.0,), (5.0,)], "Age double")
    _, m, s = classifiers.fit_scaler(constant, classifiers.HIRING)
    assert s == 1.0
    assert [r._scaled for r in classifiers.scaler_stage(classifiers.HIRING, m, s)
            .transform(constant).collect()] == [0.0, 0.0]


def test_review_scores_skip_missing_ratings(spark, odd):
    scored = catalog.score_reviews(spark, odd).collect()
    reviews = pd.read_parquet(f"{odd}/reviews.parquet")
    finite = set(reviews[np.isfinite(reviews.Rating)].seq)
    assert len(scored) == len(reviews)
    for r in scored:
        if r.seq in finite:
            assert 0.0 < r.Probability < 1.0
            assert r.Prediction == ("Good Performance" if r.Probability > 0.5 else "Low Performance")
        else:
            assert r.Probability is None and r.Prediction is None
    counts = {r.Prediction: r["count"] for r in catalog.review_prediction_counts(spark, odd).collect()}
    assert sum(counts.values()) == len(finite)
