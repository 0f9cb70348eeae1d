"""Document quality by co-training two classifiers that see different sides of a document.

One sees the text's letter patterns, the other only metadata: source, language, length and layout. In every round
both score all unlabelled documents; each labels those that it is surest of, and the other learns from them. In the
end both are calibrated on labelled documents that neither has learned from, and their log-odds are added.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

PATTERNS = 1024  # hashed classes of three-byte patterns
NAMES = 32  # hashed classes of sources, and of languages
PIECE = 1 << 20  # bytes of a text that are counted at a time
LABELLED = 4000  # most labelled documents that training reads
TAUGHT = 2000  # most documents of a class that a classifier passes on per round, drawn from all that it is sure of
ROUNDS, SUREST = 5, 0.1  # share of the unlabelled documents that a classifier is sure of in the last round


def text_view(texts: pd.Series) -> np.ndarray:
    """Square roots of the shares of hashed three-byte patterns in each whole text."""
    out = np.zeros((len(texts), PATTERNS), np.float32)
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        for start in range(0, len(data), PIECE):
            b = data[start:start + PIECE + 2].astype(np.uint32)
            code = (b[:-2] * 2654435761 + b[1:-1] * 40503 + b[2:] * 2246822519) >> 22
            row += np.bincount(code, minlength=PATTERNS)
        row /= max(row.sum(), 1)
    return np.sqrt(out)


def metadata_view(docs: pd.DataFrame) -> np.ndarray:
    """Hashed source and language, length, and the shares of line ends, capitals, digits and marks."""
    out = np.zeros((len(docs), 2 * NAMES + 6), np.float32)
    for row, source, lang, text in zip(out, docs["source"], docs["lang"], docs["text"], strict=True):
        for shift, name in ((0, source), (NAMES, lang)):
            row[shift + zlib.crc32(str(name).encode("utf-8", "surrogatepass")) % NAMES] = 1
        data = (text or "").encode("utf-8", "surrogatepass")
        classes = np.bincount(np.frombuffer(data.translate(CLASS), np.uint8), minlength=6)
        row[2 * NAMES] = np.log1p(len(data)) / 10
        row[2 * NAMES + 1:] = np.sqrt(classes[1:] / max(len(data), 1))
    return out


# Byte classes: letters 0, line ends 1, other white space 2, capitals 3, digits 4, marks 5.
CLASS = bytes(1 if b == 10 else 2 if b in b" \t\r" else 3 if 65 <= b <= 90 else 4 if 48 <= b <= 57 else
              0 if b > 127 or 97 <= b <= 122 else 5 for b in range(256))


@dataclass
class Logistic:
    weights: np.ndarray
    offset: float

    def odds(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.offset


def fit(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> Logistic:
    """Logistic regression by accelerated gradient steps; both classes weigh alike."""
    center = x.mean(axis=0)
    x = x - center
    share = y.mean()
    weight = np.where(y > 0, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(y)
    # One precision throughout, so that no product converts the whole matrix.
    w = ahead = np.zeros(x.shape[1], x.dtype)
    b = 0.0
    rate = 1 / (0.25 * (weight[:, None] * x ** 2).sum() + penalty)
    for step in range(steps):
        slope = (weight * (1 / (1 + np.exp(-np.clip(x @ ahead + b, -30, 30))) - y)).astype(x.dtype)
        last, w = w, (ahead - rate * (x.T @ slope + penalty * ahead)).astype(x.dtype)
        b -= slope.sum()
        ahead = (w + step / (step + 3) * (w - last)).astype(x.dtype)
    return Logistic(w, b - center @ w)


@dataclass
class QualityModel:
    """Both classifiers with the slope and offset that turn their outputs into calibrated log-odds."""

    views: list[Logistic]
    scales: list[Logistic]
    prior: float

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        total = sum(s.odds(v.odds(x)[:, None]) for v, s, x in zip(self.views, self.scales, views, strict=True))
        return 1 / (1 + np.exp(-np.clip(total + self.prior, -30, 30)))


def describe(docs: DataFrame) -> pd.DataFrame:
    """Both views of a bounded number of documents, in the order of their ids, with the column ``quality``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "teacher": b["teacher"],
                                "a": [r.tobytes() for r in text_view(b["text"])],
                                "b": [r.tobytes() for r in metadata_view(b)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInPandas(read, f"doc_id {kind}, quality double, teacher int, a binary, b binary").toPandas()
    return rows.sort_values(["doc_id", "teacher", "quality", "a"])


def view(rows: pd.DataFrame, name: str) -> np.ndarray:
    width = PATTERNS if name == "a" else 2 * NAMES + 6
    return np.frombuffer(b"".join(rows[name]), np.float32).reshape(len(rows), width)


def surest(texts: DataFrame, labels: DataFrame, models: list[Logistic], share: float, good: float, scratch: Scratch) -> DataFrame:
    """What each classifier passes on: (doc_id, teacher, quality).

    All unlabelled documents are scored. A classifier is sure of the given share of them, good and bad ones in
    the proportion of the labels.
    """
    def odds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "odds0": models[0].odds(text_view(b["text"])),
                                "odds1": models[1].odds(metadata_view(b))})

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.where("doc_id is not null").mapInPandas(odds, f"doc_id {kind}, odds0 double, odds1 double")
    scored = scratch.store(scored.join(labels.select("doc_id"), "doc_id", "left_anti"))
    ends = f"array({share * (1 - good):.9f}D, {1 - share * good:.9f}D)"
    limits = scored.selectExpr(*(f"percentile_approx(odds{t}, {ends}, 10000) AS limits{t}" for t in (0, 1))).first()
    chosen = None
    for teacher, both in enumerate(limits):
        for quality, end in enumerate(both or []):
            column = F.col(f"odds{teacher}")
            some = scored.where(column >= end if quality else column <= end).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TAUGHT)
            some = some.select("doc_id", F.lit(teacher).alias("teacher"), F.lit(float(quality)).alias("quality"))
            chosen = some if chosen is None else chosen.unionByName(some)
    return chosen


def co_train(texts: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Train on labelled and unlabelled documents; every fourth labelled one of a class only calibrates."""
    drawn = labels.where("doc_id is not null and quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    drawn = drawn.select("doc_id", F.col("quality").cast("double").alias("quality"), F.lit(-1).alias("teacher"))
    known = describe(texts.join(F.broadcast(drawn), "doc_id"))
    label = known["quality"].to_numpy(float)
    if len(set(label)) < 2:
        return None
    held = known.groupby("quality").cumcount().to_numpy() % 4 == 3
    good = label[~held].mean()
    scratch = Scratch(texts.sparkSession, "quality")
    taught = known[:0]
    for turn in range(ROUNDS + 1):
        models = []
        for student, name in enumerate("ab"):
            lessons = taught[taught["teacher"] == 1 - student]
            models.append(fit(np.concatenate([view(known, name)[~held], view(lessons, name)]),
                              np.concatenate([label[~held], lessons["quality"].to_numpy(float)])))
        if turn < ROUNDS:
            chosen = surest(texts, labels, models, SUREST * (turn + 1) / ROUNDS, good, scratch)
            taught = taught if chosen is None else describe(texts.join(F.broadcast(scratch.store(chosen)), "doc_id"))
    # With too few labels to hold some of both classes back, all of them calibrate.
    if len(set(label[held])) < 2:
        held[:] = True
    scales = [fit(m.odds(view(known, name)[held])[:, None], label[held], penalty=1e-3) for m, name in zip(models, "ab", strict=True)]
    # The calibration weighs both classes alike; the prior puts their real shares back.
    return QualityModel(models, scales, float(np.log(good / (1 - good))))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_score``, the probability of good quality, and ``good`` (at least one half) to all documents.

    ``labels`` holds (doc_id, quality) with 1 for good and 0 for bad; rows with nulls are ignored. Of the labelled
    documents, at most ``LABELLED`` are used for training, drawn by a hash of their id. With only one class
    labelled, or none, both columns are null. Null texts count as empty.
    """
    model = co_train(docs.select("doc_id", "text", "source", "lang"), labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = model.score([text_view(b["text"]), metadata_view(b)]) if model else np.full(len(b), None)
            yield b.assign(quality_score=found, good=found >= 0.5 if model else found)

    kept = docs.drop("quality_score", "good")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(score, f"{schema}, quality_score double, good boolean")
