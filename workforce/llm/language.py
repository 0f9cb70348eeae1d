"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads lower-case UTF-8 bytes in windows, from the left and from the right, and gives every
byte a probability per language. A document's probabilities are the mean over its letters. Training is
backpropagation through time in numpy on a bounded sample; prediction covers whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 96  # bytes that the network reads in one go
LANES = 4096  # windows handled side by side
HIDDEN = 8
SAMPLE = 1500  # expected number of training windows per language
STEPS, BATCH, RATE = 120, 256, 0.05
UNKNOWN = "und"
IS_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)], np.float32)


def has_letter(text: str) -> bool:
    """Whether a character of the text is a letter; numbers such as ½ or ² are none."""
    return any(map(str.isalpha, text))


@dataclass
class Network:
    """Per direction: byte tables [3, 256, H] and recurrent weights [3, H, H] of the update gate, the reset
    gate and the new state; then output weights [2H, C] and offsets [C]."""

    languages: list[str]
    weights: list[np.ndarray]


def gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid made of straight lines, cheaper than the exponential one."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def bend(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), which limits new states to -1 ... 1."""
    return x / (1 + np.abs(x))


def read(x: np.ndarray, table: np.ndarray, inner: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """The hidden state after every step of the bytes ``x`` [steps, lanes]."""
    h = np.zeros((x.shape[1], inner.shape[1]), np.float32)
    for row in x:
        z = gate(table[0].take(row, axis=0) + h @ inner[0])
        r = gate(table[1].take(row, axis=0) + h @ inner[1])
        own = h @ inner[2]
        new = bend(table[2].take(row, axis=0) + r * own)
        if keep is not None:
            keep.append((h, z, r, new, own))
        h = new + z * (h - new)
        yield h


def probabilities(x: np.ndarray, network: Network) -> np.ndarray:
    """Language probabilities [languages, steps, lanes] of every byte."""
    left, left_inner, right, right_inner, out, offset = network.weights
    size = left_inner.shape[1]
    score = np.empty((out.shape[1], *x.shape), np.float32)
    for t, h in enumerate(read(x, left, left_inner)):
        score[:, t] = out[:size].T @ h.T + offset[:, None]
    for t, h in enumerate(read(x[::-1], right, right_inner)):
        score[:, len(x) - 1 - t] += out[size:].T @ h.T
    score -= score.max(axis=0)
    np.exp(score, out=score)
    score /= score.sum(axis=0)
    return score


def gradients(x: np.ndarray, label: np.ndarray, network: Network) -> list[np.ndarray]:
    """Slopes of the mean cross-entropy per letter, by backpropagation through time."""
    left, left_inner, right, right_inner, out, offset = network.weights
    size = left_inner.shape[1]
    kept: tuple[list, list] = ([], [])
    states = np.concatenate([np.stack(list(read(x, left, left_inner, kept[0]))),
                             np.stack(list(read(x[::-1], right, right_inner, kept[1])))[::-1]], axis=2)
    score = states @ out + offset
    p = np.exp(score - score.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    p[:, np.arange(len(label)), label] -= 1
    weight = IS_LETTER[x]
    p *= (weight / max(weight.sum(), 1))[:, :, None]
    slopes = [np.zeros_like(w) for w in network.weights]
    slopes[4], slopes[5] = np.tensordot(states, p, axes=([0, 1], [0, 1])), p.sum(axis=(0, 1))
    above = p @ out.T
    for k, (inner, bytes_read, outer) in enumerate(((left_inner, x, above[:, :, :size]),
                                                    (right_inner, x[::-1], above[::-1, :, size:]))):
        back = np.zeros_like(outer[0])
        seen = np.empty((3, *x.shape, size), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, z, r, new, own = kept[k][t]
            d = outer[t] + back
            d_new = d * (1 - z) * (1 - np.abs(new)) ** 2
            seen[0, t] = d * (h - new) * 0.25 * ((z > 0) & (z < 1))
            seen[1, t] = d_new * own * 0.25 * ((r > 0) & (r < 1))
            seen[2, t] = d_new
            gates = (seen[0, t], seen[1, t], d_new * r)
            back = d * z
            for g, slope in enumerate(gates):
                slopes[2 * k + 1][g] += h.T @ slope
                back = back + slope @ inner[g].T
        for g in range(3):
            np.add.at(slopes[2 * k][g], bytes_read.ravel(), seen[g].reshape(-1, size))
    return slopes


def train(texts: list[str], languages: list[str], seed: int = 3) -> Network:
    """Fit a network with Adam; the languages count alike however many texts each has."""
    names = sorted(set(languages))
    x = np.zeros((len(texts), WINDOW), np.uint8)
    for i, text in enumerate(texts):
        data = encoded(text)[:WINDOW]
        x[i, :len(data)] = data
    label = np.array([names.index(n) for n in languages])
    draw = np.random.default_rng(seed)
    shapes = [(3, 256, HIDDEN), (3, HIDDEN, HIDDEN)] * 2 + [(2 * HIDDEN, len(names)), (len(names),)]
    network = Network(names, [(draw.normal(size=s) * 0.3).astype(np.float32) for s in shapes])
    groups = [np.flatnonzero(label == k) for k in range(len(names))]
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        rows = np.concatenate([draw.choice(g, BATCH // len(names) + 1) for g in groups])
        slopes = gradients(np.ascontiguousarray(x[rows].T), label[rows], network)
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for w, m, v, g in zip(network.weights, mean, square, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def encoded(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)


def pooled(texts: list[str], network: Network) -> np.ndarray:
    """Mean language probabilities [texts, languages] over the letters of each whole text."""
    total = np.zeros((len(texts), len(network.languages) + 1))
    lanes: list[np.ndarray] = []
    owner: list[int] = []

    def flush() -> None:
        x = np.zeros((len(lanes), WINDOW), np.uint8)
        for i, piece in enumerate(lanes):
            x[i, :len(piece)] = piece
        x = np.ascontiguousarray(x.T)
        weight = IS_LETTER[x]
        found = (probabilities(x, network) * weight).sum(axis=1).T
        np.add.at(total, owner, np.column_stack([found, weight.sum(axis=0)]))
        lanes.clear()
        owner.clear()

    for i, text in enumerate(texts):
        data = encoded(text)
        for start in range(0, len(data), WINDOW):
            lanes.append(data[start:start + WINDOW])
            owner.append(i)
            if len(lanes) == LANES:
                flush()
    if lanes:
        flush()
    return total[:, :-1] / np.maximum(total[:, -1:], 1)


def training_sample(docs: DataFrame, per_language: int = SAMPLE) -> tuple[list[str], list[str]]:
    """Windows of about ``per_language`` documents of every language, from a random place in each text.

    Documents are drawn by a hash of their id, at a rate that the language's count sets, so that no
    language's rows are gathered and reruns draw the same ones.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = docs.where("lang is not null").groupBy("lang").count().collect()
    if not counts:
        return [], []
    rates = F.create_map(*(F.lit(v) for lang, n in counts for v in (lang, per_language / n)))
    place = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)
    rows = drawn.select("doc_id", "lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("text")).collect()
    rows = sorted(r for r in rows if has_letter(r["text"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every document.

    The network learns from ``labelled`` (doc_id, text, lang); only the text decides a prediction. Texts that
    are null or have no letter are ``und`` with score 0, and so is everything when no labelled text exists.
    Existing columns of these two names are replaced.
    """
    texts, languages = training_sample(labelled)
    network = train(texts, languages) if texts else None

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = np.array([bool(network and t and has_letter(t)) for t in batch["text"]], bool)
            name, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if known.any():
                p = pooled(list(batch["text"][known]), network)
                name[known] = np.array(network.languages, object)[p.argmax(axis=1)]
                score[known] = np.clip(p.max(axis=1), 0, 1)
            yield batch.assign(lang_pred=name, score=score)

    kept = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(predict, f"{schema}, lang_pred string, score double")
