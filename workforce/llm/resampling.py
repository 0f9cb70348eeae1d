"""Drawing documents that resemble a target by importance resampling.

Texts are bags of hashed features, runs of consecutive words. How much more frequent a feature is in the target than
in the corpus gives its gain, a document's weight is the mean gain of its features, and documents are drawn by weight
plus noise of a Gumbel distribution, which is a draw without replacement in proportion to exp(weight).

Hashing goes over a dictionary: an Aho-Corasick automaton of the distinct words, each between two spaces, carries their
CRC-32 and length. A scan gives these for every word of a text, and the CRC of a run of words follows from those of
neighbours, so no run is ever put together as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.decontamination import normal_words
from workforce.llm.storage import Scratch
from workforce.operators.numbering import numbered

# Texts are split into words for so many characters at a time. A dictionary covers so many words of text and words up
# to this length, whatever a text holds.
SLICE_CHARS = 2_000_000
BLOCK_WORDS = 400_000
LONGEST = 200


def spaced(words: list[bytes]) -> str:
    """Words as one string of single-byte characters, with a space on both sides of every word."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def payload(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)


def word_payloads(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and length of every word."""
    found = np.empty(len(words), np.int64)
    for start in range(0, len(words), BLOCK_WORDS):
        block = words[start:start + BLOCK_WORDS]
        distinct = set(block)
        dictionary = ahocorasick.Automaton()
        for word in distinct:
            if len(word) <= LONGEST:
                dictionary.add_word(spaced([word]), payload(word))
        dictionary.make_automaton()
        here = found[start:start + len(block)]
        if max(map(len, distinct)) > LONGEST:
            long = np.fromiter((len(w) > LONGEST for w in block), bool, len(block))
            here[long] = [payload(w) for w in block if len(w) > LONGEST]
            block = [w for w in block if len(w) <= LONGEST]
        else:
            long = np.zeros(len(block), bool)
        if block:
            here[~long] = np.fromiter((p for _, p in dictionary.iter(spaced(block))), np.int64, len(block))
    return (found & 0xFFFFFFFF), found >> 32


def appended(crcs: np.ndarray, more: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with further texts behind them, from the CRCs of both and the length of the further ones.

    Reading n bytes changes the bits of a CRC by a linear map, which n zero bytes show for each bit.
    """
    out = more.copy()
    for length in np.unique(lengths):
        zeros, rows = bytes(int(length)), lengths == length
        nothing = zlib.crc32(zeros)
        for bit in range(32):
            out[rows] ^= (crcs[rows] >> bit & 1) * (zlib.crc32(zeros, 1 << bit) ^ nothing)
    return out


def run_crcs(crcs: np.ndarray, lengths: np.ndarray, owners: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and owner of every run of 1 to ``longest`` neighbouring words of one owner, joined by single spaces."""
    space = np.full(len(crcs), zlib.crc32(b" "))
    behind = appended(space, crcs, lengths)
    runs, found = crcs, [(crcs, owners)]
    for size in range(2, longest + 1):
        runs = appended(runs[:-1], behind[size - 1:], lengths[size - 1:] + 1)
        inside = owners[size - 1:] == owners[:len(runs)]
        found.append((runs[inside], owners[:len(runs)][inside]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def with_features(docs: DataFrame, text_column: str, longest: int, buckets: int) -> DataFrame:
    """Replace the text by ``n_words`` and ``features``, the buckets of all its runs of words."""
    def slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        sizes = np.cumsum([len(text or "") for text in batch[text_column]])
        return (part for _, part in batch.groupby(sizes // SLICE_CHARS))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [normal_words(text) for text in batch[text_column]]
            counts = np.array([len(t) for t in texts], np.int64)
            owners = np.repeat(np.arange(len(texts)), counts)
            crcs, lengths = word_payloads([w for t in texts for w in t])
            if longest > 1 and len(crcs):
                crcs, owners = run_crcs(crcs, lengths, owners, longest)
                order = np.argsort(owners, kind="stable")
                crcs, owners = crcs[order], owners[order]
            ends = np.searchsorted(owners, np.arange(1, len(texts)))
            features = np.split((crcs % buckets).astype(np.int32), ends) if len(texts) else []
            yield batch.drop(columns=text_column).assign(n_words=counts, features=pd.Series(features, batch.index, object))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_column)
    return docs.mapInPandas(read, f"{kept}, n_words bigint, features array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features lie in each bucket: one number per bucket reaches the driver."""
    counts = np.zeros(buckets)
    for bucket, n in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent a bucket is in the target, each bucket counted once more."""
    size = len(corpus)
    share = (target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` more often.

    Features are runs of 1 to ``longest`` words, in lower case and without punctuation. Returns per row of ``docs``
    the id, n_features, weight, score and rank: 1, 2, 3... from the best score down (ties to the smaller id) for
    the drawn documents, null for all others. A null or empty text has no features and the weight 0. The noise
    depends on the id and ``seed`` alone, so a rerun draws the same; rows that repeat an id stay separate rows, and
    null ids share their noise. Without target texts, rare features of the corpus gain most.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    features = scratch.store(with_features(texts, "text", longest, buckets))
    wanted = with_features(target.select(F.col(f"`{text_column}`").alias("text"), F.lit(0).alias("id")), "text", longest, buckets)
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    @F.pandas_udf("bigint")
    def mean_gain(features: pd.Series) -> pd.Series:
        sizes = np.array([len(f) for f in features], np.int64)
        sums = np.concatenate([[0], np.cumsum(gain[np.concatenate([*features, np.empty(0, np.int32)]).astype(np.int64)])])
        ends = np.cumsum(sizes)
        return pd.Series((sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = features.select("id", F.size("features").cast("bigint").alias("n_features"), mean_gain("features").alias("weight"),
                             (F.col("n_words") >= min_words).alias("eligible")).withColumn("score", F.col("weight") + noise)
    ranked = numbered(scored, [F.desc("eligible"), F.desc("score"), F.asc("id")], "rank", scratch.path())
    drawn = percent * features.where(F.col("n_words") >= min_words).count() // 100
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
