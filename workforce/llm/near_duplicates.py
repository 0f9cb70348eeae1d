"""Near-duplicate documents by HyperMinHash signatures, banding and exact confirmation.

A document is the set of its word shingles. One hash per shingle picks a bucket and a value; each
bucket keeps its smallest value as a 16-bit register: the count of leading zeros and the mantissa
bits behind them. Bands of registers find candidate pairs, the registers estimate their Jaccard
similarity (corrected for accidental register collisions), and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.llm.components import connected_components
from workforce.llm.storage import Scratch

BANDS = 24
ROWS = 5  # registers in a band; two sets of similarity 0.8 share no band once in 14,000 pairs
BUCKETS = BANDS * ROWS
MANTISSA = 10  # bits kept behind the leading one; 6 more bits count the leading zeros
BLOCK = 4000  # asking, and stored, members of a bucket whose registers one task compares at once
PART = 500  # asking, and stored, members whose texts one task compares at once
CELL = ["key", "asked", "block"]
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``words``-word shingles.

    Words are what ASCII white space separates, with A-Z in lower case. A text of fewer words is one
    shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(each))
    mixed = np.zeros(len(each) - width + 1, np.uint64)
    for i in range(width):
        mixed = scramble(mixed * np.uint64(0x9E3779B97F4A7C15) + each[i:len(each) - width + 1 + i])
    return np.unique(mixed)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fill_order() -> np.ndarray:
    """For each bucket, the order in which it looks for a filled bucket to borrow from."""
    draw = np.random.default_rng(11)
    return np.stack([draw.permutation(BUCKETS) for _ in range(BUCKETS)])


FILL = fill_order()


def registers(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers (16 bits each) of a non-empty set of shingle hashes.

    An empty bucket borrows the register of another; every document looks in the same order, so that
    similar small sets borrow alike.
    """
    bucket = ((hashes >> np.uint64(40)) * np.uint64(BUCKETS)) >> np.uint64(24)
    low = hashes & np.uint64((1 << 40) - 1)
    least = np.full(BUCKETS, 1 << 40, np.uint64)
    np.minimum.at(least, bucket.astype(np.int64), low)
    filled = least < np.uint64(1 << 40)
    bits = np.frexp(least.astype(np.float64))[1]  # position of the leading one
    zeros = np.where(least == 0, 40, 40 - bits)
    shift = bits - 1 - MANTISSA
    value = least.astype(np.int64)
    mantissa = np.where(shift >= 0, value >> np.maximum(shift, 0), value << np.maximum(-shift, 0))
    packed = ((zeros << MANTISSA) | (mantissa & ((1 << MANTISSA) - 1))).astype(">u2")
    if not filled.all():
        lender = FILL[np.arange(BUCKETS), filled[FILL].argmax(axis=1)]
        packed = np.where(filled, packed, packed[lender]).astype(">u2")
    return packed


def sign(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingles(text, words)
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None,
                         registers(found).tobytes() if len(found) else None))
        yield pd.DataFrame({"id": batch["id"]}).join(
            pd.DataFrame(rows, columns=["n", "digest", "registers"], index=batch.index))


def expected_collisions(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Chance that a bucket of two unrelated sets of n and m shingles holds equal registers."""
    a, b = np.maximum(n / BUCKETS, 1)[:, None], np.maximum(m / BUCKETS, 1)[:, None]
    edge = 2.0 ** -np.arange(41)
    inside = (1 - edge[1:]) ** (a + b - 1) - (1 - edge[:-1]) ** (a + b - 1)
    return (edge[1:] / 2 ** MANTISSA * a * b / (a + b - 1) * inside).sum(axis=1)


def agreement(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the share of equal registers, less accidental collisions."""
    chance = expected_collisions(n, m)
    return ((left == right).mean(axis=-1) - chance) / (1 - chance)


def least_estimate(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The estimate that a pair of similarity ``percent`` misses by five standard errors."""
    t = percent / 100
    return t - 5 * np.sqrt(t * (1 - t) / np.minimum(np.minimum(n, m), BUCKETS))


def reaches(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def unpacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), ">u2").reshape(-1, BUCKETS)


def compare(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs whose registers don't rule the similarity out."""
    for batch in batches:
        if len(batch):
            n, m = batch["a_n"].to_numpy(), batch["b_n"].to_numpy()
            estimate = agreement(unpacked(batch["a_reg"]), unpacked(batch["b_reg"]), n, m)
            batch = batch[estimate >= least_estimate(n, m, percent)]
        yield batch[["a", "b"]]


def confirm(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Pairs whose full shingle sets reach the similarity."""
    last: tuple = (None, None)
    for batch in batches:
        keep = []
        for a, left, right in zip(batch["a"], batch["a_text"], batch["b_text"], strict=True):
            if last[0] != a:
                last = (a, shingles(left, words))
            keep.append(reaches(last[1], shingles(right, words), percent))
        yield batch[np.array(keep, bool)][["a", "b"]]


def possible(asking: pd.DataFrame, block: pd.DataFrame, percent: int) -> Iterator[np.ndarray]:
    """For each asking member, the places in the block of other components' members that may be similar."""
    if len(asking) and len(block):
        stored, n, component = unpacked(block["registers"]), block["n"].to_numpy(), block["component"].to_numpy()
        for c, size, own in zip(asking["component"], asking["n"], unpacked(asking["registers"]), strict=True):
            other = np.flatnonzero((component != c) & (np.minimum(n, size) * 100 >= np.maximum(n, size) * percent))
            size = np.full(len(other), size)
            yield other[agreement(own, stored[other], size, n[other]) >= least_estimate(size, n[other], percent)]


def screen_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The members that have a possible partner in their block, in parts small enough to compare texts.

    Members are listed, not pairs: a group of texts that are all nearly similar has too many pairs.
    """
    asking, block = rows[rows["asks"]], rows[~rows["asks"]]
    width = -(-len(block) // PART)
    hits = [np.zeros((len(side), -(-len(other) // PART)), bool) for side, other in ((asking, block), (block, asking))]
    for i, near in enumerate(possible(asking, block, percent)):
        hits[0][i, near // PART] = True
        hits[1][near, i // PART] = True
    found = []
    for side, hit in zip((asking, block), hits, strict=True):
        place, other = np.nonzero(hit)
        part = place // PART * width + other if side is asking else other * width + place // PART
        found.append(side.iloc[place].assign(part=part))
    return pd.concat(found)[[*CELL, "part", "id", "component", "asks", "n", "registers"]]


def search_part(rows: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Links between asking members and stored members of other components."""
    asking, block = rows[rows["asks"]], rows[~rows["asks"]]
    sets = [shingles(t, words) for t in block["text"]]
    ids, links = block["id"].to_numpy(), []
    for i, text, near in zip(asking["id"], asking["text"], possible(asking, block, percent), strict=False):
        own = shingles(text, words) if len(near) else None
        links += [(i, ids[j]) for j in near if reaches(own, sets[j], percent)]
    return pd.DataFrame(links, columns=["a", "b"])


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members (key, id, component, asks) of each bucket to pairs of an asking and a stored block.

    Every asking member meets every member of its bucket in one pair of blocks; no pair holds many more than
    ``BLOCK`` of either. Buckets with a single component are left out.
    """
    counts = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.count_if("asks") / BLOCK).cast("int").alias("askers"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all"))
    members = members.join(counts.where("low != high and askers > 0").drop("low", "high"), "key")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    asking = members.where("asks").withColumn("asked", own("askers")).withColumn("block", every("all"))
    stored = members.withColumn("asks", F.lit(False)).withColumn("asked", every("askers")).withColumn("block", own("all"))
    return asking.unionByName(stored).drop("askers", "all")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when 100 * |common shingles| >= percent * |all their shingles|;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks that document.
    Texts that are null or hold no word are linked with nothing, and so are rows without an id,
    which count as kept. Rows that repeat an id are one document. Only the two named columns are
    read. Equal shingle sets are one class, so copies cost no pairs.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = scratch.store(texts.mapInPandas(
        partial(sign, words=words), f"id {kind}, n bigint, digest binary, registers binary"))
    classes = scratch.store(signed.where("n > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers")))

    links = near_links(classes, texts, words, percent, scratch)
    labels = classes.select("digest", "id").join(links, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n", "digest").join(labels, "digest", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_links(classes: DataFrame, texts: DataFrame, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """(id, component) of the classes that are linked with another one.

    Listing all pairs of a band bucket would cost the square of its size. So every member is first
    compared with its bucket's hub, the member that shares most buckets with others; that connects
    nearly all of a group of copies. Only members outside the hub's component then search the rest
    of their bucket, block by block: first by registers, then by the texts of those with a possible
    partner. Only links come out of that search.
    """
    # Different sets of similarity p % have n shingles with n / (n + 1) >= p / 100 at least.
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("registers"), i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    banded = classes.where(F.col("n") * (100 - percent) >= percent).select("id", F.explode(keys).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.store(banded.join(shared, "key"))
    signatures = classes.select("id", "n", "registers")
    wanted = scratch.store(texts.join(members.select("id").distinct(), "id", "left_semi")
                           .dropDuplicates(["id"]).join(signatures, "id"))

    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = scratch.store(members.join(weight, "id").groupBy("key").agg(
        F.min(F.struct(-F.col("weight"), "id")).alias("hub")).select("key", F.col("hub.id").alias("hub")))
    members = members.join(hubs, "key")
    pairs = members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = scratch.store(similar(pairs, signatures, wanted, words, percent))
    labels = scratch.store(connected_components(links, scratch))

    for end in ("id", "hub"):
        label = labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
        members = members.join(label, end, "left").withColumn(f"{end}_component", F.coalesce(f"{end}_component", end))
    members = scratch.store(members.where("id != hub").select(
        "key", "id", F.col("id_component").alias("component"),
        (F.col("id_component") != F.col("hub_component")).alias("asks")))
    kind = members.schema["id"].dataType.simpleString()

    def screen(rows: pd.DataFrame) -> pd.DataFrame:
        return screen_block(rows, percent)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return search_part(rows, words, percent)

    near = scratch.store(in_blocks(members).join(signatures, "id").groupBy(*CELL).applyInPandas(
        screen, f"key bigint, asked int, block int, part int, id {kind}, component {kind}, asks boolean, n bigint, "
                "registers binary"))
    more = near.join(wanted.select("id", "text"), "id").groupBy(*CELL, "part").applyInPandas(
        search, f"a {kind}, b {kind}")
    return connected_components(links.unionByName(more), scratch)


def similar(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The linked ones of the pairs (a, b), by the register estimate and then the exact test."""
    for side in ("a", "b"):
        pairs = pairs.join(signatures.select(
            F.col("id").alias(side), F.col("n").alias(f"{side}_n"), F.col("registers").alias(f"{side}_reg")), side)
    # The smaller set holds at least that share of the larger one.
    sized = pairs.where(F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
    kind = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("a", "b"))
    pairs = sized.mapInPandas(partial(compare, percent=percent), kind)
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text")), side)
    return pairs.mapInPandas(partial(confirm, words=words, percent=percent), kind)
