"""Grouping spelling variants with a dictionary of trie-node pairs.

The frequent words of a corpus form two tries, one read forwards and one backwards. Every prefix is then a node of
the first and every suffix a node of the second, and a place in a word is a pair of numbers: the node before it and
the node behind it. Two words that differ by one replaced character have the same pair around that character; a word
with one character more has, around it, the pair that the shorter word has at that place. So one grouping on pairs of
integers finds all words at distance one, without comparing any others. A group holds at most one word per character
of the alphabet, besides the shorter word.
"""

from __future__ import annotations

import math
import os.path
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

# Latin letters with and without accents.
WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Nodes that a task makes are counted below this bit; the number of the task is above it. The root is 0.
TASK_BIT = 40
# What a word is at a pair of nodes: it holds the pair without a gap, or with one character in between. Leaving out
# any of several equal characters in a row gives the same word, so only the first of them links a longer word.
WHOLE, GAP, FIRST_GAP = 0, 1, 2


def words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per word of every text, repeats included: the other columns and ``word``, A to Z in lower case.

    A null or empty text has no words. An existing column ``word`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_column, "word")]
    found = F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0))
    return docs.select(*(F.col(f"`{c}`") for c in kept), F.explode(found).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower()))


def with_path(rows: DataFrame, column: str, name: str, scratch: Scratch) -> DataFrame:
    """Add ``name``: the numbers of the trie nodes from the root to the distinct, non-empty string in ``column``.

    Each task builds the trie of one range of the sorted strings, in which a string adds the nodes that it doesn't
    share with the string before it. Prefixes that reach over the start of a range get their earlier number
    afterwards; for that, the driver sees the first and last string of every range. The last number of a path is
    the string's own, and these follow the order of the strings.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = TaskContext.get().partitionId() << TASK_BIT
        last, path = "", [0]
        for batch in batches:
            paths = []
            for text in batch[column]:
                shared = len(os.path.commonprefix([last, text]))
                path = [*path[:shared + 1], *range(made + 1, made + 1 + len(text) - shared)]
                made += len(text) - shared
                last = text
                paths.append(path)
            yield batch.assign(**{name: paths})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    ranges = rows.repartitionByRange(column).sortWithinPartitions(column)
    stored = scratch.store(ranges.mapInPandas(build, f"{schema}, {name} array<bigint>"))
    task = F.shiftright(F.element_at(name, -1), TASK_BIT)
    edges = stored.groupBy(task.alias("task")).agg(
        F.min(column).alias("first"), F.max(column).alias("last"), F.max_by(name, column).alias("path"))
    earlier: dict[int, int] = {}
    before = None
    for edge in edges.orderBy("task").toLocalIterator():
        if before:
            for depth in range(1, len(os.path.commonprefix([before["last"], edge["first"]])) + 1):
                node = before["path"][depth]
                earlier[(edge["task"] << TASK_BIT) + depth] = earlier.get(node, node)
        before = edge

    def renumber(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{name: [[earlier.get(n, n) for n in path] for path in batch[name]]})

    return stored.mapInPandas(renumber, stored.schema)


def node_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of a word between its characters (``WHOLE``) and around each of them."""
    for batch in batches:
        rows = []
        for word, n, before, behind in zip(batch["word"], batch["n"], batch["prefixes"], batch["suffixes"], strict=True):
            own, length = int(before[-1]), len(word)
            for i in range(length + 1):
                rows.append((before[i], behind[length - i], own, n, WHOLE))
                if i < length:
                    kind = GAP if i and word[i] == word[i - 1] else FIRST_GAP
                    rows.append((before[i], behind[length - i - 1], own, n, kind))
        yield pd.DataFrame(rows, columns=["prefix", "suffix", "word", "n", "kind"])


def near_words(frequent: DataFrame, scratch: Scratch) -> DataFrame:
    """How many words lie one edit from each word, and the most frequent of them.

    ``frequent`` has distinct, non-empty (word, n). Returns (number, word, n, n_near, best), where ``best`` is (n,
    minus the number) of the near word of largest n, the first in code-point order among equals, or null.
    """
    forward = with_path(frequent, "word", "prefixes", scratch)
    both = with_path(forward.withColumn("mirrored", F.reverse("word")), "mirrored", "suffixes", scratch)
    pairs = both.select("word", "n", "prefixes", "suffixes").mapInPandas(
        node_pairs, "prefix bigint, suffix bigint, word bigint, n bigint, kind int")
    member = F.struct("n", (-F.col("word")).alias("order"), "kind")
    groups = pairs.groupBy("prefix", "suffix").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    # Sorted by n, so the first gaps in a list are the most frequent words.
    groups = groups.select(F.sort_array("members", asc=False).alias("members")).select(
        F.filter("members", lambda m: m["kind"] != WHOLE).alias("gaps"),
        F.filter("members", lambda m: m["kind"] == FIRST_GAP).alias("longer"),
        F.get(F.filter("members", lambda m: m["kind"] == WHOLE), F.lit(0)).alias("shorter"))
    most = F.get("gaps", F.lit(0))

    def rank(m):
        return F.when(m.isNotNull(), F.struct(m["n"].alias("n"), m["order"].alias("order")))

    def with_gap(m):
        replaced = F.when(m["order"] == most["order"], F.get("gaps", F.lit(1))).otherwise(most)
        shortened = F.when(m["kind"] == FIRST_GAP, F.col("shorter"))
        return F.struct((-m["order"]).alias("number"),
                        (F.size("gaps") - 1 + shortened.isNotNull().cast("int")).alias("near"),
                        F.array_max(F.array(rank(replaced), rank(shortened))).alias("best"))

    whole = F.struct((-F.col("shorter")["order"]).alias("number"), F.size("longer").alias("near"),
                     rank(F.get("longer", F.lit(0))).alias("best"))
    found = groups.select(F.explode(F.concat(
        F.transform("gaps", with_gap), F.when(F.col("shorter").isNotNull(), F.array(whole)).otherwise(F.array())))
        .alias("found")).select("found.*")
    near = found.where("near > 0").groupBy("number").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))
    numbers = forward.select(F.element_at("prefixes", -1).alias("number"), "word", "n")
    return numbers.join(near, "number", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))


def spelling_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every frequent word.

    ``occurrences`` has one row per use of a ``word``; nulls and words of fewer than ``min_length`` characters or
    ``min_count`` uses are left out. Two words are near if they differ by exactly one inserted, deleted or replaced
    character. A word's form is its most frequent near word (the first in code-point order among equals), if that
    is at least ``ratio`` (more than 1) times as frequent as the word. Returns word, form (or null), root (the end
    of the chain of forms, the word itself without a form), n (uses), n_near (near words) and form_n (uses of the
    form, or null). Without frequent words the result is empty.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError("ratio must be above 1 and min_length at least 1")
    scratch = Scratch(occurrences.sparkSession, "spelling")
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    frequent = scratch.store(counted.where(F.col("n") >= min_count))
    form = F.when(F.col("best")["n"] >= ratio * F.col("n"), F.col("best"))
    table = scratch.store(near_words(frequent, scratch).select(
        "number", "word", "n", "n_near", form["n"].alias("form_n"), (-form["order"]).alias("form")))

    # Along a chain n grows by the ratio each time, which bounds its length; every join doubles the part followed.
    most = frequent.agg(F.max("n")).first()[0] or 1
    chain = math.log(max(most / min_count, 1), ratio) + 1
    roots = table.where("form is not null").select("number", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(chain)) + 1):
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        roots = scratch.store(roots.join(further, "root", "left").select(
            "number", F.coalesce("next", "root").alias("root")))
    names = table.select(F.col("number").alias("named"), F.col("word").alias("name"))
    rooted = table.join(roots, "number", "left")
    for column in ("form", "root"):
        rooted = rooted.join(names, F.col(column) == F.col("named"), "left").withColumn(column, F.col("name")).drop("named", "name")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
