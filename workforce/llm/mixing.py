"""Mixing sources to target shares by entropy balancing.

Among all ways to weight documents so that every source supplies its target number of words, entropy
balancing takes the one closest (in relative entropy) to taking every document once. Its weights are
exponentials: a document's rate is exp(multiplier * size), with one multiplier per source, and no rate
exceeds the limit of copies. So a source that must shrink gives up long documents first, and one that
must grow repeats them first. Newton's method finds all multipliers at once, each step being one sum over
the documents' sizes. The rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from workforce.llm.sharding import numbered, range_bits
from workforce.llm.storage import Scratch

MAX_COPIES = 3
MAX_STEPS = 60
TOLERANCE = 1e-6  # relative distance from a target at which Newton's method ends
STEPS_PER_OCTAVE = 8  # size classes per doubling of the document size


def source_targets(sources: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to the sources (source, weight, source_size), one row each.

    All words are shared out by weight, but no source gets more than ``limit`` times its own size; the
    excess goes to the others by weight. Sources are taken in the order of ``room``, the words per weight
    at which they are full. ``level`` is what is left per weight when all earlier ones are full; it is
    highest at the first source that isn't filled by it, and that is what all later sources get.
    """
    room = F.col("source_size") * limit / F.col("weight")
    full = Window.orderBy(room, F.col("source").asc_nulls_first())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    taken = F.coalesce(F.sum(F.col("source_size") * limit).over(before), F.lit(0))
    gone = F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - taken) / (F.sum("weight").over(everything) - gone)
    ranked = sources.select("*", room.alias("room"), level.alias("level"))
    common = F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(everything)
    share = F.least(F.col("room"), F.coalesce(common, F.col("room"))) * F.col("weight")
    return ranked.select(*sources.columns, share.cast("double").alias("target"))


def rate(multiplier: Column, size: Column) -> Column:
    """How often documents of a size are taken."""
    return F.exp(F.least(multiplier * size, F.lit(math.log(MAX_COPIES))))


def newton_step(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Move every source's ``multiplier`` towards its target; ``gap`` says how far off the old one is.

    The gap is the logarithm of the words taken over the target. The root stays between ``low`` and ``high``, which
    close in with every step; a Newton step that leaves them is replaced by one into their middle.
    """
    columns = ["source", "source_size", "target", "low", "high", "multiplier"]
    words, m = F.col("n") * F.col("size") * rate(F.col("multiplier"), F.col("size")), F.col("multiplier")
    free = m * F.col("size") < math.log(MAX_COPIES)
    sums = sizes.withColumnRenamed("source", "s").join(sources, F.col("s").eqNullSafe(F.col("source"))).groupBy(*columns).agg(
        F.sum(words).alias("taken"), F.sum(F.when(free, words * F.col("size")).otherwise(0.0)).alias("slope"))
    gap = F.log(F.col("taken") / F.col("target"))
    low, high = F.when(gap <= 0, m).otherwise(F.col("low")), F.when(gap >= 0, m).otherwise(F.col("high"))
    newton = m - gap * F.try_divide("taken", "slope")
    # Multipliers above 0 differ by orders of magnitude, as sizes do.
    middle = F.when(low >= 0, F.sqrt(F.greatest(low, F.lit(1e-9)) * high)).otherwise((low + high) / 2)
    moved = F.when(F.abs(gap) < TOLERANCE, m).when((newton > low) & (newton < high), newton).otherwise(middle)
    return sums.select("source", "source_size", "target", low.alias("low"), high.alias("high"),
                       moved.alias("multiplier"), gap.alias("gap"))


def balance(sizes: DataFrame, sources: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``multiplier`` to the sources (source, source_size, target), null for those without words.

    ``sizes`` holds (source, size, n), the number of documents of each size.
    """
    shrink = F.log(F.col("target") / F.col("source_size"))
    most = math.log(MAX_COPIES)  # at this multiplier even a document of one word is taken as often as possible
    full = shrink > most - TOLERANCE
    state = scratch.store(sources.where("source_size > 0 and target > 0").select(
        "source", "source_size", "target", F.least(shrink, F.lit(0.0)).alias("low"),
        F.when(shrink > 0, most).otherwise(0.0).alias("high"), F.when(full, most).otherwise(0.0).alias("multiplier")))
    sizes = sizes.where("size > 0")
    for _ in range(MAX_STEPS):
        progress = Observation()
        state = scratch.store(newton_step(sizes, state).observe(progress, F.max(F.abs("gap")).alias("gap")).drop("gap"))
        if (progress.get["gap"] or 0.0) < TOLERANCE:
            break
    # Sums of fractions depend on their order; rounding hides that, so that reruns agree.
    found = state.select(F.col("source").alias("s"), F.round("multiplier", 12).alias("multiplier"))
    return sources.join(found, F.col("s").eqNullSafe(F.col("source")), "left").drop("s")


def mix(docs: DataFrame, weights: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``copies`` (0 to 3) to documents (doc_id, source, size), with their source's size and target.

    ``weights`` holds (source, weight) with a positive weight for every source; null is a source too.
    Documents without words take no part and get no copy. Every source is cut into classes of documents of
    nearly one size. Going from large to small ones, each class gets the number of copies that its rates
    and the words still owed by earlier classes ask for, so that rounding errors don't add up; within a class
    the copies go round in a fixed random order. Rows that repeat an id are separate documents.
    """
    docs = scratch.store(docs.select("doc_id", "source", F.col("size").cast("bigint").alias("size")))
    sizes = scratch.store(docs.groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    sources = sources.join(weights.withColumnRenamed("source", "s"), F.col("s").eqNullSafe(F.col("source"))).drop("s")
    sources = scratch.store(balance(sizes, scratch.store(source_targets(sources)), scratch))

    level = F.when(F.col("size") > 0, F.floor(F.log2(F.col("size").cast("double")) * STEPS_PER_OCTAVE)).cast("int")
    wanted = F.coalesce(F.col("n") * F.col("size") * rate(F.col("multiplier"), F.col("size")), F.lit(0.0))
    known = sources.select(F.col("source").alias("s"), "source_size", "target", "multiplier")
    classes = sizes.join(known, F.col("s").eqNullSafe(F.col("source"))).groupBy(
        "source", "source_size", "target", level.alias("level")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("size")).alias("words"), F.sum(F.round(wanted * 1000).cast("bigint")).alias("wanted"))
    order = F.struct(-F.coalesce("level", F.lit(-1)).alias("o"), "level", "n", "words", (F.col("wanted") / 1000).alias("wanted"))
    shared = classes.groupBy("source", "source_size", "target").agg(F.array_sort(F.collect_list(order)).alias("classes"))
    shared = scratch.store(shared.select(F.col("source").alias("s"), "source_size", "target", F.explode(share_out()).alias("c")).select(
        "s", "source_size", "target", F.col("c.level").alias("l"), F.col("c.copies").alias("total")))

    draw = F.xxhash64("doc_id")
    rows = docs.select("*", level.alias("level"), draw.alias("draw"), F.shiftright(draw, 64 - range_bits(docs.count())).alias("range"))
    rows = numbered(rows, ["source", "level"], "range", ["draw", "doc_id", "size"], "rank")
    copies = F.floor(F.col("total") / F.col("rank_of")) + (F.col("rank") < F.col("total") % F.col("rank_of")).cast("bigint")
    return rows.join(shared, F.col("s").eqNullSafe(F.col("source")) & F.col("l").eqNullSafe(F.col("level"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def share_out() -> Column:
    """The size classes of a source with their numbers of copies, from the largest documents to the smallest."""
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<level:int,copies:bigint>>").alias("done"))

    def give(state: Column, c: Column) -> Column:
        due = state["owed"] + c["wanted"]
        copies = F.when(c["words"] > 0, F.round(due * c["n"] / c["words"])).otherwise(0)
        copies = F.greatest(F.lit(0), F.least(copies, c["n"] * MAX_COPIES)).cast("bigint")
        return F.struct((due - copies * c["words"] / c["n"]).alias("owed"), F.concat(
            state["done"], F.array(F.struct(c["level"].alias("level"), copies.alias("copies")))).alias("done"))

    return F.aggregate("classes", start, give, lambda state: state["done"])


def repeating_weights(docs: DataFrame, pattern: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, take the pattern's weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(w) for w in pattern))
    return docs.select("source").distinct().select(
        "source", F.element_at(weights, (place % len(pattern) + 1).cast("int")).alias("weight"))
