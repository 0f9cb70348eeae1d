"""Cutting a corpus into shards that each hold the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A row's fractional rank says how far
through its source it lies; sorted by it, the sources interleave in proportion everywhere, so any
consecutive cut has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

RANGE_ROWS = 20_000  # rows that are ranked together, about; only the counts of such ranges are combined


def range_bits(rows: int) -> int:
    """How many leading bits of a hash cut so many rows into ranges."""
    return max(rows // RANGE_ROWS, 1).bit_length()


def numbered(rows: DataFrame, groups: list[str], bucket: str, order: list, name: str) -> DataFrame:
    """Number rows from 0 within ``groups`` in the order of ``bucket``, then ``order``.

    Each bucket is ranked on its own and shifted by the number of rows in earlier buckets, so that no task
    sorts a whole group. Adds the number as ``name`` and the group's row count as ``<name>_of``.
    """
    within = Window.partitionBy(*groups, bucket)
    rows = rows.withColumn("in_bucket", F.row_number().over(within.orderBy(*order)) - 1)
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(*groups, bucket).agg(F.count("*").alias("rows")).select(
        *(F.col(c).alias(f"shift_{c}") for c in [*groups, bucket]),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("shift"), F.sum("rows").over(whole).alias(f"{name}_of"))
    match = [F.col(f"shift_{c}").eqNullSafe(F.col(c)) for c in [*groups, bucket]]
    return rows.join(shifts, match).withColumn(name, F.col("in_bucket") + F.col("shift")).drop(
        "in_bucket", "shift", *(f"shift_{c}" for c in [*groups, bucket]))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id",
                       source_column: str = "source") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    Shards differ by at most one row, and each holds every source's share to within about a row. Null is a
    source of its own. Rows that repeat an id stay separate rows; equal rows are interchangeable. Columns
    named ``shard`` or ``slot`` are replaced; all others are kept as they are.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    quoted = [F.col("`" + c.replace("`", "``") + "`") for c in columns]
    # Rows are stored with a number of their own. Only ids and hashes are ranked; the rows join them at the end.
    rows = scratch.store(docs.select(F.struct(*quoted).alias("row"), F.monotonically_increasing_id().alias("key")))
    bits = range_bits(rows.count())
    keys = rows.select("key", F.col("row")[source_column].alias("source"), F.col("row")[id_column].alias("id"))
    keys = keys.withColumn("draw", F.xxhash64("id", F.lit(seed)))
    # The top bits of the hash, so that ranges follow its order.
    keys = keys.withColumn("range", F.shiftright("draw", 64 - bits))
    keys = scratch.store(numbered(keys, ["source"], "range", ["draw", "id"], "rank"))
    place = (F.col("rank") + 0.5) / F.col("rank_of")
    keys = keys.select("key", "source", "draw", "id", place.alias("place"), F.floor(place * 2 ** bits).alias("range"))
    keys = numbered(keys, [], "range", ["place", "source", "draw", "id"], "position")
    first = F.expr(f"(shard * position_of + {shards - 1}) div {shards}")
    keys = keys.withColumn("shard", F.expr(f"(position * {shards}) div position_of")).select(
        "key", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))
    return rows.join(keys, "key").select("row.*", "shard", "slot")
