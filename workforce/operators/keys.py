"""Keyed table maintenance as DataFrame operators.

A warehouse table here is an immutable DataFrame; each operator returns the table's next content,
which a job then writes as a new snapshot. Keys are matched NULL-safe (NULL equals NULL), so
reloading a batch whose key has a NULL part is idempotent.

Scale notes. One key (a pooled contract-staff record, for instance) may hold a large share of all
rows. ``latest_per_key`` therefore reduces with an aggregate, which Spark combines inside each
map task before the shuffle, so a hot key sends one row per task instead of all its rows to one
reducer. Surrogate ids are numbered in hash buckets of the key rather than over one global order.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching ``keys`` with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _key_frame(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    return df.select(*[F.col(k).alias(f"{alias}{i}") for i, k in enumerate(keys)])


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) does not occur in ``other``."""
    right = _key_frame(other, keys, "_k").distinct()
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(right[f"_k{i}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL-safe) occurs in ``other``."""
    right = _key_frame(other, keys, "_k").distinct()
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(right[f"_k{i}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key (NULL-safe): the row with the greatest ``order`` value, copied unchanged.

    ``order`` must be unique and non-NULL. Each column is taken with its own ``max_by`` over the
    same order, so all come from one row; as a grouped aggregate, partial aggregation collapses
    repeated keys before the shuffle, and columns a later step does not use are pruned from the
    scan (a single struct would keep them all).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.max(order).alias(order),
                                   *[F.max_by(c, order).alias(c) for c in rest])
    return picked.select(*df.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: str | None = None) -> DataFrame:
    """Insert the batch's new keys and overwrite existing ones with the batch row, NULLs included.

    Keys only in the target keep their row unchanged. When the batch repeats a key, the row with
    the greatest ``order`` wins (``order`` is required then); the order column is not written
    unless the target has it. The batch is read twice, so store it first if it is costly to compute.
    """
    if order is not None:
        batch = latest_per_key(batch, keys, order)
    # Only keys meet in the join, so a small batch is broadcast and the table is neither shuffled nor sorted.
    given = _key_frame(batch, keys, "_k")
    match = functools.reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)))
    return target.join(given, match, "left_anti").unionByName(batch.select(*target.columns))


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the batch rows whose key is not yet in the target; existing keys are left alone.

    A key repeated inside the batch is added once.
    """
    fresh = anti_join(batch.select(*target.columns).dropDuplicates(list(keys)), target, keys)
    return target.unionByName(fresh)


def unseen(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of ``incoming`` for each of its keys (NULL-safe) that ``existing`` lacks."""
    if set(incoming.columns) != set(keys):
        return anti_join(incoming.dropDuplicates(list(keys)), existing, keys)
    # Keys alone are told apart by one grouping, without the sorts and further shuffles of a join.
    both = existing.select(*keys, F.lit(True).alias("_known")).unionByName(
        incoming.select(*keys, F.lit(False).alias("_known")))
    return (both.groupBy(*keys).agg(F.bool_or("_known").alias("_known")).filter(~F.col("_known"))
            .select(*incoming.columns))


def assign_surrogate_ids(existing: DataFrame, incoming: DataFrame, keys: Sequence[str],
                         id_col: str, buckets: int | None = None) -> DataFrame:
    """Give keys of ``incoming`` not yet in ``existing`` new ids above every existing id.

    Returns the new rows only (incoming columns plus ``id_col``). Ids are positive, unique and
    deterministic for the same input: keys are hashed into ``buckets`` groups, numbered inside each
    group in key order, and each group is offset by the sizes of the groups before it. Only the
    per-group counts (one row per bucket) are combined in one place, never the rows.
    """
    spark = incoming.sparkSession
    keys = list(keys)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fresh = unseen(incoming, existing, keys)
    if spark.sparkContext.getCheckpointDir() is not None:
        # The new keys feed both the numbering and the bucket counts; writing them once to the
        # checkpoint folder spares finding them twice.
        fresh = fresh.checkpoint(eager=True)
    base = existing.agg(F.max(id_col)).first()[0] or 0
    fresh = fresh.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    numbered = fresh.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)))
    sizes = fresh.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    # offsets has at most `buckets` rows, so broadcasting it is bounded.
    with_ids = numbered.join(F.broadcast(offsets), "_bucket")
    return with_ids.withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_rn"))
                               .cast("bigint")).drop("_bucket", "_rn", "_offset")


def keep_or_assign_ids(existing: DataFrame, rows: DataFrame, keys: Sequence[str],
                       id_col: str) -> DataFrame:
    """Attach ids to ``rows`` (one per key): the existing id where the key is known, else a new one.

    ``existing`` must hold ``keys`` and ``id_col``. Reloading the same rows keeps every id.
    """
    keys = list(keys)
    known = existing.select(*[F.col(k).alias(f"_e{i}") for i, k in enumerate(keys)],
                            F.col(id_col).alias("_eid"))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_e{i}"))
        cond = c if cond is None else cond & c
    matched = (rows.join(known, cond, "inner")
               .select(*rows.columns, F.col("_eid").alias(id_col)))
    fresh = assign_surrogate_ids(existing, rows, keys, id_col)
    return matched.unionByName(fresh.select(*rows.columns, id_col))


def key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unique-key and not-null violations of ``keys``.

    'duplicate_key': one row per key value held by more than one row (NULL equal to NULL).
    'null_key': one row per key value with a NULL part. ``rows`` counts the rows holding it.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    dup = counts.filter(F.col("rows") > 1).select(F.lit("duplicate_key").alias("rule"), *keys,
                                                  "rows")
    nul = counts.filter(any_null).select(F.lit("null_key").alias("rule"), *keys, "rows")
    return dup.unionByName(nul)


def foreign_key_check(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` does not occur in the parent."""
    parent_keys = parent.select(F.col(key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return (child.filter(F.col(key).isNotNull())
            .join(parent_keys, F.col(key) == F.col("_pk"), "left_anti"))


def flag_orphans(rows: DataFrame, parent: DataFrame, key: str, flag: str = "failed",
                 label: str = "orphan") -> DataFrame:
    """``rows`` with ``flag`` set to ``label`` where a non-NULL ``key`` is absent from the parent.

    An existing flag is kept. Rows with a NULL key meet the parent under a hash of the row instead, so they
    never gather in the one shuffle partition that NULL keys hash to, and ``rows`` are computed only once.
    """
    parent_keys = parent.select(F.col(key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    spread = F.coalesce(key, F.xxhash64(*rows.columns).try_cast(rows.schema[key].dataType))
    # A hash may happen to be a parent's key; that changes nothing, as rows with a NULL key are no orphans.
    orphan = F.col(key).isNotNull() & F.col("_pk").isNull()
    return (rows.withColumn("_key", spread).join(parent_keys, F.col("_key") == F.col("_pk"), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.when(orphan, F.lit(label))))
            .select(*rows.columns))


def removal_outcomes(requests: DataFrame, employees: DataFrame, payments: DataFrame,
                     archived: DataFrame, reviews: DataFrame, trainings: DataFrame) -> DataFrame:
    """What becomes of each employee removal request.

    A request for an unknown employee is 'absent'. One for an employee with a payment that is not
    among the ``archived`` ones is 'refused'; otherwise it is 'deleted', and the employee's reviews
    and trainings go too. Payments are (EmployeeID, PaymentDate) pairs, a NULL date being a date of
    its own. Repeated requests act once. Trainings hold the id as text (see ``whole_id``).

    One row per requested employee: EmployeeID, outcome, reviews_removed, trainings_removed.
    """
    ids = requests.select("EmployeeID").filter(F.col("EmployeeID").isNotNull()).distinct()

    def requested(df: DataFrame) -> DataFrame:
        """Only the requested employees' rows, a short list next to the tables."""
        return df.join(ids, "EmployeeID", "left_semi")

    pair = ["EmployeeID", "PaymentDate"]
    left = anti_join(requested(payments.select(pair)), requested(archived.select(pair)), pair)
    known = requested(employees.select("EmployeeID")).distinct().withColumn("known", F.lit(True))
    paid = left.select("EmployeeID").distinct().withColumn("paid", F.lit(True))
    n_reviews = requested(reviews.select("EmployeeID")).groupBy("EmployeeID").agg(F.count("*").alias("n_reviews"))
    n_trainings = (requested(trainings.select(whole_id("EmployeeID").alias("EmployeeID")))
                   .groupBy("EmployeeID").agg(F.count("*").alias("n_trainings")))
    outcome = F.when(F.col("known").isNull(), "absent").when(F.col("paid"), "refused").otherwise("deleted")
    joined = ids
    for part in (known, paid, n_reviews, n_trainings):
        joined = joined.join(part, "EmployeeID", "left")

    def removed(count: str) -> Column:
        return F.when(F.col("outcome") == "deleted", F.coalesce(count, F.lit(0))).otherwise(0).cast("bigint")

    return joined.withColumn("outcome", outcome).select(
        "EmployeeID", "outcome", removed("n_reviews").alias("reviews_removed"),
        removed("n_trainings").alias("trainings_removed"))


def without_removed(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``rows`` without those of the employees whose removal request was granted."""
    gone = outcomes.filter(F.col("outcome") == "deleted").select(F.col("EmployeeID").alias("_gone"))
    owner = F.col("EmployeeID")
    if rows.schema["EmployeeID"].dataType.typeName() == "string":
        owner = whole_id(owner)
    return rows.join(gone, owner == F.col("_gone"), "left_anti")


def whole_id(text: Column | str) -> Column:
    """The id written in a text: ' 1234 ' and '1234.0' are 1234; NULL unless it is a whole number."""
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)(\.0*)?\s*\z", 1)
    return digits.try_cast("bigint")
