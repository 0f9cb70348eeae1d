"""Tables that are written again and again: merged stream batches, level storage, undisturbed readers."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.operators import snapshots
from workforce.operators.keys import latest_per_key, upsert
from workforce.plans import warehouse
from workforce.sources.tables import read_source
from workforce.streaming import batches
from workforce.streaming.batches import BatchTable

VALUES = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])


def newest(rows):
    return latest_per_key(rows, ["key"], "value")


def test_fifty_batches_are_read_as_one(spark, tmp_path):
    table = BatchTable(str(tmp_path), VALUES, newest)

    def rows(batch: int):
        return spark.createDataFrame([(batch % 7, batch), (100 + batch, 0)], VALUES).coalesce(1)

    for batch in range(52):
        table.write(rows(batch), batch)
    want = {(k, max(b for b in range(52) if b % 7 == k)) for k in range(7)} | {(100 + b, 0) for b in range(52)}
    assert {tuple(r) for r in table.read(spark).collect()} == want
    opened = table.later(spark, snapshots.current_version(spark, f"{tmp_path}/merged")).select(F.input_file_name())
    assert {r[0].split("/")[-2] for r in opened.collect()} == {"slot=50", "slot=51"}
    # A retried batch changes nothing, whether it stopped before or after it merged the table.
    table.write(rows(51), 51)
    table.write(rows(49), 49)
    assert {tuple(r) for r in table.read(spark).collect()} == want


def test_folders_of_merged_batches_are_used_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FOLDERS", 4)
    with pytest.raises(ValueError, match="merged"):
        BatchTable(str(tmp_path), VALUES, newest, every=3)
    for batch in range(11):
        # The interval may change between runs.
        BatchTable(str(tmp_path), VALUES, newest, every=1 + batch % 2).write(
            spark.createDataFrame([(batch, batch)], VALUES).coalesce(1), batch)
        stored = BatchTable(str(tmp_path), VALUES, newest, every=2).read(spark)
        assert {tuple(r) for r in stored.collect()} == {(b, b) for b in range(batch + 1)}


def test_a_reader_of_the_last_version_is_not_disturbed(spark, tmp_path):
    for load in range(6):
        snapshots.write_snapshot(spark.range(load, load + 3).select(F.col("id").alias("key"), F.col("id").alias("value")), str(tmp_path))
        if load == 2:
            reader = snapshots.read_snapshot(spark, str(tmp_path), VALUES)
    assert sorted(r.key for r in reader.collect()) == [2, 3, 4]
    assert sorted(r.key for r in snapshots.read_snapshot(spark, str(tmp_path), VALUES).collect()) == [5, 6, 7]
    assert snapshots.current_version(spark, str(tmp_path)) == 5 and snapshots.current_version(spark, str(tmp_path), before=4) == 3


def test_repeated_loads_take_no_more_space(spark, small, tmp_path):
    wh = warehouse.Warehouse(str(tmp_path))
    payroll, reviews = read_source(spark, small, "payroll"), read_source(spark, small, "reviews")
    sizes = []
    for _ in range(10):
        employees = warehouse.load_employees(payroll, wh)
        warehouse.load_reviews(reviews, employees, wh)
        stored = [p for p in Path(wh.root).rglob("part-*.parquet")]
        sizes.append(sum(p.stat().st_size for p in stored if spark.read.parquet(str(p)).count()))
    assert max(sizes[4:]) < 1.05 * sizes[3]


def test_upsert_broadcasts_a_small_batch(spark, tmp_path, capsys):
    target = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], VALUES)
    batch = spark.createDataFrame([(2, 21, 1), (2, 22, 2), (None, None, 3), (4, 40, 4)], "key bigint, value bigint, seq bigint")
    result = upsert(target, batch, ["key"], order="seq")
    assert sorted(map(str, map(tuple, result.collect()))) == ["(1, 10)", "(2, 22)", "(4, 40)", "(None, None)"]
    batch.write.parquet(str(tmp_path / "batch"))
    batch = spark.read.parquet(str(tmp_path / "batch"))
    table = spark.range(10 ** 7).select(F.col("id").alias("key"), F.col("id").alias("value"))
    upsert(table, batch, ["key"], order="seq").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
