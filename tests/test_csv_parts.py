"""Large CSV files read or written in parts are the same as those read or written as a whole."""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from workforce.sources import files
from workforce.sources.csv_parts import is_open, is_record


def test_open_fields():
    assert [is_open(line, False) for line in ('a,b', '"a', 'a,"b', '"a"', '"a""', '"",x', '"""a""",', '5" pipe,"', 'x,""')] == [
        False, True, True, False, True, False, False, True, False]
    assert [is_open(line, True) for line in ('', 'a""b', 'a",b', 'a","b', '"', '""', '""",x')] == [
        True, True, False, True, False, True, False]


def test_lines_that_are_records(spark):
    """Spark's expression and the rules for joining lines agree on every short line."""
    lines = ["".join(chars) for n in range(8) for chars in itertools.product('a,"', repeat=n)]
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", is_record(F.col("line"))).collect()
    assert [line for line, whole in got if whole == is_open(line, False)] == []
    odd = {"a\r": True, "\r": True, "a\rb": False, "a\r\r": False, "  ": False, "\t\r": False, '"' + 'x""' * 50_000 + '"': True}
    got = spark.createDataFrame([*odd.items()], "line string, whole boolean")
    assert got.where(is_record(F.col("line")) != F.col("whole")).count() == 0


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_file_without_line_breaks_in_fields_is_read_by_spark_alone(spark, tmp_path, end):
    lines = ["id,first,second", '1,"a, b","say ""hi"""', "", '2,,""', '3,5" pipe,x', "4, ü ,名", "4, ü ,名", "id,first,second"]
    Path(tmp_path, "plain.csv").write_text(end.join(lines), newline="")
    whole = files.read_csv(spark, str(tmp_path), None)
    cut = files.read_csv(spark, str(tmp_path), None, split_over=10)
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect())) and cut.count() == 6
    plan = cut._jdf.queryExecution().toString()
    assert "MapInPandas" not in plan and "Join" not in plan


def test_line_of_white_space_is_a_row(spark, tmp_path):
    Path(tmp_path, "spaces.csv").write_text("text\na\n  \n\nb\n")
    got = files.read_csv(spark, str(tmp_path), None, split_over=1)
    assert sorted(r.text for r in got.collect()) == ["  ", "a", "b"]


@pytest.mark.parametrize("part", ["150b", "4k", "1m"])
def test_parts_give_the_same_rows(spark, tmp_path, part):
    draw = random.Random(part)
    texts = ["plain", 'say "hi"', "two\nlines", "\n", '"\n"', "a,\"b\n,\"", "", None, "x\r\ny", "long\n" * 60, '",', "ü 名"]
    rows = [(i, draw.choice(texts), draw.choice(texts)) for i in range(700)]
    source = spark.createDataFrame(rows, "id int, first string, second string")
    for n in (1, 2):
        files.write_csv(source.where(f"id % 2 = {n - 1}"), f"{tmp_path}/{n}", single_file=True)
    # An unquoted quote inside a field is text.
    (tmp_path / "odd.csv").write_text('id,first,second\r\n-1,5" pipe,"a\r\nb"\r\n\r\n-2,"x","y"')
    paths = [f"{tmp_path}/1", f"{tmp_path}/2", f"{tmp_path}/odd.csv"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        for schema in (source.schema, None):
            whole = files.read_csv(spark, paths, schema)
            cut = files.read_csv(spark, paths, schema, split_over=100)
            assert cut.schema.simpleString() == whole.schema.simpleString()
            got = cut.collect()
            assert sorted(map(str, got)) == sorted(map(str, whole.collect())) and len(got) == 702
        assert (cut.rdd.getNumPartitions() > 20) == (part == "150b")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_many_tasks_write_one_file(spark, tmp_path, scheme):
    texts = ["plain", 'say "hi"', "two\nlines", "", None, " a,b ", "ü 名"]
    rows = spark.createDataFrame([(i, texts[i % 7]) for i in range(500)], 'id int, `a "b", c` string').repartition(5, "id")
    files.write_csv(rows, f"{tmp_path}/whole", single_file=True)
    files.write_large_csv(rows, f"{scheme}{tmp_path}/large")
    [whole], [large] = (list(Path(tmp_path, name).glob("*.csv")) for name in ("whole", "large"))
    assert large.read_bytes().splitlines()[0] == whole.read_bytes().splitlines()[0]
    assert sorted(large.read_bytes().splitlines()) == sorted(whole.read_bytes().splitlines())
    got = files.read_csv(spark, f"{scheme}{tmp_path}/large", rows.schema)
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))


def test_no_task_writes_all_rows_of_a_large_file(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    rows = spark.range(0, 100, 1, 4).select("id", task("id").alias("task"))
    files.write_large_csv(rows, f"{tmp_path}/large")
    got = files.read_csv(spark, f"{tmp_path}/large", rows.schema).groupBy("task").count()
    assert sorted(map(tuple, got.collect())) == [(0, 25), (1, 25), (2, 25), (3, 25)]


def test_large_file_without_rows_has_a_header(spark, tmp_path):
    rows = spark.createDataFrame([], "id int, text string")
    files.write_large_csv(rows, f"{tmp_path}/large")
    assert Path(tmp_path, "large/part-00000.csv").read_text() == "id,text\n"


def test_storage_that_is_not_mounted(spark, tmp_path):
    """A path that only Spark can open takes a file written by one task."""
    rows = spark.range(0, 100, 1, 4)
    spark.conf.set("fs.viewfs.mounttable.store.link./data", f"file:{tmp_path}")
    try:
        files.write_large_csv(rows, "viewfs://store/data/large")
    finally:
        spark.conf.unset("fs.viewfs.mounttable.store.link./data")
    [file] = Path(tmp_path, "large").glob("*.csv")
    assert sorted(file.read_text().split()) == sorted(["id", *map(str, range(100))])
