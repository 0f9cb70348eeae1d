"""The corpus pipeline, whole and by stage, on small made-up documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# Columns behind the source have names that the stages use themselves.
DOCS = "doc_id bigint, text string, lang string, source string, copies int, score double, row string, size string"


def sentence(seed: int, n: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def document(i: int | None, text: str | None, source: str | None = "a") -> tuple:
    return i, text, "xx", source, None, None, "kept", None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    bench = [("q1", sentence(900)), ("q2", None), (None, "never searched for")]
    spark.createDataFrame(bench, "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    docs = [document(i, sentence(i), "ab"[i % 2]) for i in range(40)]
    docs += [document(100, sentence(0)), document(101, sentence(1).upper()), document(102, sentence(900) + " end"),
             document(103, None), document(104, ""), document(105, "12 345", None)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{out}/documents.parquet")
    return out


def test_pipeline_drops_copies_leaks_and_texts_without_language(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*(c.strip().split(" ")[0] for c in DOCS.split(",")), "shard", "slot"]
    rows = out.collect()
    assert {r.doc_id for r in rows} <= set(range(40))
    words = Counter()
    for r in rows:
        words[r.source] += 40
    # Both sources hold 800 words; they share all 1600 as 5 to 2.
    assert words["a"] == pytest.approx(1600 * 5 / 7, abs=40) and words["b"] == pytest.approx(1600 * 2 / 7, abs=40)
    assert all(r.row == "kept" and r.copies is None for r in rows)


def test_stages_take_repeated_rows_and_missing_ids(spark, folder):
    docs = spark.createDataFrame([document(1, sentence(1)), document(1, sentence(1)), document(2, sentence(1)),
                                  document(None, sentence(3)), document(4, None)], DOCS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert Counter(r.doc_id for r in kept.collect()) == {1: 2, None: 1, 4: 1}
    # One source keeps its size, so every document with words is taken once.
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert Counter(r.doc_id for r in mixed.collect()) == {1: 2, 2: 1}


def test_stages_take_empty_tables(spark, folder):
    none = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).isEmpty()
