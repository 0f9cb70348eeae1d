"""Preparing a document corpus for training, stage by stage.

Documents in no known language are dropped, one document of each group of near duplicates stays, documents made of
benchmark passages go, sources are mixed to their weights, and the result is dealt into shards. Each stage reads
the stored table of the stage before, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm import decontamination, language, mixing, sharding
from workforce.llm.near_duplicates import near_duplicates
from workforce.llm.queries import SHARDS, word_count
from workforce.llm.storage import Scratch
from workforce.sources.tables import read_source


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a language that the corpus labels."""
    return language.identify(docs, docs).where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Documents without words or without an id stay. Rows that repeat an id are one document: they stay or go together.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    found = decontamination.benchmark_hits(docs, read_source(spark, folder, "benchmark"))
    return found.where(~decontamination.contaminated()).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that sources supply their shares of all words.

    Documents without words or without an id are left out. Rows that repeat an id all get the most copies that one
    of them gets.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    copies = mixing.mix(sized, mixing.repeating_weights(docs), Scratch(spark, "mixture"))
    taken = copies.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # Documents travel as one column, so that none of their names can clash.
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(taken, "doc_id")
    return whole.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard and its place there."""
    return sharding.interleaved_shards(docs, SHARDS)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing each stage's result."""
    scratch = Scratch(spark, "corpus")
    docs = read_source(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs
