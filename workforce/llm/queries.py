"""One job per corpus operator: each reads its tables from ``<folder>/<name>.parquet`` and returns the
operator's full result as columns that identify rows and decisions without repeating the texts."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm import decontamination, language, main_text, mixing, quality, resampling, sharding, surrogates, warc
from workforce.llm.near_duplicates import near_duplicates
from workforce.llm.nearest_vectors import nearest_vectors
from workforce.llm.storage import Scratch
from workforce.session import work_folder
from workforce.sources.tables import read_source

WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 16
# Pages carry no time of their own; archives name this one.
CRAWL_DATE = "2024-01-01T00:00:00Z"


def word_count(text: str) -> F.Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree by 85 %, and the one of each group to keep."""
    return near_duplicates(read_source(spark, folder, "documents"), words=3, percent=85)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id, by cosine."""
    vectors = read_source(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 50 = 0"), k=5)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mixture that weighs sources 5, 2, 1 in turn."""
    docs = read_source(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mixing.mix(docs, mixing.repeating_weights(docs), Scratch(spark, "mixture"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read_source(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.hit_words().alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"), "spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is never learned from."""
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_source(spark, folder, "documents").select("doc_id", "text", "lang", (part == 2).alias("held_out"))
    found = language.identify(docs.drop("lang"), docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.extract(read_source(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return quality.score_quality(docs, read_source(spark, folder, "labels")).select("doc_id", "quality_score", "good")


def private_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal data replaced by surrogates.

    The key comes from the setting ``spark.workforce.surrogateKey`` unless given; without either, a new random
    key is used, and surrogates can't be matched with those of other runs.
    """
    setting = spark.conf.get("spark.workforce.surrogateKey", "")
    key = key or setting.encode() or secrets.token_bytes(32)
    return surrogates.pseudonymise(read_source(spark, folder, "documents"), key)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 shards of equal row counts that share the corpus's mixture."""
    text = F.coalesce("text", F.lit(""))
    docs = read_source(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as a record of WARC archives, read back from them; equal pages are stored once."""
    pages, archives = read_source(spark, folder, "pages"), work_folder(spark, "archives")
    warc.write_archives(pages, archives, CRAWL_DATE)
    stored = warc.read_archives(spark, archives, payloads=False)
    id_type = pages.schema["page_id"].dataType
    return stored.select(F.col("id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                         F.col("refers_to").cast(id_type).alias("refers_to"), "url")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    docs, benchmark = (read_source(spark, folder, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, benchmark, percent=10, min_words=20, longest=1, buckets=10_000, seed=2024)
