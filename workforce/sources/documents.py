"""Candidate documents stored as JSON lines, one document per message.

A document holds the fields of one accepted candidate message plus the store's ``_id``; different
documents may have different keys. Reading takes the union of keys over all documents, drops the
store's id and types the candidate fields as the message decoder does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.json_codec import NON_FINITE_TOKENS, typed_fields
from workforce.schemas import CANDIDATE_FIELDS
from workforce.session import work_folder

STORE_ID = "_id"
FIELDS = "fields map<string,string>"


def read_documents(spark: SparkSession, path: str, order_key: str = "msg_offset") -> DataFrame:
    """Every stored document as one row, columns being the union of keys, without ``_id``.

    The nine candidate fields are typed as the message decoder types them (missing and NaN read as
    NULL); other keys are kept as text, NULL where a document lacks them. Each document is parsed once,
    into a map that is stored and gives both the keys and the values. (Spark's VARIANT would do for the
    map, but its parser refuses the bare NaN that stands for a missing value.)
    """
    folder = f"{work_folder(spark, 'documents')}/fields"
    spark.read.text(path).select(F.from_json("value", "map<string,string>", {"allowSingleQuotes": "false"})
                                 .alias("fields")).write.parquet(folder)
    stored = spark.read.schema(FIELDS).parquet(folder)
    keys = [r.key for r in stored.select(F.explode(F.map_keys("fields")).alias("key")).distinct().collect()]
    extra = sorted(k for k in keys if k not in (*CANDIDATE_FIELDS, STORE_ID, order_key))

    def text(key: str):
        return F.try_element_at("fields", F.lit(key))

    typed = typed_fields({f: text(f) for f in CANDIDATE_FIELDS})
    return stored.select(text(order_key).try_cast("bigint").alias(order_key), *(c.alias(f) for f, c in typed.items()),
                         *(F.when(~text(k).isin(*NON_FINITE_TOKENS), text(k)).alias(k) for k in extra))
