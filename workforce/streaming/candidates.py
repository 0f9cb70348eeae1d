"""Candidate messages: publishing, consuming, storing and keeping a scored candidate table.

The topic is read as a stream of rows (msg_offset, topic_partition, arrived_at, msg_key, value),
either from Kafka or from a folder of Parquet message files. Each micro-batch is decoded once and
written with ``foreachBatch`` to folders named by the batch id, in overwrite mode: when a batch is
retried after a failure, Spark replays the same offsets into the same folder, so every message is
stored exactly once, and a restart resumes from the checkpoint.

The candidate table and the recruitment funnel are tables of batches (see ``streaming.batches``): a batch
writes only its own rows, or its own changes of the counts. Per candidate the row with the greatest
msg_offset counts, so replayed messages change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from workforce.functions.expressions import month_key
from workforce.functions.json_codec import accepted, decode_candidates, encode_candidates
from workforce.operators.keys import latest_per_key
from workforce.schemas import CANDIDATE_STREAM, CANDIDATE_TABLE, CANDIDATE_TYPED
from workforce.streaming.batches import MERGE_EVERY, BatchTable

STORE_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()), *CANDIDATE_TYPED.fields])
REJECT_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()),
                              T.StructField("value", T.StringType())])
# What the recruitment funnel needs to know of a candidate, and its counts.
FUNNEL_COUNTS = ("Candidates", "Interviewed", "Rejected", "Hired")
FUNNEL_SCHEMA = T.StructType([T.StructField("Position", T.StringType()),
                              T.StructField("ApplicationMonth", T.StringType()),
                              *[T.StructField(c, T.LongType()) for c in FUNNEL_COUNTS]])
# What the stream remembers of every candidate, and its state: a list per column for a bucket of candidates.
ENTRY_SCHEMA = T.StructType([T.StructField("CandidateID", T.LongType()), T.StructField("msg_offset", T.LongType()),
                             *FUNNEL_SCHEMA.fields])
BUCKET_SCHEMA = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in ENTRY_SCHEMA])
FUNNEL_BUCKETS = 1 << 12
# Column holding a stored document's id.
STORE_ID = "_id"


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int = 200) -> DataFrame:
    """A stream over the Parquet message files at ``path``: a folder, a single file or a pattern.

    A backlog is taken in batches of ``max_files_per_trigger`` files.
    """
    # The file source takes a plain path for a folder only; as a pattern the path matches either.
    pattern = path if path.endswith("*") else f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(CANDIDATE_STREAM).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(pattern))


def read_kafka_topic(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A stream over a Kafka topic with the same columns as the file source.

    Needs the Kafka connector on the classpath. Kafka counts offsets per partition, so the latest
    message of a candidate is known only if the topic is keyed by candidate, as ``publish`` does.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).options(**options).load())
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("arrived_at"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def publish(candidates: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Publish every candidate row once as a JSON message keyed by CandidateID.

    With ``kafka_servers`` the messages go to the Kafka topic ``target``; otherwise they are
    written as a message folder of Parquet files (msg_key, value) at ``target``.
    """
    messages = encode_candidates(candidates, key="CandidateID")
    if kafka_servers:
        (messages.select(F.col("msg_key").alias("key"), "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", target).save())
    else:
        messages.write.mode("overwrite").parquet(target)


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _document_id():
    """The store's id of a document: its topic partition and offset."""
    return F.format_string("%d-%d", F.col("topic_partition"), F.col("msg_offset"))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The document store: one row per accepted message, replays included, without the store's
    document id."""
    return _read_batches(spark, store, STORE_SCHEMA)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The quarantine: undecodable messages with their offset and raw value."""
    return _read_batches(spark, rejects, REJECT_SCHEMA)


def _start(messages: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).outputMode(mode)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def store_messages(messages: DataFrame, store: str, rejects: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Decode the topic into the append-only document store, setting rejects aside.

    Accepted messages are appended to ``store`` with their offset and nine typed fields; messages
    that cannot be decoded go to ``rejects`` unchanged and the stream keeps consuming. With
    ``available_now`` the query drains what is available and stops; otherwise it keeps running.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_candidates(batch, keep=("topic_partition", "msg_offset", "value"))
        decoded = decoded.persist()
        (accepted(decoded).select(_document_id().alias(STORE_ID), *STORE_SCHEMA.fieldNames())
         .write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}"))
        (decoded.filter(F.col("rejected")).select("msg_offset", "value").write.mode("overwrite")
         .parquet(f"{rejects}/batch_id={batch_id}"))
        decoded.unpersist()

    return _start(messages, write_batch, checkpoint, available_now)


def _newest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["CandidateID"], "msg_offset")


def _candidate_table(folder: str, merge_every: int = MERGE_EVERY) -> BatchTable:
    return BatchTable(folder, CANDIDATE_TABLE, _newest, merge_every)


def upsert_candidates(messages: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                      available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the scored candidate table current from the topic.

    Each batch scores its latest accepted message per candidate and adds those rows to the table.
    """
    from workforce.models.classifiers import HIRING, score
    stored = _candidate_table(table, merge_every)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored.write(score(model, _newest(accepted(decode_candidates(batch))), HIRING), batch_id)

    return _start(messages, write_batch, checkpoint, available_now)


def read_candidate_table(spark: SparkSession, table: str) -> DataFrame:
    """The current candidate table: the latest row of every candidate."""
    return _candidate_table(table).read(spark)


def _funnel_table(folder: str, merge_every: int = MERGE_EVERY) -> BatchTable:
    return BatchTable(folder, FUNNEL_SCHEMA, _sum_funnel, merge_every)


def keep_funnel(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                merge_every: int = MERGE_EVERY, buckets: int = FUNNEL_BUCKETS) -> StreamingQuery:
    """Keep the recruitment funnel in ``folder`` current from the topic.

    The stream's state, kept with the checkpoint, holds what every candidate counts as. A batch looks up its own
    candidates there and stores by how much they change each group's counts; a dashboard only sums those changes.
    Calling Python for a state costs far more than a candidate does, so candidates share states in ``buckets``, whose
    number may not change between runs. For many millions of candidates, set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider before the first start, which keeps the
    state on disk.
    """
    flags = {"Candidates": F.lit(True), "Interviewed": F.col("InterviewDate").isNotNull(),
             "Rejected": F.col("Status") == "Rejected", "Hired": F.col("OfferStatus") == "Hired"}
    entries = accepted(decode_candidates(messages)).select(
        F.pmod(F.xxhash64("CandidateID"), F.lit(buckets)).alias("bucket"),
        "CandidateID", "msg_offset", "Position", month_key("ApplicationDate").alias("ApplicationMonth"),
        *(F.when(flag, 1).otherwise(0).cast("bigint").alias(c) for c, flag in flags.items()))
    changes = entries.groupBy("bucket").applyInPandasWithState(
        _count_changes, FUNNEL_SCHEMA, BUCKET_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    stored = _funnel_table(folder, merge_every)
    return _start(changes, lambda batch, batch_id: stored.write(_sum_funnel(batch), batch_id), checkpoint,
                  available_now, "update")


def _count_changes(_key: tuple, entries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take candidates out of the groups they counted in and put them into those of their latest messages."""
    columns = ENTRY_SCHEMA.fieldNames()
    known = {entry[0]: entry for entry in zip(*state.get)} if state.exists else {}
    new = {}
    for rows in entries:
        for entry in zip(*(rows[c].tolist() for c in columns)):
            last = new.get(entry[0]) or known.get(entry[0])
            if last is None or entry[1] > last[1]:
                new[entry[0]] = entry
    if new:
        gone = [(*old[2:4], *(-n for n in old[4:])) for old in map(known.get, new) if old]
        state.update(tuple(map(list, zip(*(known | new).values()))))
        yield pd.DataFrame([*gone, *(entry[2:] for entry in new.values())], columns=columns[2:])


def _sum_funnel(rows: DataFrame) -> DataFrame:
    """Counts per group, without those that have not changed or are empty."""
    sums = rows.groupBy("Position", "ApplicationMonth").agg(*(F.sum(c).alias(c) for c in FUNNEL_COUNTS))
    return sums.filter(" or ".join(f"{c} != 0" for c in FUNNEL_COUNTS))


def read_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates, interviewed, rejected and hired ones per position and month of application."""
    return _funnel_table(folder).read(spark)
