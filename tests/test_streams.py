"""Candidate topic streams: the stored result equals the batch decode, restarts add nothing."""

from __future__ import annotations

import json

from workforce import catalog
from workforce.functions.json_codec import accepted, decode_candidates
from workforce.models import classifiers
from workforce.operators.keys import latest_per_key
from workforce.sources.tables import read_source
from workforce.streaming import candidates as stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_subscribe_equals_batch_decode(spark, odd):
    decoded = accepted(decode_candidates(read_source(spark, odd, "candidate_stream")))
    assert _rows(catalog.stream_subscribe(spark, odd)) == _rows(decoded)


def test_rejects_and_accepted_cover_every_message_once(spark, odd):
    messages = read_source(spark, odd, "candidate_stream")
    rejects = catalog.stream_reject_quarantine(spark, odd)
    stored = catalog.stream_append(spark, odd)
    offsets = [r.msg_offset for r in rejects.collect()] + [r.msg_offset for r in stored.collect()]
    assert sorted(offsets) == sorted(r.msg_offset for r in messages.collect())
    assert rejects.count() > 0
    raw = {r.msg_offset: r.value for r in messages.collect()}
    assert all(raw[r.msg_offset] == r.value for r in rejects.collect())


def test_replay_dedup_keeps_latest_offset(spark, odd):
    decoded = accepted(decode_candidates(read_source(spark, odd, "candidate_stream")))
    want = latest_per_key(decoded, ["CandidateID"], "msg_offset")
    got = catalog.stream_replay_dedup(spark, odd)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_upsert_twice_delivered_equals_one_batch(spark, small, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    model = classifiers.train_and_save(read_source(spark, small, "candidates"), classifiers.HIRING,
                                       str(tmp_path / "model"))
    messages = read_source(spark, small, "candidate_stream")
    for delivery in ("one", "two"):
        messages.write.parquet(f"{landing}/{delivery}")
        stream.upsert_candidates(stream.read_topic_files(spark, f"{landing}/*"), model, table,
                                 checkpoint).awaitTermination()
    got = stream.read_candidate_table(spark, table).drop("msg_offset")
    latest = latest_per_key(accepted(decode_candidates(messages)), ["CandidateID"], "msg_offset")
    want = classifiers.score(model, latest, classifiers.HIRING).drop("Probability", "msg_offset")
    assert _rows(got) == _rows(want.select(*got.columns))


def test_publish_round_trip(spark, small):
    published = catalog.stream_publish(spark, small).collect()
    candidates = read_source(spark, small, "candidates")
    assert len(published) == candidates.count()
    for r in published:
        obj = json.loads(r.value)
        assert str(obj["CandidateID"]) == r.msg_key
    ids = sorted(int(r.msg_key) for r in published)
    assert ids == sorted(r.CandidateID for r in candidates.select("CandidateID").collect())
