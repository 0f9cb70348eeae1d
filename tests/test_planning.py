"""Recruitment waiting times against a plain loop, and documents with different keys."""

from __future__ import annotations

from statistics import median

import pytest

from workforce import catalog
from workforce.functions.json_codec import accepted, decode_candidates
from workforce.sources.documents import read_documents
from workforce.sources.tables import read_source


def test_stage_times_match_a_plain_loop(spark, odd):
    messages = accepted(decode_candidates(read_source(spark, odd, "candidate_stream"), keep=("msg_offset", "arrived_at")))
    current: dict = {}
    times: dict = {}
    for m in sorted(messages.collect(), key=lambda m: m.msg_offset):
        stage = "Hired" if m.OfferStatus == "Hired" else m.Status
        old, since = current.get(m.CandidateID, (stage, m.arrived_at))
        if old != stage:
            times.setdefault((m.Position, old, stage), []).append((m.arrived_at - since).total_seconds() / 86400)
        if old != stage or m.CandidateID not in current:
            current[m.CandidateID] = (stage, m.arrived_at)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in catalog.hiring_stage_times(spark, odd).collect()}
    assert got.keys() == times.keys() and times
    for key, values in times.items():
        assert got[key] == pytest.approx((len(values), median(values)))


def test_documents_have_the_union_of_their_keys(spark, tmp_path):
    # Documents made up for the test.
    (tmp_path / "a.json").write_text('{"_id": "x", "msg_offset": 1, "CandidateID": 7, "Age": 29.0, "Name": "\\u00fc"}\n'
                                     '{"msg_offset": 2, "CandidateID": 8, "Age": NaN, "Notes": [1, 2], "Source": "web"}\n')
    (tmp_path / "b.json").write_text('{"CandidateID": 9, "ApplicationDate": "2023-02-30", "Source": NaN}\n')
    found = read_documents(spark, str(tmp_path))
    assert found.columns[-2:] == ["Notes", "Source"] and "_id" not in found.columns
    rows = sorted((r.CandidateID, r.msg_offset, r.Age, r.Name, r.ApplicationDate, r.Notes, r.Source) for r in found.collect())
    assert rows == [(7, 1, 29, "ü", None, None, None), (8, 2, None, None, None, "[1,2]", "web"), (9, None, None, None, None, None, None)]
