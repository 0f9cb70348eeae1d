"""Candidate message codec against a plain-Python decoder, and encode/decode round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from workforce.functions.json_codec import accepted, decode_candidates, encode_candidates
from workforce.schemas import CANDIDATE_FIELDS, CANDIDATES

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_WHOLE = re.compile(r"-?[0-9]+(\.0+)?")


def _text(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _date(v):
    if not isinstance(v, str) or not _DATE.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _age(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            v = float(v)
        except ValueError:
            return None
    if not isinstance(v, (int, float)) or not math.isfinite(v):
        return None
    r = math.floor(abs(v) + 0.5) * (1 if v >= 0 else -1)
    return int(r) if -2**31 <= r < 2**31 else None


def python_decode(value):
    """Reference decoder: None when the message is rejected, else the nine typed fields."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    cid = obj.get("CandidateID")
    if isinstance(cid, bool) or cid is None:
        return None
    text = cid if isinstance(cid, str) else json.dumps(cid)
    if not _WHOLE.fullmatch(text):
        return None
    return (int(float(text)) if "." in text else int(text),
            _text(obj.get("Name")), _text(obj.get("Gender")), _age(obj.get("Age")),
            _text(obj.get("Position")), _date(obj.get("ApplicationDate")),
            _text(obj.get("Status")), _date(obj.get("InterviewDate")),
            _text(obj.get("OfferStatus")))


def _compare(spark, rows):
    df = spark.createDataFrame(rows, "msg_offset bigint, value string")
    got = {r.msg_offset: r for r in decode_candidates(df).collect()}
    for offset, value in rows:
        want = python_decode(value)
        row = got[offset]
        if want is None:
            assert row.rejected, (offset, value)
        else:
            assert not row.rejected, (offset, value)
            assert tuple(row[f] for f in CANDIDATE_FIELDS) == want, (offset, value)


# Messages made up for the test: well-formed, NaN-bearing, malformed and trailing-text cases.
MADE_UP = [
    '{"CandidateID": 1, "Age": 29.0, "OfferStatus": NaN}',
    '{oops',
    '{"CandidateID": 2, "Name": "Z\\u00f6e", "Age": "41", "Gender": "F"}',
    '{"CandidateID": 3, "Name": "Zöe", "Age": 2.5, "ApplicationDate": "2023-02-30"}',
    '{"CandidateID": 4, "Age": -2.5, "InterviewDate": "2023-1-05"}',
    '{"CandidateID": 5, "Age": 30}}',
    '{"CandidateID": 6, "Age": 30} trailing',
    '  {"CandidateID": 7, "Age": 30}  ',
    'null',
    '[1, 2]',
    '',
    '{"CandidateID": "x"}',
    '{"CandidateID": 8.5}',
    '{"Name": "no id"}',
    '{"CandidateID": 9, "Age": "NaN", "Status": NaN, "Source": "referral"}',
    '{"CandidateID": 10, "Age": true, "Gender": "NaN"}',
    '{"CandidateID": 11, "Name": "trailing  ", "ApplicationDate": "2024-02-29"}',
    None,
]


def test_made_up_messages(spark):
    _compare(spark, list(enumerate(MADE_UP)))


def test_every_message_of_the_topic(spark, medium, odd):
    for folder in (medium, odd):
        table = pq.read_table(f"{folder}/candidate_stream.parquet", columns=["msg_offset", "value"])
        rows = list(zip(table.column("msg_offset").to_pylist(), table.column("value").to_pylist()))
        _compare(spark, rows)


def test_rejected_rows_carry_no_values(spark):
    df = spark.createDataFrame([(0, "{oops"), (1, '{"CandidateID": 1}')], "msg_offset bigint, value string")
    rows = {r.msg_offset: r for r in decode_candidates(df).collect()}
    assert rows[0].rejected and all(rows[0][f] is None for f in CANDIDATE_FIELDS)
    assert accepted(decode_candidates(df)).count() == 1


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_encode_round_trip(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    candidates = spark.read.schema(CANDIDATES).parquet(f"{folder}/candidates.parquet")
    encoded = encode_candidates(candidates).collect()
    source = candidates.collect()
    assert len(encoded) == len(source)
    by_id: dict = {}
    for r in source:
        by_id.setdefault(r.CandidateID, []).append(r)
    for row in encoded:
        obj = json.loads(row.value)
        assert list(obj) == list(CANDIDATE_FIELDS)
        matches = by_id[row.CandidateID]
        expected = [{f: (None if isinstance(r[f], float) and math.isnan(r[f]) else r[f])
                     for f in CANDIDATE_FIELDS} for r in matches]
        assert obj in expected


def test_candidate_demographics_brute_force(spark, odd):
    from workforce import catalog

    table = pq.read_table(f"{odd}/candidate_stream.parquet", columns=["msg_offset", "value"])
    latest: dict = {}
    for offset, value in zip(table.column("msg_offset").to_pylist(),
                             table.column("value").to_pylist()):
        row = python_decode(value)
        if row is not None and (row[0] not in latest or latest[row[0]][0] < offset):
            latest[row[0]] = (offset, row)
    want: dict = {}
    for _, row in latest.values():
        age = row[3]
        band = next((f"{lo}-{lo + 9}" for lo in (20, 30, 40) if age is not None and lo <= age <= lo + 9),
                    "50+")
        total, hired = want.get((row[2], band), (0, 0))
        want[(row[2], band)] = (total + 1, hired + (row[8] == "Hired"))
    got = {(r.Gender, r.AgeRange): (r.TotalCandidates, r.PotentialCandidates)
           for r in catalog.candidate_demographics(spark, odd).collect()}
    assert got == want
    assert all(r.PredictedPotentialCandidates == 0
               for r in catalog.candidate_demographics(spark, odd).collect())
