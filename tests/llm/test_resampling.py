"""Importance resampling against a plain computation over whole texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from workforce.llm import resampling
from workforce.llm.resampling import resample


def plain_features(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    lower = {c: c + 32 for c in range(65, 91)}
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    runs = [" ".join(found[i:i + size]) for size in range(1, longest + 1) for i in range(len(found) - size + 1)]
    return len(found), [zlib.crc32(r.encode()) % buckets for r in runs]


def plain_resample(docs, target, percent, min_words, longest, buckets, seed) -> set[tuple]:
    of = {i: plain_features(t, longest, buckets) for i, t in docs}
    s = Counter(b for _, f in of.values() for b in f)
    t = Counter(b for text in target for b in plain_features(text, longest, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    weight = {i: sum(gain[b] for b in f) // max(len(f), 1) for i, (_, f) in of.items()}
    score = {}
    for i in of:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score[i] = weight[i] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i in of if of[i][0] >= min_words), key=lambda i: (-score[i], i))
    rank = {i: k + 1 for k, i in enumerate(able[:percent * len(able) // 100])}
    return {(i, len(of[i][1]), weight[i], score[i], rank.get(i)) for i in of}


def test_draw_matches_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 700)  # texts are cut between dictionaries
    draw = random.Random(5)
    known = ["".join(draw.choices("abcäß日", k=draw.randint(1, 4))) for _ in range(300)] + ["x" * 999, "Y2K"]
    docs = [(i, " ".join(draw.choices(known, k=draw.choice([0, 1, 3, 30, 90])))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " .,;\n"), (903, ", ".join(draw.choices(known, k=5000))), (904, docs[0][1])]
    target = [" ".join(draw.choices(known[:40], k=50)), None, ""]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, rank int").repartition(4)
    wanted = spark.createDataFrame([(t, ) for t in target], "text string")
    for longest in (1, 3):
        found = resample(rows, wanted, 30, 20, longest, 500, 7).collect()
        assert {tuple(r) for r in found} == plain_resample(docs, target, 30, 20, longest, 500, 7)


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id bigint, text string")
    nothing = docs.where("false")
    assert resample(nothing, docs).count() == 0
    found = resample(docs, nothing, percent=100, min_words=1).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3] and {r.doc_id for r in found} == {1, None}
