"""Benchmark passages against a comparison of all windows, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from workforce.llm import decontamination
from workforce.llm.decontamination import benchmark_hits, contaminated, hit_words


def split(text: str | None) -> list[str]:
    lower = {c: c + 32 for c in range(65, 91)}
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def brute_force(docs: dict[int, str | None], items: list[tuple]) -> dict[int, tuple]:
    """(n_words, hit words, items) by looking up every window of every document."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split(text)
        for i in range(max(len(words) - 13, 0) + 1 if words and item is not None else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs.items():
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= items_here
        out[doc] = (len(words), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("scan_words", [3_000_000, 20_000])
def test_hits_match_brute_force(spark, monkeypatch, scan_words):
    monkeypatch.setattr(decontamination, "SCAN_WORDS", scan_words)
    draw = random.Random(2)
    known = ["".join(draw.choices("abcdeü", k=3)) for _ in range(60)]
    phrase = draw.choices(known, k=9)  # shorter than a window, but in many items
    items: list[tuple] = [(i, " ".join(draw.choices(known, k=draw.choice([1, 5, 12, 13, 14, 40, 90])) + phrase * (i % 2)))
                          for i in range(1500)]
    items += [(items[20][0] + 5000, items[20][1]), (7000, None), (7001, " ?! "), (None, items[3][1]), (7002, "x " * 40)]
    docs: dict[int, str | None] = {0: None, 1: "", 2: "..", 3: "X, x; " * 30, 4: "x " * 12}
    for i in range(5, 150):
        parts = []
        for _ in range(draw.choice([1, 4, 12])):
            words = split(draw.choice(items)[1]) or ["none"]
            start = draw.randrange(len(words))
            parts += [*words[start:start + draw.choice([6, 12, 13, 20, 99])], *draw.choices(known, k=draw.choice([0, 1, 30]))]
        docs[i] = draw.choice([" ", ", ", "\n"]).join(parts).upper()
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id int, text string, items string").repartition(3)
    found = benchmark_hits(rows, spark.createDataFrame(items, "item_id int, text string")).select(
        "doc_id", "n_words", hit_words().alias("hit"), "items", contaminated().alias("bad")).collect()
    want = brute_force(docs, items)
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found} == want
    assert {r.doc_id for r in found if r.bad} == {i for i, (n, hit, _) in want.items() if hit and 20 * hit >= n}
