"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from workforce.llm.spelling import spelling_variants, words


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts: list[str | None], min_length: int, min_count: int, ratio: int) -> set[tuple]:
    """(word, form, root, n, n_near, form_n) by comparing all pairs of words."""
    lower = {c: c + 32 for c in range(65, 91)}
    runs = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= ratio * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_match_brute_force(spark):
    draw = random.Random(3)
    texts: list[str | None] = [None, "", "1 2, 3!", "ÀÉÎ Straße_straßen"]
    for size in (60, 400, 2500):  # short words over few letters have many neighbours and long chains
        known = ["".join(draw.choices("abÀ", k=draw.randint(1, 7))) for _ in range(40)]
        texts += [" ".join(draw.choices(known, k=size)).upper() if size == 60 else "-".join(draw.choices(known, k=size))]
    long = "xy" * 3000
    texts += [f"{long} {long}z " * 2 + f"{long} " * 9, "aaaa " * 3, "aaaaa " * 20, "aaaaaa " * 100, "aaaaaaa " * 500]
    docs = spark.createDataFrame([(t, "x", i) for i, t in enumerate(texts)], "text string, word string, `a.b` int").repartition(5)

    for limits in ((1, 1, 2), (3, 2, 5)):
        found = spelling_variants(words(docs), *limits).collect()
        assert len(found) == len({r.word for r in found})
        assert {tuple(r) for r in found} == brute_force(texts, *limits)


def test_without_frequent_words(spark):
    docs = spark.createDataFrame([("once only", )], "text string")
    assert spelling_variants(words(docs)).count() == 0
    assert spelling_variants(words(docs.where("false"))).count() == 0
