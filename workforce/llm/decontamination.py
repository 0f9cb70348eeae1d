"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words. What counts is any run of 13 words that a document shares with a benchmark
item. Wherever such a run lies in an item, it holds a whole one of the item's consecutive blocks of 7 words, so the
automaton needs these blocks alone, as sequences of word numbers: about one node per word of the benchmark. A document
is scanned once; every block found is widened to the run around it. Hits are mapped back to word numbers and to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
# Words of items that are searched for in one scan of the documents; an automaton takes roughly 100 bytes per word.
SCAN_WORDS = 3_000_000
# ASCII letters in lower case and digits make words, with all characters beyond ASCII; the rest separates.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
ORIGINAL_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

FOUND = ("n_words bigint, items array<string>, "
         "spans array<struct<first_word:int,last_word:int,start:int,end:int>>")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class Search:
    """The automaton of some items, given as (id, text)."""

    def __init__(self, items: Iterable[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        self.items = [(item, self.numbered(text)) for item, text in items]
        places = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            # An item of fewer words than a window is found as a whole.
            size = BLOCK if len(words) >= WINDOW else len(words)
            for at in range(0, len(words) - size + 1, size) if words else ():
                places[words[at:at + size]].append((number, at))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for block, where in places.items():
            self.automaton.add_word(block, (len(block), where))
        self.automaton.make_automaton()

    def numbered(self, text: str) -> tuple[int, ...]:
        return tuple(self.numbers.setdefault(word, len(self.numbers) + 1) for word in normal_words(text))

    def hits(self, document: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The runs (first and last word) shared with items, and the ids of those items."""
        runs, found = [], set()
        if not len(self.automaton) or not document:
            return runs, found
        words = tuple(self.numbers.get(word, 0) for word in document)
        widened: dict[tuple[int, int], int] = {}
        for last, (size, where) in self.automaton.iter(words):
            for number, at in where:
                item, own = self.items[number]
                first, end = last - size + 1, last + 1
                if len(own) >= WINDOW:
                    shift = first - at
                    if widened.get((number, shift), 0) >= end:
                        continue
                    while first > max(shift, 0) and words[first - 1] == own[first - 1 - shift]:
                        first -= 1
                    while end < min(len(words), len(own) + shift) and words[end] == own[end - shift]:
                        end += 1
                    widened[number, shift] = end
                    if end - first < WINDOW:
                        continue
                runs.append((first, end - 1))
                found.add(item)
        return runs, found


def spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Merge overlapping and adjacent runs, and give their words and original characters."""
    merged: list[list[int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    places = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    return [{"first_word": a, "last_word": b, "start": places[a][0], "end": places[b][1]} for a, b in merged]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``items`` and ``spans`` to every document.

    ``benchmark`` has (item_id, text). ``items`` lists the ids, as sorted strings, of items of which a
    window occurs, and ``spans`` the stretches of the document covered by windows: first and last word and
    the characters [start, end) of the original text. Items without an id or without words are not searched
    for. A null or empty text has no words and no hits. Existing columns of these names are replaced.

    The automaton is built once per task. A benchmark of more than ``SCAN_WORDS`` words is searched for in
    several scans of the documents, each adding its hits; the driver holds the items of one scan.
    """
    kept = docs.drop("n_words", "items", "spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    scratch, found = Scratch(docs.sparkSession, "decontamination"), None
    for part in scans(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(part)
        # A later scan adds to the stored hits of the earlier ones.
        found = (kept if found is None else scratch.store(found)).mapInPandas(
            lambda batches, shared=shared: search(batches, shared.value, text_column), f"{schema}, {FOUND}")
    return found


def scans(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in parts of about ``SCAN_WORDS`` words; at least one part, even if it is empty."""
    words = F.regexp_count("text", F.lit("[0-9A-Za-z\\x{80}-\\x{10ffff}]+"))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text", words)
    part, size, made = [], 0, False
    for item, text, count in items.toLocalIterator():
        if part and size + count > SCAN_WORDS:
            yield part
            part, size, made = [], 0, True
        part.append((item, text))
        size += count
    if part or not made:
        yield part


def search(batches: Iterator[pd.DataFrame], items: list[tuple[str, str]], text_column: str) -> Iterator[pd.DataFrame]:
    wanted = Search(items)
    for batch in batches:
        counts, named, covered = [], [], []
        earlier = zip(batch["items"], batch["spans"], strict=True) if "spans" in batch else iter(lambda: ((), ()), None)
        for text, (ids, stretches) in zip(batch[text_column], earlier):
            words = normal_words(text)
            runs, found = wanted.hits(words)
            runs += [(s["first_word"], s["last_word"]) for s in stretches]
            counts.append(len(words))
            named.append(sorted(found.union(ids)))
            covered.append(spans(text, runs) if runs else [])
        yield batch.assign(n_words=counts, items=named, spans=covered)


def hit_words() -> F.Column:
    """Number of a document's words that lie in a span."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)


def contaminated() -> F.Column:
    """At least a twentieth of the document's words come from benchmark passages."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))
