"""Archives read back by the library and by plain gzip, on made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from workforce.llm.warc import read_archives, write_archives
from workforce.session import work_folder

DATE = "2024-05-01T00:00:00Z"


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def files(folder: str) -> dict[str, bytes]:
    return {p.name: p.read_bytes() for p in Path(folder.removeprefix("file:")).glob("*.warc.gz")}


def test_round_trip(spark):
    pages = [(i, f"https://example.com/{i % 50}?q=ü b", f"<p>page {i % 90}</p>" * (i % 7 + 1)) for i in range(400)]
    pages += [(900, None, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"), (901, "", None), (902, "http://x/\r\nA: b", ""),
              (903, "http://long/", "é" * 300_000), (904, "http://tie/", "é" * 300_000)]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    folder = work_folder(spark, "archives")
    manifest = write_archives(rows.repartition(6), folder, DATE, file_bytes=4000, range_rows=60)
    stored = read_archives(spark, folder).collect()

    text = {i: (t or "").encode() for i, _, t in pages}
    first: dict[bytes, int] = {}
    for i in sorted(text):
        first.setdefault(text[i], i)
    expected = {(str(i), len(t), sha1(t.decode()), None if first[t] == i else str(first[t]), t if first[t] == i else None)
                for i, t in text.items()}
    assert {(r.id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) if r.payload != b"" else b"")
            for r in stored} == expected and len(stored) == len(pages)
    assert {r.record_type for r in stored if r.refers_to} == {"revisit"}
    assert {r.url for r in stored if r.id in ("900", "902")} == {None, "http://x/%0D%0AA:%20b"}

    written = files(folder)
    assert {(r.file, r.bytes, r.sha256) for r in manifest.collect()} == {
        (n, len(b), hashlib.sha256(b).hexdigest()) for n, b in written.items()} and len(written) > 7
    ids = [line.split(b":")[-1] for n in sorted(written) for line in gzip.decompress(written[n]).split(b"\r\n")
           if line.startswith(b"WARC-Record-ID")]
    assert ids == sorted(ids, key=lambda x: int(x.strip(b">")))

    again = work_folder(spark, "archives")
    write_archives(rows.repartition(3), again, DATE, file_bytes=4000, range_rows=60)
    assert files(again) == written


def test_small_payloads_repeated_ids_and_text_ids(spark):
    rows = [("b", None, "same"), ("a", None, "same"), ("a", None, "same"), (None, None, "same"), ("c", None, "longer text"),
            ("d", None, "longer text"), ("d", None, "other")]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    folder = work_folder(spark, "archives")
    write_archives(pages, folder, DATE, min_bytes=5)
    found = sorted((r.id or "", r.refers_to or "") for r in read_archives(spark, folder, payloads=False).collect())
    assert found == [("", ""), ("a", ""), ("a", ""), ("b", ""), ("c", ""), ("d", ""), ("d", "c")]
    folder = work_folder(spark, "archives")
    write_archives(pages, folder, DATE)
    found = sorted((r.id or "", r.refers_to or "") for r in read_archives(spark, folder, payloads=False).collect())
    assert found == [("", ""), ("a", ""), ("a", ""), ("b", "a"), ("c", ""), ("d", ""), ("d", "c")]


def test_no_pages_and_damaged_records(spark):
    pages = spark.createDataFrame([(1, "http://x/", "text")], "page_id int, url string, html string")
    empty, folder = work_folder(spark, "archives"), work_folder(spark, "archives")
    write_archives(pages.where("false"), empty, DATE)
    assert read_archives(spark, empty).count() == 0
    write_archives(pages, folder, DATE)
    file = next(Path(folder.removeprefix("file:")).glob("*.warc.gz"))
    file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"text\r\n", b"tent\r\n")))
    with pytest.raises(Exception, match="damaged"):
        read_archives(spark, folder).collect()
