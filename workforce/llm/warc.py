"""Writing web pages to WARC archives and reading them back.

Records are sorted by page id in ranges of equal row counts. Each range is written by one task, which begins a new file
whenever the compressed size reaches a limit. Headers, lengths and digests are made anew for every record, and a page
whose text was stored before becomes a revisit of it. A file is written under a temporary name, renamed when complete,
and counts only once the manifest names it. The same pages give the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch
from workforce.operators.numbering import numbered

RANGE_ROWS = 5000
MAX_RANGES = 100_000  # the first ids of all ranges are sent to every task
FILE_BYTES = 1 << 28
ID = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that a URI may hold as they are; all others are percent-encoded.
URI = "-._~:/?#[]@!$&'()*+,;=%"
MANIFEST = "file string, records bigint, bytes bigint, sha256 string"
RECORD = ("id string, record_type string, url string, payload_bytes bigint, payload_digest string, "
          "refers_to string, payload binary")


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def page_uri(page) -> str:
    return ID + ("" if page is None else quote(str(page), safe=""))


def record(page, url: str | None, payload: bytes, date: str, original=None) -> bytes:
    """One record: a response, or a revisit if ``original`` is the page that holds the same payload."""
    http = HTTP.format(len(payload)).encode()
    block = http if original is not None else http + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{page_uri(page)}>",
        "WARC-Date": date,
        "WARC-Target-URI": page_uri(page) if url is None else quote(url, safe=URI),
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{page_uri(original)}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class ArchiveFiles:
    """The files of one range. Each record is a gzip member of its own, so readers can start at any of them."""

    def __init__(self, folder: str, number: int, limit: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.number, self.limit = number, limit
        self.done: list[tuple] = []
        self.out = None

    def add(self, content: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}.tmp"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self.records = self.size = 0
            self.digest = hashlib.sha256()
        member = gzip.compress(content, 6, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.records += 1
        self.size += len(member)
        if self.size >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None
            name = f"range-{self.number:06d}-{len(self.done):04d}.warc.gz"
            # The folder is new, so a file of this name is the same one from an earlier attempt of this task.
            if self.store.get_file_info(f"{self.root}/{name}").type == fs.FileType.NotFound:
                self.store.move(self.temporary, f"{self.root}/{name}")
            else:
                self.store.delete_file(self.temporary)
            self.done.append((name, self.records, self.size, self.digest.hexdigest()))


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES,
                   range_rows: int = RANGE_ROWS, id_column: str = "page_id", url_column: str = "url",
                   text_column: str = "html") -> DataFrame:
    """Write one record per page to the new, shared ``folder`` and return its manifest, one row per file.

    ``date`` is the time of the crawl, such as 2024-05-01T00:00:00Z. Of pages with equal texts of at least
    ``min_bytes`` bytes, the one with the smallest id becomes a response and the others revisit it; all other pages
    are responses. A null text is an empty one, and a page without a URL takes its record's id as such. Rows that
    repeat the smallest id, and rows without an id, are responses, too. Without pages there are no files.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "warc")
    payload = F.coalesce(F.col(f"`{text_column}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").alias("url"), payload.alias("payload"))
    digests = scratch.store(rows.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")))
    groups = digests.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    revisits = digests.join(groups, "digest").where("id > original")

    placed = numbered(digests.select("id").where("id is not null"), [F.asc("id")], "place", scratch.path())
    step = max(range_rows, -(-digests.count() // MAX_RANGES))
    starts = [r.id for r in placed.where((F.col("place") - 1) % step == 0).orderBy("place").collect()]
    known = pd.Series(starts).to_numpy()

    @F.pandas_udf("bigint")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(known, ids.to_numpy(), side="right") - 1)

    # A revisit's row comes right before its page, with the original instead of a text.
    marks = revisits.select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
                            "digest", "original")
    both = rows.select("*", F.lit(None).cast("string").alias("digest"), F.lit(None).cast(marks.schema["original"].dataType)
                       .alias("original")).unionByName(marks)
    ranged = both.withColumn("range", range_of(F.coalesce("id", F.lit(starts[0]))) if starts else F.lit(0))
    ids_as_text = ranged.withColumn("key", F.col("id").cast("string")).withColumn("original", F.col("original").cast("string"))
    ordered = ids_as_text.repartition("range").sortWithinPartitions(
        "range", "id", F.col("payload").isNotNull(), "url", "payload").drop("id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, key, originals = None, None, {}
        for batch in batches:
            done = []
            for number, page, url, content, digest, original in zip(
                    *(batch[c] for c in ("range", "key", "url", "payload", "digest", "original")), strict=True):
                if files is None or files.number != number:
                    if files:
                        files.close()
                        done += files.done
                    files = ArchiveFiles(folder, number, file_bytes)
                if page != key:
                    key, originals = page, {}
                if content is None:
                    originals[digest] = original
                else:
                    content = bytes(content)
                    same = originals and originals.get(hashlib.sha1(content).hexdigest())
                    files.add(record(page, url, content, date, same or None))
            yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha256"])
        if files:
            files.close()
            yield pd.DataFrame(files.done, columns=["file", "records", "bytes", "sha256"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple]:
    """The records of an uncompressed archive as (headers in lower case, HTTP headers, payload), digests checked."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n" or headers["warc-block-digest"] != f"sha1:{sha1(block)}":
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] == "response" and headers["warc-payload-digest"] != f"sha1:{sha1(payload)}":
            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
        yield headers, dict(h.split(": ", 1) for h in http.decode().split("\r\n")[1:]), payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files that the manifest in ``folder`` names, as written by ``write_archives``.

    Ids are texts, null for a page without one; ``payload`` is null for revisits, and for all without ``payloads``.
    ``payload_bytes`` and ``payload_digest`` are those of the full payload. A damaged record ends the job.
    """
    def page_of(uri: str | None) -> str | None:
        return unquote(uri.strip("<>")[len(ID):]) or None if uri else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["file"]):
            found, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, http, payload in records(stream):
                    uri = headers["warc-target-uri"]
                    response = headers["warc-type"] == "response"
                    found.append((
                        page_of(headers["warc-record-id"]), headers["warc-type"], None if uri.startswith(ID) else uri,
                        int(http["Content-Length"]), headers["warc-payload-digest"].removeprefix("sha1:"),
                        page_of(headers.get("warc-refers-to")), payload if payloads and response else None))
                    size += len(payload) + 500
                    if size > 1 << 24:
                        yield pd.DataFrame(found, columns=columns)
                        found, size = [], 0
            yield pd.DataFrame(found, columns=columns)

    columns = [part.split()[0] for part in RECORD.split(", ")]
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, min(files.count(), 10_000))).mapInPandas(read, RECORD)
