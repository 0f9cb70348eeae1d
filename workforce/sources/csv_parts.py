"""Reading one large CSV file by many tasks although its fields hold line breaks.

Spark splits a file at line breaks only if no record spans lines. A look at the lines tells whether one does; it ends at the
first such record. If there is none, Spark reads the file in parts by itself.

Otherwise the file is read as lines in parts. A first pass notes for every part whether a quoted field is open at its end,
both in case the part begins inside such a field and in case it doesn't. Carried from part to part, this tells how each one
really begins. A second pass joins the lines of each record; the few records that the end of a part cuts in two are put
together from the notes. Spark parses the records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.session import work_folder

QUOTES = re.compile('"+')
# A line outside of quoted fields at its begin and at its end, by the rules of ``is_open``.
QUOTED, UNQUOTED = r'"[^"]*+(?:""[^"]*+)*+"(?!")', r'[^,]*+(?:,(?!")[^,]*+)*+'
CLOSED = rf'\A(?:{QUOTED}|(?!")){UNQUOTED}(?:,{QUOTED}{UNQUOTED})*+\z'
# Read line by line, a file is also cut at a carriage return inside a line, and lines of white space alone are left out.
READ_OTHERWISE = r"\r(?!\z)|\A(?!\r?\z)[\x00-\x20]+\z"
# Of a part that begins inside a field: the lines up to the first end of a record, whether there is one, and the record
# that is open at the end of the part. Of a part that begins outside: the record open at its end. Null if none is.
# Last, whether its first line ends with a carriage return: if a file's header does, so do its line breaks in fields.
NOTES = "file string, start bigint, head string, ends boolean, open_tail string, closed_tail string, returns boolean"


def is_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line that begins inside one or not."""
    at = 0
    while True:
        if inside:
            # An even number of quotes stands for quotes in the text; of an odd number, the last one ends the field.
            end = next((m.end() for m in QUOTES.finditer(line, at) if len(m[0]) % 2), None)
            if end is None:
                return True
            at, inside = end, False
        elif at == 0 and line.startswith('"'):
            at, inside = 1, True
        else:
            begin = line.find(',"', at)
            if begin < 0:
                return False
            at, inside = begin + 2, True


def is_record(line: Column) -> Column:
    """Whether a line that begins outside of quoted fields is a record that Spark reads by itself."""
    # Most lines have neither quotes nor carriage returns and begin with a visible character, which spares them the patterns.
    usual = ~line.contains('"') & ~line.contains("\r") & (F.ascii(line) > 32)
    return usual | (line.rlike(CLOSED) & ~line.rlike(READ_OTHERWISE))


def by_part(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], pd.Series]]:
    """The lines of a task in order; those of a part may come in several pieces."""
    for batch in batches:
        for part, lines in batch.groupby(["file", "start"], sort=False)["value"]:
            yield part, lines


class Records:
    """Lines joined to records, beginning inside a field or not."""

    def __init__(self, inside: bool):
        self.inside = inside
        self.lines: list[str] = []

    def add(self, line: str) -> str | None:
        """The record that ends with ``line``, if one does."""
        self.lines.append(line)
        if '"' in line:
            self.inside = is_open(line, self.inside)
        return None if self.inside else self.text()

    def text(self) -> str | None:
        """The lines since the last record, which are forgotten."""
        text = "\n".join(self.lines) if self.lines else None
        self.lines = []
        return text


def note_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def notes() -> pd.DataFrame:
        begun = opened.text() if head is not None else None
        row = (*current, opened.text() if head is None else head, head is not None, begun, closed.text(), returns)
        return pd.DataFrame([row], columns=[c.split()[0] for c in NOTES.split(", ")])

    current = None
    for part, lines in by_part(batches):
        if part != current:
            if current:
                yield notes()
            current, head, opened, closed = part, None, Records(True), Records(False)
            returns = lines.iloc[0].endswith("\r")
        for line in lines:
            ended = opened.add(line)
            head = ended if head is None else head
            closed.add(line)
    if current:
        yield notes()


def read_records(spark: SparkSession, path: str | Sequence[str], schema: T.StructType, options: Mapping[str, str]) -> DataFrame:
    """The records of headed CSV files, without the headers and empty lines, parsed with the options of Spark's reader."""
    if spark.read.option("lineSep", "\n").text(path).where(~is_record(F.col("value"))).isEmpty():
        return spark.read.schema(schema).options(**{**options, "multiLine": "false"}).csv(path)
    parsed = F.from_csv("record", F.lit(schema.toDDL()), dict(options))
    return join_records(spark, path).select(parsed.alias("row")).select("row.*")


def join_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The records of headed CSV files as texts in ``record``, without the headers and empty lines."""
    lines = spark.read.option("lineSep", "\n").text(path if isinstance(path, str) else list(path)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    folder = f"{work_folder(spark, 'csv')}/notes"
    lines.mapInPandas(note_parts, NOTES).write.parquet(folder)
    notes = spark.read.schema(NOTES).parquet(folder)

    # The driver sees a few flags per part of a file. Cut records are numbered from 1.
    flags = notes.select("file", "start", "ends", "returns", F.col("open_tail").isNotNull().alias("open"), F.col("closed_tail").isNotNull().alias("closed"))
    begin_inside, with_returns, cut, file, inside, last = set(), set(), [], None, False, 0
    for part in flags.orderBy("file", "start").toLocalIterator():
        inside, file = inside and part.file == file, part.file
        head = last if inside else None
        if part.start == 0 and part.returns:
            with_returns.add(part.file)
        if inside:
            begin_inside.add((part.file, part.start))
        opens = (part.ends and part.open) if inside else part.closed
        inside = opens or (inside and not part.ends)
        last += opens
        if head or opens:
            cut.append((part.file, part.start, head, last if opens else None, part.file in with_returns))

    def join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for part, lines in by_part(batches):
            if part != current:
                # Left out are the header, and what belongs to a record of an earlier part.
                current, records, leave = part, Records(part in begin_inside), part in begin_inside or part[1] == 0
            found = [r for line in lines if (r := records.add(line)) is not None]
            kept = found[1:] if leave else found
            leave = leave and not found
            if part[0] in with_returns:
                kept = [r.replace("\r\n", "\n") for r in kept]
            yield pd.DataFrame({"record": kept}, dtype=object)

    whole = lines.mapInPandas(join_lines, "record string")
    begun = F.when(F.col("head_of").isNull(), F.col("closed_tail")).otherwise(F.col("open_tail"))
    schema = "file string, start bigint, head_of bigint, tail_of bigint, returning boolean"
    pieces = notes.join(spark.createDataFrame(cut, schema), ["file", "start"]).select("returning", F.explode(F.array(
        F.struct(F.col("head_of").alias("number"), "start", F.lit(0).alias("side"), F.col("head").alias("text")),
        F.struct(F.col("tail_of").alias("number"), "start", F.lit(1).alias("side"), begun.alias("text")))).alias("piece"))
    joined = pieces.where("piece.number is not null").groupBy("piece.number", "returning").agg(
        F.array_join(F.array_sort(F.collect_list("piece"))["text"], "\n").alias("record"))
    joined = joined.select(F.when(F.col("returning"), F.replace("record", F.lit("\r\n"), F.lit("\n"))).otherwise(F.col("record")).alias("record"))
    return whole.unionByName(joined).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
