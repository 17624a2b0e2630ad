"""Remove lines that many documents hold, such as menus and notices, and leave each in one document.

The lines of all documents so far are kept as sorted runs: tables with one row for each
line's hash, how many documents hold it and the last of them.  Every new batch of documents
is joined to the runs.  Lines that are known to be common and have a later document already
need no more entries; the batch's other lines become a run of their own.  When a level has
``FANOUT`` runs, they are merged into one of the next level, so their number grows with the
logarithm of the batches, and a line is rewritten once for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import slices
from marquee.session import checkpoint, new_run_dir

FANOUT = 3
SPACES = b" \t\n\x0b\x0c\r"


def line_hashes(text: str, min_chars: int) -> list[bytes | None]:
    """A hash for each line of a text, None for those too short to count.

    Lines compare without spaces at both ends and with A-Z in lower case.
    """
    found = []
    for line in text.encode().split(b"\n"):
        line = line.strip(SPACES)
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        found.append(hashlib.blake2b(line.lower(), digest_size=16).digest() if long else None)
    return found


def _lines(min_chars: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            owners, hashes = [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                own = set(line_hashes(text or "", min_chars)) - {None}
                hashes += own
                owners += [i] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), part.column("id").take(pa.array(owners, pa.int64()))], schema=schema)
    return run


class LineRuns:
    """Line hashes of a growing corpus, in levelled sorted runs below ``root``."""

    def __init__(self, spark: SparkSession, root: str, min_docs: int):
        self.spark, self.root, self.min_docs = spark, root, min_docs
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, entries: DataFrame) -> str:
        path = f"{self.root}/run-{self.written:05d}"
        self.written += 1
        entries.sortWithinPartitions("line").write.parquet(path)
        return path

    def _merge(self, paths: list[str]) -> DataFrame:
        entries = self.spark.read.parquet(*paths)
        return entries.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last").alias("last"))

    def common(self) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold, with the last of these documents."""
        return self._merge([path for level in self.levels for path in level]).where(F.col("n_docs") >= self.min_docs)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: (line, id), each line once for each document."""
        own = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("id").alias("last"))
        if self.written:
            known = self.common().select(F.col("line").alias("known"), F.col("last").alias("later"))
            own = own.join(known, (F.col("line") == F.col("known")) & (F.col("last") <= F.col("later")), "left_anti")
        self.levels[0].append(self._write(own))
        for number, level in enumerate(self.levels):
            if len(level) == FANOUT:
                if number + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[number + 1].append(self._write(self._merge(level)))
                self.levels[number] = []


def _without_lines(min_chars: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            texts, counts, dropped = [], [], []
            for text, gone in zip(part.column("text").to_pylist(), part.column("gone").to_pylist(), strict=True):
                counts.append((text or "").count("\n") + 1)
                kept = counts[-1]
                if gone:
                    gone = set(gone)
                    left = [line for line, known in zip(text.split("\n"), line_hashes(text, min_chars), strict=True) if known not in gone]
                    text, kept = "\n".join(left), len(left)
                texts.append(text)
                dropped.append(counts[-1] - kept)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], schema=schema)
    return run


def remove_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``text`` without common lines, ``n_lines`` of the input and ``n_dropped``.

    A line of at least ``min_chars`` characters that at least ``min_docs`` documents hold stays only in
    the one with the greatest id.  Lines are parted by line feeds.  A null text is one empty line and stays
    null; a text that loses all its lines becomes empty.  Every row counts as a document.  Rows that share
    an id keep or lose the same lines; rows with a null id lose none.  The corpus goes through the runs in
    ``batches`` parts; the result is the same for any number of them.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    arrow = texts.select("id").limit(0).toArrow().schema.field("id").type
    root = new_run_dir(spark, "lines")

    (texts.mapInArrow(_lines(min_chars, pa.schema([("line", pa.binary()), ("id", arrow)])), f"line binary, id {kind}")
     .withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")).write.partitionBy("batch").parquet(f"{root}/lines"))
    lines = spark.read.schema(f"line binary, id {kind}, batch int").parquet(f"{root}/lines")
    runs = LineRuns(spark, root, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("line", "id"))

    # A table of its own, so that the join can split a line that very many documents hold.
    gone = (lines.join(checkpoint(runs.common()), "line").where("id < last")
            .groupBy("id").agg(F.collect_set("line").alias("gone")))
    return (texts.join(gone, "id", "left")
            .mapInArrow(_without_lines(min_chars, pa.schema([("id", arrow), ("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])),
                        f"id {kind}, text string, n_lines bigint, n_dropped bigint")
            .withColumnRenamed("id", id_col))
