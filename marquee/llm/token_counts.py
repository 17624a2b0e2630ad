"""Count each text's tokens without encoding the texts.

Texts are cut into parts that a piece model encodes on their own (pre-tokens).  Each
distinct part is encoded once; its count is joined to how often it occurs in each
document and the products are summed.  The ``common`` most frequent parts make up most
of any corpus: their counts go to all workers as a table of bounded size, and only rare
parts are shuffled, so no key is hot.  A part of over ``LONG`` characters, such as a line
without spaces, is encoded where it stands.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.pieces import piece_model
from marquee.llm.words import slices


LONG = 64


def _token_counts(parts: list[str], model: bytes) -> list[int]:
    # No piece holds a line feed, so behind one a part is encoded as inside a text.  Space and line feed are two tokens.
    return [len(ids) - 2 for ids in piece_model(model).library.encode(["\n" + p for p in parts], num_threads=1)]


def _frequent_parts(texts: DataFrame, model: bytes, common: int) -> DataFrame:
    """Parts with their number of occurrences; a task leaves out parts that are rare in all it has read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = piece_model(model).split, Counter()
        for text in (t.as_py() for b in batches for t in b.column("text")):
            seen.update(p for p in split(text or "") if len(p) <= LONG)
            if len(seen) > 4 * common:
                seen = Counter(dict(seen.most_common(2 * common)))
        top = seen.most_common(common)
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["part", "n"])

    return texts.mapInArrow(run, "part string, n bigint").groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(common)


def _joined(model: bytes):
    """Tokens of each row's part times its number; the rows come sorted by part, so each part is encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, length = "", 0
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            names = parts.dictionary.to_pylist()
            new = [p for p in names if p != last and (p == "\n" or not p.startswith("\n"))]
            found = {last: length} | dict(zip(new, _token_counts(new, model), strict=True))
            lengths = np.array([found.get(p, 0) for p in names], np.int64)
            last, length = names[-1], found.get(names[-1], 0)
            tokens = batch.column("tokens").to_numpy() + batch.column("n").to_numpy() * lengths[parts.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("row", "id", "n_bytes")), pa.array(tokens)], names=["row", "id", "n_bytes", "tokens"])
    return run


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", common: int = 100_000) -> DataFrame:
    """One row per input row: id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    A null text has neither bytes nor tokens.  Rows that share an id, or have none, are counted one by one.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    frequent = [r.part for r in _frequent_parts(texts, model, common).select("part").collect()]  # at most ``common`` short parts
    known = texts.sparkSession.sparkContext.broadcast(dict(zip(frequent, _token_counts(frequent, model), strict=True)))

    def rare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rare parts of each document, and one row with its bytes and its tokens in other parts."""
        split, lengths = piece_model(model).split, known.value
        for batch in (p for b in batches for p in slices(b, "text")):
            names, owners, times, sizes, tokens = [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                parts = split(text or "")
                counts = list(map(lengths.get, parts))
                rare = Counter(p for p, n in zip(parts, counts, strict=True) if n is None) if None in counts else {}
                long = [p for p in rare if len(p) > LONG]
                in_long = sum(n * rare.pop(p) for p, n in zip(long, _token_counts(long, model), strict=True)) if long else 0
                # Its own row goes by a name that no part has: it spreads over the tasks like the rare parts.
                names += [f"\n{batch.column('row')[i]}", *rare]
                owners += [i] * (len(rare) + 1)
                times += [0, *rare.values()]
                sizes += [len((text or "").encode()), *[0] * len(rare)]
                tokens += [sum(filter(None, counts)) + in_long, *[0] * len(rare)]
            at = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), batch.column("row").take(at), batch.column("id").take(at), pa.array(times, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], names=["part", "row", "id", "n", "n_bytes", "tokens"])

    rare = texts.mapInArrow(rare_parts, f"part string, row bigint, id {kind}, n bigint, n_bytes bigint, tokens bigint")
    return (rare.repartition("part").sortWithinPartitions("part").mapInArrow(_joined(model), f"row bigint, id {kind}, n_bytes bigint, tokens bigint")
            .groupBy("row", "id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens"))
            .drop("row").withColumnRenamed("id", id_col))
