"""Group documents with equal texts by naming their blocks with integers.

A text is cut into blocks of fixed size.  All distinct blocks are sorted and
numbered, so equal blocks, and only those, have equal numbers.  Then adjacent
pairs of numbers are numbered the same way, again and again, until each document
has a single one: its identity.  Nothing rests on a hash of a whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """Number the distinct rows: sorted inside each partition, numbers of different partitions apart."""
    return values.distinct().sortWithinPartitions(*values.columns).withColumn(name, F.monotonically_increasing_id())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 16384) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical after A-Z become lower case; null counts as empty.  Of
    equal texts the row with the greatest id is kept.  Rows that repeat an id count each, and are
    kept or dropped together; a row with a null id is kept only where no equal row has an id.
    """
    normal = (docs.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
              .withColumn("bytes", F.encode("text", "UTF-8"))
              .withColumn("last", F.expr(f"cast(greatest(octet_length(bytes) - 1, 0) div {block_bytes} as int)")))
    cut = F.expr(f"transform(sequence(0, last), i -> substring(bytes, i * {block_bytes} + 1, {block_bytes}))")

    # Numbers return to the documents by the digest of their block; two blocks with one digest are an error.
    blocks = _numbered(normal.select(F.explode(cut).alias("block")), "name")
    names = (blocks.select(F.unhex(F.sha2("block", 256)).alias("digest"), "name").groupBy("digest")
             .agg(F.max("name").alias("name"), F.count("*").alias("n"))
             .select("digest", F.when(F.col("n") == 1, F.col("name"))
                     .otherwise(F.raise_error(F.lit("two blocks share a SHA-256 digest")).cast("bigint")).alias("name")))
    rows = (normal.withColumn("text_sha256", F.sha2("bytes", 256)).withColumn("row", F.monotonically_increasing_id())
            .select("row", "id", "text_sha256", "last", F.posexplode(cut).alias("place", "block"))
            .withColumn("digest", F.unhex(F.sha2("block", 256))).drop("block"))
    level = checkpoint(rows.join(names, "digest").drop("digest"))

    done, height = [], 0
    while True:
        done.append(level.where("last = 0").select("id", "text_sha256", F.lit(height).alias("height"), "name"))
        level = level.where("last > 0")
        if level.isEmpty():
            break
        pairs = (level.groupBy("row", "id", "text_sha256", "last", F.expr("place div 2").cast("int").alias("place"))
                 .agg(F.max(F.expr("if(place % 2 = 0, name, -1)")).alias("left"),
                      F.max(F.expr("if(place % 2 = 1, name, -1)")).alias("right"))
                 .withColumn("last", F.expr("last div 2").cast("int")))
        level = checkpoint(pairs.join(_numbered(pairs.select("left", "right"), "name"), ["left", "right"]).drop("left", "right"))
        height += 1

    named = done[0]
    for more in done[1:]:
        named = named.union(more)
    groups = named.groupBy("height", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["height", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
