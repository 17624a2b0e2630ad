"""Deal documents into shards by jump consistent hashing.

The shard follows from the id and the number of shards alone.  With one more
shard, only the rows that the new shard takes change their place, and no table of
ranges or ring points is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: every key jumps ahead until it would pass the last shard."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: F.Column, shards: int) -> F.Column:
    """Shard of an id column; a null id counts as a key of its own."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf(IntegerType())
    def jump(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(jump_hash(part.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", lots: int = 512) -> DataFrame:
    """One row per input row: id, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard``,
    its ``slot`` there (0, 1, 2 ... without gaps) and ``grown_shard``, its shard if there were one more.

    A null text has no bytes.  Rows that repeat an id share a shard and have slots of their own.
    Slots are counted in ``lots`` parts of each shard, so no task numbers a whole shard.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    placed = (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
              .withColumn("shard", shard_of(F.col("id"), shards)).withColumn("grown_shard", shard_of(F.col("id"), shards + 1))
              .withColumn("lot", F.pmod(F.hash("id"), F.lit(lots))))
    ids = docs.select(F.col(id_col).alias("id"))
    counts = (ids.withColumn("shard", shard_of(F.col("id"), shards)).withColumn("lot", F.pmod(F.hash("id"), F.lit(lots)))
              .groupBy("shard", "lot").agg(F.count("*").alias("n")))
    before = counts.selectExpr("shard", "lot", "sum(n) over (partition by shard order by lot) - n as before")
    # At most shards * lots rows, whatever the number of documents.
    return (placed.join(F.broadcast(before), ["shard", "lot"])
            .withColumn("slot", F.expr("before + row_number() over (partition by shard, lot order by id, text_crc32, size) - 1"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with a folder for each shard (``shard=0`` and so on)."""
    docs.withColumn("shard", shard_of(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)
