"""Keyed tables fed by micro-batches: a compacted base plus one change folder per batch.

Each micro-batch is reduced to one row per key and written to its own folder
``changes/batch=<id>``, replacing that folder if the batch is re-run, so a
batch costs work proportional to the batch, not to the table, and a replay is
harmless.  Readers take the base and the change folders newer than it, and
reduce them per key with the table's rule (such as "newest version wins").
Compaction folds the changes into a new base version, whose rows carry the
number of the last folded batch: one write switches both, and a stop during
compaction loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.versioned import current_version, version_path, write_version

#: Column of a base version with the last batch folded into it.
_FOLDED = T.StructField("_folded_batch", T.LongType())


class KeyedTable:
    """A table with one row per ``key``; conflicting rows are settled by ``pick``.

    ``pick(fields)`` returns an aggregate over a struct of ``fields`` choosing
    the surviving row (``F.max`` or ``F.min``), with the deciding fields first.
    """

    def __init__(self, root: str, schema: T.StructType, key: str, order: Sequence[str],
                 pick: Callable[[Column], Column]):
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = list(order)
        self.pick = pick

    def reduce(self, df: DataFrame) -> DataFrame:
        """One row per key, chosen by the table's rule (a map-side combinable aggregate)."""
        rest = [c for c in self.schema.fieldNames() if c != self.key and c not in self.order]
        chosen = self.pick(F.struct(*[F.col(c) for c in [*self.order, *rest]])).alias("_c")
        return (df.groupBy(self.key).agg(chosen).select(self.key, "_c.*")
                .select(*self.schema.fieldNames()))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's reduced rows as its own change folder."""
        (self.reduce(batch.select(*self.schema.fieldNames()))
         .write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id:012d}"))

    def _base(self, spark: SparkSession) -> tuple[DataFrame, int]:
        v = current_version(spark, f"{self.root}/base")
        if v == 0:
            return spark.createDataFrame([], self.schema), -1
        base = spark.read.schema(T.StructType([*self.schema.fields, _FOLDED])).parquet(version_path(f"{self.root}/base", v))
        folded = base.select(_FOLDED.name).first()
        # An empty base has nothing folded into it that reading again could change.
        return base.drop(_FOLDED.name), folded[0] if folded else -1

    def next_batch(self, spark: SparkSession) -> int:
        """A batch number after every earlier one, also those folded or left incomplete."""
        _, folded = self._base(spark)
        return max([folded, *self._batches(spark, complete=False)]) + 1

    def _batches(self, spark: SparkSession, complete: bool = True) -> list[int]:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/changes")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        return sorted(int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path)
                      if s.getPath().getName().startswith("batch=")
                      and (not complete or fs.exists(s.getPath().suffix("/_SUCCESS"))))

    def _changes(self, spark: SparkSession, after: int) -> tuple[DataFrame | None, int]:
        newer = [b for b in self._batches(spark) if b > after]
        if not newer:
            return None, after
        schema = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        changes = (spark.read.schema(schema).parquet(f"{self.root}/changes")
                   .where((F.col("batch") > after) & (F.col("batch") <= max(newer)))
                   .select(*self.schema.fieldNames()))
        return changes, max(newer)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: the base and newer changes, one row per key."""
        base, upto = self._base(spark)
        changes, _ = self._changes(spark, upto)
        if changes is None:
            return base
        return self.reduce(base.unionByName(changes))

    def pending_changes(self, spark: SparkSession) -> int:
        """Number of change folders not yet folded into the base."""
        _, upto = self._base(spark)
        return sum(b > upto for b in self._batches(spark))

    def compact(self, spark: SparkSession) -> None:
        """Fold the change folders into a new base version (no-op when there are none)."""
        base, upto = self._base(spark)
        changes, last = self._changes(spark, upto)
        if changes is None:
            return
        folded = self.reduce(base.unionByName(changes)).withColumn(_FOLDED.name, F.lit(last).cast("long"))
        write_version(folded, f"{self.root}/base")


