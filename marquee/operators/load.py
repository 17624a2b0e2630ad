"""Loading: merge tables on their primary key into versioned Parquet
warehouse tables, parents before children, or replace them outright.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.model import stable_numbering
from marquee.schemas import LOAD_LEVELS, STAR_SPECS, ForeignKey, TableSpec
from marquee.session import run_together
from marquee.sources.versioned import read_current, write_version

log = logging.getLogger(__name__)


class KeyViolation(ValueError):
    """A table to be loaded breaks its primary or foreign key."""


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` on ``keys``.

    Every update row is kept (whole, nulls included); target rows whose key is
    absent from the updates stay; nothing is deleted.  ``updates`` must hold
    one row per key.  Merging the same updates again changes nothing.
    """
    keys = list(keys)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_latest(target: DataFrame, updates: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Merge on ``keys`` keeping, per key, the row with the greater ``version_col``.

    Ties go to the update.  Replaying updates in any order gives the same
    table, so re-applying an old batch is harmless.
    """
    keys = list(keys)
    t = target.select(*target.columns, F.lit(0).alias("_src"))
    u = updates.select(*target.columns, F.lit(1).alias("_src"))
    rest = [c for c in target.columns if c not in keys]
    best = F.max(F.struct(F.col(version_col), F.col("_src"), *[F.col(c) for c in rest if c != version_col]))
    merged = t.unionByName(u).groupBy(*keys).agg(best.alias("_b"))
    return merged.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest]).select(*target.columns)


def key_violations(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> dict[str, int]:
    """Counts of primary-key and foreign-key violations of ``df`` (one job)."""
    checks = []
    for kind, key in [("key", spec.key)] + ([("name", (spec.numbers,))] if spec.numbers else []):
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        checks += [df.where(null_key).select(F.lit(f"null_{kind}").alias("check")),
                   df.where(~null_key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1).select(F.lit(f"duplicate_{kind}").alias("check"))]
    for fk in spec.foreign_keys:
        parent = parents[fk.parent].select(
            *[F.col(pc).alias(c) for c, pc in zip(fk.columns, fk.parent_columns)])
        checks.append(df.select(*fk.columns).join(parent, list(fk.columns), "left_anti")
                      .select(F.lit(f"orphan_{fk.parent}").alias("check")))
    u = checks[0]
    for c in checks[1:]:
        u = u.unionByName(c)
    return {r["check"]: r["n"] for r in u.groupBy("check").agg(F.count(F.lit(1)).alias("n")).collect()}


def _remove(spark, path: str) -> None:
    """Delete a staging folder this module created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def load_warehouse(tables: dict[str, DataFrame], root: str, mode: str = "upsert",
                   specs: dict[str, TableSpec] | None = None,
                   levels: Sequence[Sequence[str]] = LOAD_LEVELS) -> dict[str, DataFrame]:
    """Load star tables into the versioned warehouse below ``root``.

    ``levels`` groups the tables so that parents come in earlier groups; the
    tables of one group are loaded at the same time.  All tables are first
    staged (written once, removed afterwards) and checked against their keys and
    parents; any violation raises :class:`KeyViolation` before the warehouse changes.

    ``upsert`` merges each table on its primary key.  Each star numbers its genres
    and companies anew, so these are merged by name: a name keeps the id it has in
    the warehouse, and the links follow.  A movie with any link in the star has all
    its links replaced; other movies keep theirs.  ``replace`` empties children
    before parents, then writes every table whole, parents first.  Returns the
    current tables after the load.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError(f"unknown load mode {mode!r}")
    specs = specs or STAR_SPECS
    spark = next(iter(tables.values())).sparkSession
    root = root.rstrip("/")
    order = [name for level in levels for name in level]
    stage = f"{root}/_stage/{uuid.uuid4().hex}"

    def staged(name: str) -> DataFrame:
        tables[name].select(*specs[name].columns).write.parquet(f"{stage}/{name}")
        return spark.read.schema(specs[name].schema).parquet(f"{stage}/{name}")

    def read(name: str) -> DataFrame:
        return read_current(spark, f"{root}/{name}", specs[name].schema)

    def merged(name: str) -> DataFrame:
        spec, rows = specs[name], incoming[name]
        if spec.numbers:
            return stable_numbering(current[name], rows, spec.key[0], spec.numbers, [spec.numbers])
        for fk in spec.foreign_keys:
            if specs[fk.parent].numbers:
                rows = _renumbered(rows, fk, incoming[fk.parent], current[fk.parent], specs[fk.parent].numbers)
        if spec.owner:
            return replace_rows_of(current[name], rows, spec.owner, linked)
        return upsert(current[name], rows, spec.key)

    def load_one(name: str) -> DataFrame:
        write_version(merged(name) if mode == "upsert" else incoming[name], f"{root}/{name}")
        log.info("loaded %s (%s)", name, mode)
        return read(name)

    try:
        incoming = dict(zip(order, run_together([lambda n=name: staged(n) for name in order])))
        current = {name: read(name) for name in order}
        # Rows in the warehouse satisfy the keys already.  Numbers hold within the star only.
        parents = {name: incoming[name] if mode == "replace" or specs[name].numbers
                   else current[name].unionByName(incoming[name]) for name in order}
        found = run_together([lambda n=name: key_violations(incoming[n], specs[n], parents) for name in order])
        bad = {name: counts for name, counts in zip(order, found) if counts}
        if bad:
            raise KeyViolation(str(bad))
        owners = [incoming[name].select(F.col(specs[name].owner).alias("_owner")) for name in order if specs[name].owner]
        linked = reduce(DataFrame.unionByName, owners) if owners else None
        if mode == "replace":
            for level in reversed(levels):
                run_together([lambda n=name: write_version(spark.createDataFrame([], specs[n].schema), f"{root}/{n}")
                              for name in level])
        for level in levels:
            current.update(zip(level, run_together([lambda n=name: load_one(n) for name in level])))
    finally:
        _remove(spark, stage)
    return current


def _renumbered(rows: DataFrame, fk: ForeignKey, incoming: DataFrame, current: DataFrame, name_col: str) -> DataFrame:
    """``rows`` with the ids that the names of the ``incoming`` parent have in the ``current`` one."""
    (column,), (key,) = fk.columns, fk.parent_columns
    ids = incoming.select(F.col(key).alias(column), name_col).join(current.select(F.col(key).alias("_id"), name_col), name_col)
    return rows.join(ids.drop(name_col), column).withColumn(column, F.col("_id")).select(*rows.columns)


def replace_rows_of(target: DataFrame, incoming: DataFrame, owner: str, owners: DataFrame) -> DataFrame:
    """Put ``incoming`` in place of all rows whose ``owner`` is in the only column of ``owners``."""
    kept = target.join(owners.toDF(owner), owner, "left_anti")
    return kept.unionByName(incoming.select(*target.columns))
