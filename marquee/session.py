"""Session settings and shared storage locations.

Everything the library writes (cleaned layer, star, warehouse versions,
checkpoints) goes below the checkpoint directory the cluster names, so that on
a real cluster it lands on shared storage rather than a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Session settings the jobs are written for: adaptive execution (runtime
#: coalescing, skew-join splitting, broadcast conversion from measured sizes).
#: Dates derived from timestamps are taken in UTC explicitly, so the session
#: time zone is left as the caller set it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Reads the SparkContext checkpoint directory, falling back to the
    ``spark.checkpoint.dir`` setting.  Raises if neither is set: jobs must not
    invent a machine-local location on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and (sc.master == "local" or sc.master.startswith("local[")):
            # A local session runs on one machine, so its own scratch folder is
            # shared by every task; a cluster must name shared storage.
            root = tempfile.mkdtemp(prefix="marquee-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def partitions(spark: SparkSession) -> int:
    """Number of partitions to use for range-partitioned work."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def run_together(tasks: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions from several threads, so their jobs share the
    cluster instead of queueing; the first error is raised after all finish."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def checkpoint(df):
    """``df.checkpoint(eager=True)`` into the cluster's checkpoint folder (resolved first)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Inside, the shuffle files of each query go as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, so an operator that runs
    dozens of queries, each on the checkpoint of the one before, would keep the files of all of them.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
