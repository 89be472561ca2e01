"""Session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared
by all executors, so a lost executor never loses a written table.
"""

from __future__ import annotations

import contextlib
import threading
import uuid

from pyspark.sql import SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rollbook/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_writes = {"lock": threading.Lock(), "open": 0, "before": "false"}


@contextlib.contextmanager
def shuffles_freed(spark: SparkSession):
    """While any thread is inside, shuffle files go as soon as their job ends."""
    with _writes["lock"]:
        if not _writes["open"]:
            _writes["before"] = spark.conf.get(FREE_SHUFFLES)
            spark.conf.set(FREE_SHUFFLES, "true")
        _writes["open"] += 1
    try:
        yield
    finally:
        with _writes["lock"]:
            _writes["open"] -= 1
            if not _writes["open"]:
                spark.conf.set(FREE_SHUFFLES, _writes["before"])


_listing = threading.Lock()


@contextlib.contextmanager
def files_listed_in_groups(spark: SparkSession):
    """While inside, a list of paths is looked up by a few tasks for each core, not by one task for each path."""
    with _listing:
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS, before)


def materialize(df, label: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage in one job (``Dataset.checkpoint`` computes the
    plan twice unless cached) and survives lost executors, because the rows
    live in shared storage rather than in executor memory.  The write's shuffle
    files go as soon as it ends; Spark would otherwise keep them until the
    driver collects garbage, which fills the disks in jobs of many steps.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
