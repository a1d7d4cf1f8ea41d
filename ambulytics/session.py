"""Locations for the tables a job writes, and the number of tasks that share its rows.

Jobs that write tables (curated star, partitioned facts, streams) put them
under the shared folder that the cluster names in ``spark.checkpoint.dir``, so
that every executor can read them back and lineage is cut at a durable copy.
Only when that setting is absent and Spark runs in local mode (tests, a
laptop) does a fresh local folder stand in for it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Rows that one task of a large shuffle gets, about 50 to 100 MB of incidents.
ROWS_PER_TASK = 500_000


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating a local one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read"
        )
    root = tempfile.mkdtemp(prefix="ambulytics-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared root, unique to this run."""
    return f"{shared_root(spark)}/ambulytics/{label}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path segments with '/', which works for local paths and URIs alike."""
    return "/".join([root.rstrip("/"), *parts])


def tasks_for(df: DataFrame) -> int:
    """Partitions for a shuffle of df: the session's number, or more where its tasks would get too many rows."""
    return max(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), -(-df.count() // ROWS_PER_TASK))


@contextmanager
def shuffled_over(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Jobs that run inside use at least so many partitions for the shuffles of joins and groupings too."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(max(partitions, int(before))))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
