"""Session settings and the shared working folder."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones (one stop can hold
# a large share of all predictions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # scan splits and post-shuffle partitions of about 128 MB fit any executor
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "busdensity",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(total_cores: int, shuffle_bytes: int) -> dict[str, str]:
    """Shuffle settings for a cluster: ~200 MB per partition, at least 3 per core.

    ``shuffle_bytes`` is the largest shuffle a job writes, not the input size:
    scans read only the needed columns and aggregations combine map-side, so
    shuffles are a fraction of the input.  Adaptive execution coalesces the
    partitions a small stage does not need, so erring high costs little while
    erring low spills.
    """
    partitions = max(3 * total_cores, -(-shuffle_bytes // (200 * 1024 * 1024)))
    return {"spark.sql.shuffle.partitions": str(partitions),
            "spark.default.parallelism": str(partitions)}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and jobs
    that publish tables write under this folder.  On a cluster it must be set
    by the deployment (a folder every executor can reach).  Only a local-mode
    session, where every task runs on this machine, gets a fresh folder when
    it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="busdensity-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


@contextlib.contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, a query's shuffle files are deleted as soon as it ends.

    For queries that write their result and are never run again; otherwise the
    files stay until the garbage collector meets them.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run's outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
