"""Session helpers: a sensible local session and the shared work folder.

Jobs that must write intermediate or target data take an explicit path.  Where a job
needs scratch space of its own (a round-trip check, a lineage cut), it uses a fresh
folder under the shared checkpoint directory that the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment should carry; local runs get the same semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "walletlake",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is designed for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the cluster.

    Read from ``spark.checkpoint.dir`` or the directory set on the SparkContext.  When
    neither is set, a local session uses a folder under its warehouse directory.  On a cluster
    that folder may lie on each machine's own disk, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*)?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_walletlake_checkpoints"
    return root.rstrip("/")


def finished_parts(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers n of the folders ``<root>/<name>=<n>`` whose write came to its end, ascending."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


# How many tasks find the files of a table.  By default each folder or file takes a task of its own, up to
# 10,000, which is most of the time when files are small.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Find the files of tables with a few tasks for each core."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint directory for one run."""
    return f"{checkpoint_root(spark)}/walletlake-work/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the written files instead of recomputing
    the inputs) and lets every later consumer prune columns from a columnar copy.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
