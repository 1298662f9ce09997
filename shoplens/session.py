"""Session settings and the shared working folder for written intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time; session time zone pinned so that dates do
# not depend on where the job runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "shoplens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf.update(
        {
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false",
            "spark.driver.memory": "8g",
        }
    )
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. On
    a local master with neither set, a fresh temporary folder is created and
    registered; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master
    if master.startswith("local"):
        path = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir() or path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder under the checkpoint root where every run of a job publishes its tables."""
    return os.path.join(checkpoint_root(spark), name)
