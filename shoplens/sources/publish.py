"""All-or-nothing publication of a set of written tables.

Each run writes into its own folder ``<root>/versions/<version>/``; nothing
is overwritten in place. When every table of the run is written, an empty
marker file ``<root>/_published/<version>`` is created. Readers resolve the
newest marker, so they see either the previous complete run or the new one,
never a mix, and a run that stops midway publishes nothing. Version names
start with a UTC timestamp, so their sort order is their age. File-system
calls go through Hadoop's FileSystem API and work on any cluster store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_published"
VERSIONS = "versions"
STAMP = "%Y%m%dT%H%M%S%f"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime(STAMP)
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def version_dir(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSIONS}/{version}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    fs, marker = _fs(spark, f"{root.rstrip('/')}/{MARKERS}/{version}")
    fs.mkdirs(marker.getParent())
    fs.create(marker, False).close()


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def latest_version(spark: SparkSession, root: str) -> str | None:
    names = _names(spark, f"{root.rstrip('/')}/{MARKERS}")
    return names[-1] if names else None


def superseded_versions(spark: SparkSession, root: str, days: float = 1.0) -> list[str]:
    """Folders of runs that no new reader uses, for an operator to remove.

    These are all versions older than the newest published one, stopped runs included, that
    began at least ``days`` before now: long enough for readers and runs still at work to end.
    """
    latest = latest_version(spark, root)
    if latest is None:
        return []
    limit = (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=days)).strftime(STAMP)
    versions = _names(spark, f"{root.rstrip('/')}/{VERSIONS}")
    return [version_dir(root, v) for v in versions if v < min(latest, limit)]


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the newest published run under ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{version_dir(root, version)}/{table}")
