"""Session helpers: a UTC Spark session and the shared work folder.

Jobs that write tables or keep stream checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "sitepulse"


def build_session(master: str | None = None, app_name: str = "sitepulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, source: str | None = None, *parts: str) -> str:
    """A stable folder for one job's tables, keyed by the input it reads.

    The same job over the same input always gets the same folder, so a rerun
    replaces its own output instead of adding a second copy.
    """
    path = f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{job}"
    if source is not None:
        path += "/" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    for part in parts:
        path += "/" + part
    return path


#: Part of the default place of stream checkpoints and versioned tables.  Raise it when a
#: release can't go on from the state that an earlier one left.
STATE_VERSION = 2


def state_path(spark: SparkSession, job: str, source: str) -> str:
    """Default folder for a job that keeps state between runs (checkpoints, versions)."""
    return work_path(spark, job, f"{source}|state {STATE_VERSION}")


_SCRATCH: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables of one run (remembered for release)."""
    path = f"{checkpoint_root(spark)}/{WORK_SUBDIR}/scratch/{name}-{uuid.uuid4().hex}"
    _SCRATCH.append(path)
    return path


def release_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process created; return how many were removed.

    Results that still read a scratch table (for example a lazy DataFrame
    built on a written statistics table) must be computed before this runs.
    Only folders made by :func:`scratch_path` in this process are touched.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _SCRATCH:
        path = jvm.org.apache.hadoop.fs.Path(_SCRATCH.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.delete(path, True):
            removed += 1
    return removed
