"""Session settings shared by every job.

Hire instants are compared as UTC wall times, so each job pins the session
time zone to UTC. Jobs that write tables or cut lineage need a folder that
all executors can reach: the one the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORKSPACE_KEY = "spark.staffline.workspace"

# The most that a task reads from files and from a shuffle.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

# Folders this process created; only they (and what lies below) may be overwritten.
_CREATED: set[str] = set()


class ForeignPath(RuntimeError):
    """An existing path that this run did not create, so it is never overwritten."""


def _norm(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path`` (Spark's default one without a scheme), and the path on it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, found = hadoop_path(spark, path)
    stream = fs.open(found)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def path_exists(path: str) -> bool:
    """Whether a file or folder exists on Spark's file system."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "://" in _norm(path) or os.path.exists(_norm(path))
    fs, found = hadoop_path(spark, path)
    return fs.exists(found)


def track(path: str) -> str:
    """Note a path an append is about to create, so this run may replace it later."""
    if not path_exists(path):
        _CREATED.add(_norm(path))
    return path


def claim(path: str) -> str:
    """Allow a write that replaces ``path``: it must be new or created by this run.

    Overwriting deletes what a path held, so a path that exists and was not
    created by this process is refused instead of replaced.
    """
    norm = _norm(path)
    mine = norm in _CREATED or any(norm.startswith(c + "/") for c in _CREATED)
    if not mine and path_exists(path):
        raise ForeignPath(f"refusing to overwrite {path}: it was not created by this run")
    _CREATED.add(norm)
    return path


def pin_utc(spark: SparkSession) -> None:
    """Make year, quarter and date boundaries follow UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_tasks(spark: SparkSession) -> None:
    """Give each task fewer rows, unless the session already says how many bytes a task reads.

    Spark sizes tasks by compressed bytes. Hire lines and sets of ids take ten
    times more in memory, where tasks sort or group all they read.
    """
    for key, size in TASK_BYTES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a local one only if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder"
        )
    local = tempfile.mkdtemp(prefix="staffline-ckpt-")
    _CREATED.add(_norm(local))
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder for one job run, under the shared workspace root.

    The root is ``spark.staffline.workspace`` when set, else a folder beside
    the checkpoint directory. Each call returns a new sub-folder so that runs
    never overwrite each other.
    """
    root = spark.conf.get(_WORKSPACE_KEY, None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "-work"
        spark.conf.set(_WORKSPACE_KEY, root)
    label = (name or "run") + "-" + uuid.uuid4().hex[:12]
    path = root.rstrip("/") + "/" + label
    return claim(path)
