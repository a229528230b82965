"""Session helpers: time zone and the shared work folder.

Jobs write intermediate and published tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster).  Only a local
master, where driver and tasks are one process, may do without that setting: it gets a private
folder.  On a cluster a missing setting is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All timestamps of these jobs are UTC; calendar fields are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def is_local(master: str) -> bool:
    """Whether all tasks run in the driver's own process."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for work tables: ``spark.checkpoint.dir`` when set, else a fresh one."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark.sparkContext.master):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        root = tempfile.mkdtemp(prefix="tidelake-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tidelake/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Have each write begun inside drop its shuffle files when it ends, not when the driver next collects garbage.

    Jobs that write large tables one after another would else hold the shuffles of all on disk.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def arrow_batches(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Have each job run inside send at most so many rows at a time to a Python worker.

    A batch lies in the memory of both the executor and its worker, which counts where rows hold whole texts.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
