"""Session settings and the shared folder that jobs write their state to.

Jobs that persist tables, checkpoints or reports without being given an
explicit destination write below the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the loss
of any one of them.  A machine-local temporary folder would not.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution and UTC time.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB at the target scale; adaptive execution coalesces the
    small ones and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold one of the session's SQL settings at ``value`` for a block, then put back what it was."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if the session has none."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        # Set later with SparkContext.setCheckpointDir, which adds a new sub-folder each time.
        root = (spark.sparkContext.getCheckpointDir() or "").rpartition("/")[0]
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a shared folder for job state "
            "or pass an explicit output folder"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, below the shared root.

    The same job over the same input always gets the same folder, so a rerun
    resumes from its checkpoint or replaces its earlier output.
    """
    location = source if "://" in source else os.path.abspath(source)
    key = hashlib.sha1(location.encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/tillroll/{job}/{key}"
