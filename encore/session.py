"""Session settings the library relies on, and where it may write scratch data."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings a production session should carry. They are applied by `tune`, which
# only fills in values the caller has not set.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """All listen times and serving days are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF where the session has no explicit value."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other at the same time; their results in order.

    Small Spark jobs leave most cores idle, and large ones do so while their last tasks run.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be a file system every executor can reach, so a
    cluster session without one raises an error. A session whose executors all
    run in its own process gets a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="encore-ckpt-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared root for one run of `name`."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/encore/{name}-{uuid.uuid4().hex[:12]}"
