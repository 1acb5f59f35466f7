"""Spark session setup, library settings and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A poller runs for months, so let Spark clean up checkpoints from completed cycles.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every cycle reuses the same few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Setting("spark.dimkeeper.broadcastBytes", 64 * 1024 * 1024)
BATCH_BYTES = Setting("spark.dimkeeper.batchBytes", 64 * 1024**3)
UNSLICED_ROWS = Setting("spark.dimkeeper.unslicedRows", 200_000)


def payload_field(spark: SparkSession) -> str:
    """Return the name of the change entry field that holds the table payload."""
    return spark.conf.get("spark.dimkeeper.payloadField", "machine")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``conf``."""
    builder = SparkSession.builder.appName("dimkeeper").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if shared_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="dimkeeper-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
