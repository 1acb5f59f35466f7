from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dimkeeper.session import BROADCAST_BYTES, UNSLICED_ROWS, build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # On local disk, checksumming and renaming checkpoint files takes longer than processing a small batch.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
    }
    # Allow two attempts per task, so failed tasks are retried as on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session with small-data optimizations disabled and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(UNSLICED_ROWS.key, "0")
    session.conf.set(BROADCAST_BYTES.key, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
