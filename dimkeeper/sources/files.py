"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from dimkeeper.session import new_folder


class Files:
    """Wraps the Hadoop file system for ``root``. Paths passed to its methods are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def on_local_disk(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def children(self, path: str) -> list[str]:
        """List the names in a directory, excluding the hidden entries that Spark readers ignore."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def count_numbered(self, path_for_index: Callable[[int], str]) -> int:
        """Count files numbered consecutively from 1, using exponential search to avoid a large directory listing."""
        low, high = 0, 1
        while self.exists(path_for_index(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.exists(path_for_index(mid)) else (low, mid)
        return low

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        target = self._path(path)
        if self._system.exists(target) or not self._system.rename(
            self._path(staging_path), target
        ):
            raise FileExistsError(f"can't publish {self.root}/{path}")

    def _path(self, path: str) -> Any:
        return self._new_path(f"{self.root}/{path}")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive reader that includes old files. By default Spark skips those a week older than the newest."""
    return spark.readStream.options(recursiveFileLookup="true", maxFileAge="365000d")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    temp_dir = new_folder(spark, "scratch")
    try:
        yield temp_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
