"""Small-file I/O on any file system available to the Spark session: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def address(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, so the path resolves the same way on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file or folder to its final path, which must not already exist."""
        final_path = self._path(path)
        self._hadoop.mkdirs(final_path.getParent())
        if self._hadoop.exists(final_path) or not self._hadoop.rename(
            self._path(temp_path), final_path
        ):
            raise FileExistsError(path)
