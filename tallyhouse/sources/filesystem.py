"""File operations for manifests, on any file system that Spark is configured to use."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters to match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


class FileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def put_if_absent(self, path: str, text: str) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if ``path`` exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        target_path = self._path(path)
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._hadoop.exists(target_path) and self._hadoop.rename(
            temp_path, target_path
        )

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
