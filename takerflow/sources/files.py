"""Read and write small metadata files on any file system that Spark is configured for."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileStore:
    """Access to files under a root folder by relative path. This class never deletes files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_of(folder)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)
        self.uri = self._root.toString()

    def _path(self, name: str) -> JavaObject:
        return self._path_of(self._root, name)

    def is_file(self) -> bool:
        """Check whether the root path is a file rather than a folder."""
        return self._fs.getFileStatus(self._root).isFile()

    def exists(self, name: str) -> bool:
        """Check whether the named file or folder exists."""
        return self._fs.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")
