"""Directory listings and small-file I/O on the file system that Spark is configured for."""

import json

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def file_stamp(self, path: str) -> str | None:
        """Return a fingerprint of a file's path, size and modification time, or None for a directory."""
        status = self._system.getFileStatus(self._path(path))
        return (
            f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_json(self, path: str) -> dict | list:
        return json.loads(self.read_text(path))

    def write_json(self, path: str, content: dict | list) -> None:
        self.write_text(path, json.dumps(content, ensure_ascii=False, indent=1))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def remove(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)

    def remove_on_exit(self, path: str) -> None:
        self._system.deleteOnExit(self._path(path))
