"""File operations missing from the DataFrame API, for any file system Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def subfolders(self, directory: str) -> list[str]:
        entries = self._fs.listStatus(self._path(directory))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def data_files(self, path: str) -> dict[str, int]:
        """Return sizes by path for a file, or for each file Spark would read in a directory."""
        if self._fs.getFileStatus(self._path(path)).isFile():
            return {path: self._fs.getFileStatus(self._path(path)).getLen()}
        entries = [
            entry for entry in self._fs.listStatus(self._path(path)) if entry.isFile()
        ]
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            f"{path}/{name}": sizes[name]
            for name in sorted(sizes)
            if name[0] not in "_."
        }

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories created by this run."""
        self._fs.delete(self._path(directory), True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete it on exit."""
        temp_dir = f"{parent}/temporary-{uuid4().hex}"
        if not self._fs.mkdirs(self._path(temp_dir)):
            raise OSError(f"Cannot make a folder under {parent}")
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)
