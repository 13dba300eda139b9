"""File system operations that Spark's reader and writer don't provide.

They use the session's Hadoop FileSystem API, so they support any path that Spark can access.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


class FileStore:
    """Access small files and directories through a Spark session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, so equivalent paths compare equal."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def empty_files(self, path: str) -> list[tuple[str, int]]:
        """Return the name and modification time (ms) of each non-hidden, zero-byte file."""
        fs, hadoop_path = self._open(path)
        matches = [match.getPath() for match in fs.globStatus(hadoop_path)]
        entries = (entry for match in matches for entry in fs.listStatus(match))
        empty = [entry for entry in entries if entry.getLen() == 0 and entry.isFile()]
        file_info = [
            (entry.getPath().getName(), entry.getModificationTime()) for entry in empty
        ]
        return [
            (name, mtime)
            for name, mtime in file_info
            if not name.startswith((".", "_"))
        ]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> OwnedPath:
        """Create a text file atomically. The file must not already exist."""
        fs, hadoop_path = self._open(path)
        temp_path = self._path(hadoop_path.getParent(), unique_name(".draft"))
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)
        return OwnedPath(self, path)

    def new_folder(self, parent: str, label: str) -> OwnedPath:
        """Return a unique output path under `parent` whose name is prefixed with `label`."""
        return OwnedPath(self, f"{parent}/{unique_name(label)}")

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path


@dataclass(frozen=True)
class OwnedPath:
    """A file or directory this run created via `FileStore`. A run may only delete paths it owns."""

    files: FileStore
    path: str

    def remove(self) -> None:
        fs, hadoop_path = self.files._open(self.path)
        fs.delete(hadoop_path, True)


def unique_name(label: str) -> str:
    """Return a name prefixed with `label` that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"
