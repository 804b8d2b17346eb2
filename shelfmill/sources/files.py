"""File system helpers for any storage Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder, accessed through the Hadoop FileSystem for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._new_path(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The normalised, fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_folder(self) -> bool:
        return self.file_system.getFileStatus(self.path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self.file_system.getContentSummary(self.path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths under the folder that match a glob pattern."""
        statuses = self.file_system.globStatus(self._new_path(self.path, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def partition_values(self, column: str) -> list[str]:
        """List the partition values from the ``<column>=<value>`` subfolders."""
        return [path.rpartition(f"/{column}=")[2] for path in self.find(f"{column}=*")]

    def touch(self) -> None:
        self.file_system.createNewFile(self.path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.path.getParent())
        if target.exists() or not self.file_system.rename(self.path, target.path):
            raise OSError(f"cannot move {self.address} to {target.address}")

    def read_json(self) -> Any:
        stream = self.file_system.open(self.path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: Any) -> None:
        """Create a new JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self.path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.path):
            raise FileExistsError(self.path.toString())


def require_distinct_folders(spark: SparkSession, *folders: str | None) -> None:
    """Raise if two folders resolve to the same path, as writing one would overwrite the other."""
    qualified_paths = [
        HadoopPath(spark, folder).address for folder in folders if folder
    ]
    if len(set(qualified_paths)) < len(qualified_paths):
        raise ValueError(
            f"each layer needs a folder of its own: {', '.join(qualified_paths)}"
        )
