"""Access to individual files on any file system available to the cluster."""

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def task_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to an Arrow file system and path, for tasks that cannot access the Hadoop API."""
    scheme, separator, remainder = location.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), (
            "/" + remainder.lstrip("/") if separator else location
        ).rstrip("/")
    filesystem, path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{remainder}"
    )
    return filesystem, path.rstrip("/")


class Folder:
    """Manage small control files under a root folder using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = self._system.makeQualified(self._path_class(root)).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.root}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder, creating missing parents. Fail if the target already exists."""
        target = self._path(new_name)
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(self._path(name), target):
            raise OSError(f"cannot move {self.root}/{name} to {new_name}")

    def matching(self, parent: str, prefix: str) -> list[str]:
        """List paths in ``parent`` whose names start with ``prefix``, or ``[]`` if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(parent)) if self.exists(parent) else []
        )
        return [
            f"{parent}/{name}"
            for status in statuses
            if (name := status.getPath().getName()).startswith(prefix)
        ]

    def remove(self, name: str) -> None:
        self._system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._path_class(f"{self.root}/{name}")
