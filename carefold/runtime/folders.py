"""Folder operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from fnmatch import fnmatchcase
from functools import cached_property
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A local rename can overwrite an existing file, so serialize the existence check and rename across threads.
_CREATE_LOCK = Lock()


@dataclass(frozen=True)
class Folder:
    """A path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def as_pattern(self) -> str:
        """The path with glob characters escaped, so Spark's readers treat it literally."""
        return "".join(
            f"\\{char}" if char in "*?[]{}\\" else char for char in self.path
        )

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        children = self._file_system.listStatus(self._location)
        return sorted(child.getPath().getName() for child in children)

    def glob(self, pattern: str) -> list[Folder]:
        """Return the direct children whose names match a glob pattern such as ``*.json``."""
        return [self / name for name in self.names() if fnmatchcase(name, pattern)]

    def holds(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern such as ``*/_temporary``."""
        return bool(
            self._file_system.globStatus(
                Folder(self.spark, f"{self.as_pattern}/{pattern}")._location
            )
        )

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if the path already exists."""
        temp_folder = TempFolder(
            Folder(self.spark, self.path.rpartition("/")[0]), "_writing"
        )
        try:
            with closing(
                self._file_system.create((temp_folder / self.name)._location)
            ) as stream:
                stream.write(text.encode())
            with _CREATE_LOCK:
                if self.exists():
                    raise FileExistsError(self.path)
                (temp_folder / self.name).move_to(self)
        finally:
            temp_folder.remove()

    def modified_at(self) -> datetime:
        """Return the path's last modification time."""
        return datetime.fromtimestamp(
            self._file_system.getFileStatus(self._location).getModificationTime() / 1000
        )

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        self._file_system.create((self / name)._location).close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder, so that all its files appear at ``target`` together."""
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")


class TempFolder(Folder):
    """A new, uniquely named folder under ``parent``. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder, label: str) -> None:
        super().__init__(parent.spark, (parent / f"{label}-{uuid4().hex}").path)
        self.create()

    def unmark(self, name: str) -> None:
        """Delete a marker file."""
        self._file_system.delete((self / name)._location, False)

    def remove(self) -> None:
        """Remove the folder and its contents."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        self._file_system.deleteOnExit(self._location)
