"""File operations on any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


def validate_folder_name(name: str) -> str:
    """Validate that a run or delivery name is one safe, non-hidden path segment and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} must be letters and digits, with '.', '_' or '-' after the first"
        )
    return name


@dataclass(frozen=True)
class Location:
    """A file or folder, given as a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full(self) -> str:
        """The fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The OS path on a local or mounted file system, or ``None`` for other file systems."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List this folder's entry names in sorted order, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = (
            Location(self.spark, self._path.getParent().toString()) / f".{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolder(Location):
    """A folder named and created by this process, and therefore the only kind it may delete."""

    @classmethod
    def under(cls, parent: Location, prefix: str) -> ManagedFolder:
        """Return a uniquely named folder location under ``parent``."""
        return cls(parent.spark, (parent / f"{prefix}-{uuid4().hex}").uri)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)
