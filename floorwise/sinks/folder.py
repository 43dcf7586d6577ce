"""Path operations for any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path with the few file operations that DataFrame readers and writers don't offer."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def unused(self) -> "Folder":
        """Return a subfolder path with a unique random name."""
        return self / uuid.uuid4().hex

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of the folder's entries; empty if the folder doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def listing(self) -> list[tuple[str, int, int]]:
        """Recursively list the path, size and modification time of every file."""
        files, pending_paths = [], [self._path]
        while pending_paths:
            for entry in self._files.listStatus(pending_paths.pop()):
                path = entry.getPath()
                if entry.isDirectory():
                    pending_paths.append(path)
                else:
                    files.append(
                        (path.toString(), entry.getLen(), entry.getModificationTime())
                    )
        return sorted(files)

    def head(self, size: int) -> bytes:
        """Read the first `size` bytes of the file at the path."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in the folder."""
        stream = self._files.open((self / name)._path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file in the folder."""
        temp_file = self / f"{name}.draft"
        target_file = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._files.rename(temp_file._path, target_file._path):
            raise OSError(f"cannot write {target_file.path}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
