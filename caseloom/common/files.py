"""List and publish files on any file system that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """Metadata for a file or directory. ``modified`` is in epoch milliseconds."""

    name: str
    is_folder: bool
    size: int
    modified: int


# Internal files and directories created by Hadoop or this library.
INTERNAL_FILE_PATTERN = re.compile(
    r"_(staging-\w+|exports|temporary|SUCCESS)|\..*\.crc"
)


def is_hidden(name: str) -> bool:
    """Return whether Spark treats this file name as hidden and skips it."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape ``path`` for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._settings)
        self._published: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, directory: str) -> Iterator[FileStatus]:
        """Yield the entries in ``directory``, including hidden files but not internal ones."""
        if not self.exists(directory):
            raise FileNotFoundError(f"there is no folder {directory}")
        for status in self._fs.listStatus(self._path(directory)):
            name = status.getPath().getName()
            if not INTERNAL_FILE_PATTERN.fullmatch(name):
                yield FileStatus(
                    name,
                    status.isDirectory(),
                    status.getLen(),
                    status.getModificationTime(),
                )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def alias(self, path: str, mount_path: str) -> str:
        """Return an alias for ``path`` that ends in ``mount_path``, without copying or writing data.

        The alias is a ViewFs mount point, which tasks receive through the Hadoop configuration.
        """
        target_uri = self._fs.makeQualified(self._path(path)).toUri().toString()
        mount_table = uuid.uuid5(uuid.NAMESPACE_URL, f"{target_uri} {mount_path}").hex
        self._settings.set(
            f"fs.viewfs.mounttable.{mount_table}.link./{mount_path}", target_uri
        )
        return f"viewfs://{mount_table}/{mount_path}"

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob ``pattern``, relative to ``directory``."""
        depth = pattern.count("/") + 1
        if not (
            statuses := self._fs.globStatus(
                self._path(f"{escape_glob(directory)}/{pattern}")
            )
        ):
            return []
        # Fetch all paths as one string, because a Py4J call costs more than finding a path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file, stripping the line ending and byte order mark."""
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")
        buffered_reader = getattr(self._jvm, "java.io.BufferedReader")
        with closing(self._fs.open(self._path(path))) as stream:
            return (
                buffered_reader(stream_reader(stream, "UTF-8")).readLine() or ""
            ).removeprefix("\ufeff")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file to a staging path, then publish it as the new file ``path``."""
        staging_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(staging_path), False)) as stream:
            stream.write(text.encode())
        self.publish(staging_path, path)

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def publish(self, staging_path: str, path: str) -> None:
        """Rename ``staging_path`` to ``path`` so that the output appears atomically."""
        target = self._path(path)
        if self._fs.exists(target):
            raise FileExistsError(path)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(staging_path), target):
            raise OSError(f"could not rename {staging_path} to {path}")
        self._published.add(path)

    def withdraw(self, path: str) -> bool:
        """Delete ``path`` only if this instance created it, and return whether it was deleted."""
        if path not in self._published:
            return False
        self._published.remove(path)
        return self._fs.delete(self._path(path), True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a hidden staging directory in ``parent``, deleting unpublished files on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a directory in ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        self._published.add(temp_dir)
        return temp_dir
