"""Directory listing and small-file I/O on any file system that Spark supports."""

import re
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from faremill.session import make_scratch_path

# A local rename overwrites its target, so the existence check and the rename must run under one lock.
_rename_lock = threading.Lock()


class Folder:
    """A folder on a Hadoop file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path, self._system = _get_file_system(spark, path)
        self.path = (
            self._system.makeQualified(self._to_path(path)).toString().rstrip("/")
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def pattern_of(self, name: str) -> str:
        """Return the full path of an entry with glob characters escaped, so Spark readers do not expand them."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path_of(name))

    def uri_of(self, name: str) -> str:
        """Return the URI of an entry as Spark reports it in ``_metadata.file_path``."""
        return self._to_path(self.path_of(name)).toUri().toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._to_path(self.path))
        # Concatenate in the JVM: one Py4J call per entry would slow down every commit of a long-lived table.
        paths = _get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            _get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def files(self) -> list[str]:
        """List files recursively and return their sorted relative paths."""
        relative_paths = []
        pending = [self._to_path(self.path)]
        while pending:
            for status in self._system.listStatus(pending.pop()):
                if status.isDirectory():
                    pending.append(status.getPath())
                else:
                    relative_paths.append(
                        status.getPath().toString().removeprefix(self.path_of(""))
                    )
        return sorted(relative_paths)

    def files_named(self, names: Iterable[str]) -> list[str]:
        """Return the sorted subset of ``names`` that are files, without listing the folder."""
        return sorted(
            name
            for name in names
            if self._system.isFile(self._to_path(self.path_of(name)))
        )

    def make_folder(self, name: str) -> None:
        """Create a subfolder and any missing parents."""
        self._system.mkdirs(self._to_path(self.path_of(name)))

    def read_bytes(self, name: str) -> bytes:
        """Return the content of a small file."""
        with closing(self._system.open(self._to_path(self.path_of(name)))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp, target = (
            self._to_path(self.path_of(name + suffix))
            for suffix in (f".{uuid.uuid4().hex}.draft", "")
        )
        with closing(self._system.create(temp, False)) as stream:
            stream.write(content)
        with _rename_lock:
            renamed = not self._system.exists(target) and self._system.rename(
                temp, target
            )
        if not renamed:
            self._system.delete(temp, False)
            raise (FileExistsError if self._system.exists(target) else OSError)(
                f"could not create {self.path_of(name)}"
            )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a temporary folder under the shared scratch folder and delete it on exit."""
    scratch_path = make_scratch_path(spark, purpose)
    try:
        yield Folder(spark, scratch_path)
    finally:
        to_path, fs = _get_file_system(spark, scratch_path)
        fs.delete(to_path(scratch_path), True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a temporary Parquet table for reuse across jobs, and delete it on exit."""
    with scratch_folder(rows.sparkSession, "staged") as folder:
        rows.write.parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def open_in_task(path: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.path`` to an Arrow file system and path, since Python tasks cannot use the Hadoop API."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_file_system(spark: SparkSession, path: str) -> tuple[JavaClass, JavaObject]:
    to_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")
    return to_path, to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
