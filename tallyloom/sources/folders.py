"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CONCURRENT_RENAMES = 8


class Folder:
    """A folder accessed through the Hadoop FileSystem API.

    Publishing relies on an atomic rename, as Structured Streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    @property
    def is_mounted(self) -> bool:
        return self.uri.startswith("file:")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time (ms), using paginated listings."""
        stack = [("", self._files.listStatusIterator(self._hadoop_path))]
        while stack:
            prefix, entries = stack[-1]
            if not entries.hasNext():
                stack.pop()
                continue
            path = (entry := entries.next()).getPath()
            if entry.isDirectory():
                stack.append(
                    (f"{prefix}{path.getName()}/", self._files.listStatusIterator(path))
                )
            else:
                yield prefix + path.getName(), entry.getLen(), entry.getModificationTime()

    def number_parts(self, extension: str) -> None:
        """Rename one Spark job's part files in each subfolder to ``part-000000.<extension>`` onward, in task order."""
        if not self.exists():
            return
        if self.is_mounted:
            return _number_local_parts(unquote(urlsplit(self.uri).path), extension)

        def rename_parts(subfolder: JavaObject) -> None:
            parts = (entry.getPath() for entry in self._files.listStatus(subfolder))
            for index, part in enumerate(
                sorted(parts, key=lambda part: _parse_task_id(part.getName()))
            ):
                if not self._files.rename(
                    part, subfolder.suffix(f"/part-{index:06d}.{extension}")
                ):
                    raise OSError(f"Could not rename {part}")

        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    rename_parts,
                    (
                        entry.getPath()
                        for entry in self._files.listStatus(self._hadoop_path)
                    ),
                )
            )

    def create(self) -> Folder:
        """Create the folder, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._hadoop_path)
        return self

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on exit. Does nothing if the folder already exists."""
        if not self.exists():
            self._files.mkdirs(self._hadoop_path)
            self._files.deleteOnExit(self._hadoop_path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[Folder]:
        """Create a uniquely named subfolder and delete it when the block exits."""
        subfolder = self / uuid4().hex
        self._files.mkdirs(subfolder._hadoop_path)
        try:
            yield subfolder
        finally:
            subfolder.discard()

    def discard(self) -> None:
        """Recursively delete the folder. Intended for scratch folders created by this process."""
        self._files.delete(self._hadoop_path, True)

    def pending(self) -> Folder:
        """Return a unique hidden subfolder for staging output before it is published."""
        return self / f"_pending/{uuid4().hex}"

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> Folder:
        """Atomically publish the output of ``write_fn(path)`` as the subfolder ``name``.

        Nothing is written if the subfolder already exists, which makes loads idempotent.
        """
        target = self / name
        if not target.exists():
            pending = self.pending()
            write_fn(pending.path)
            pending.move_to(target)
        return target


def _parse_task_id(part: str) -> int:
    return int(part.split("-")[1])


def _number_local_parts(path: str, extension: str) -> None:
    """Local file system fast path for ``Folder.number_parts`` that avoids about a dozen JVM calls per subfolder."""
    with os.scandir(path) as subfolders:
        for subfolder in subfolders:
            parts = sorted(
                (name for name in os.listdir(subfolder) if name.startswith("part-")),
                key=_parse_task_id,
            )
            for index, name in enumerate(parts):
                os.rename(
                    f"{subfolder.path}/{name}",
                    f"{subfolder.path}/part-{index:06d}.{extension}",
                )
