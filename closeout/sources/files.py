"""Utilities for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import count
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names_in(self, folder: str) -> Iterator[str]:
        """List the file and subfolder names in `folder`, excluding the hidden entries that Spark ignores."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return (
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def first_file(self, path: str) -> str:
        """Return the first file or empty folder reached by recursing into the first entry at each level of `path`."""
        name = next(self.names_in(path), None) if self.is_folder(path) else None
        return path if name is None else self.first_file(f"{path}/{name}")

    def partition_columns(self, path: str) -> list[str]:
        """Infer the partition columns of the table at `path` from its Hive-style `column=value` folder names."""
        return [
            unquote(name)
            for name in re.findall(
                r"/([^/=]+)=[^/]*(?=/)", self.first_file(path).removeprefix(path)
            )
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file. Raises if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, path: str, text: str = "") -> bool:
        """Atomically create the file `path` and its parent folder, or return False if the folder already exists.

        Exactly one concurrent writer succeeds, and readers never see a partial file. The file is staged
        in a folder because a file rename can overwrite its target. A folder rename cannot: it either
        fails or moves the staging folder inside the existing target.
        """
        folder, name = posixpath.split(path)
        if self.exists(folder):
            return False
        staging_name = f"_pending-{uuid.uuid4().hex}"
        staging_path = f"{posixpath.dirname(folder)}/{staging_name}"
        nested_path = f"{folder}/{staging_name}"
        self.write_text(f"{staging_path}/{name}", text)
        self._system.rename(self._path(staging_path), self._path(folder))
        leftover_paths = [
            temp_path
            for temp_path in (staging_path, nested_path)
            if self.exists(temp_path)
        ]
        for temp_path in leftover_paths:
            self._system.delete(self._path(temp_path), True)
        return not leftover_paths

    def claim_numbered_folder(self, prefix: str) -> int:
        """Create the first available folder among `prefix`1, `prefix`2, ... and return its number."""
        return next(
            number for number in count(1) if self.claim(f"{prefix}{number}/_claimed")
        )

    def temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder under `parent` that is deleted when the application exits."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder
