"""File utilities for any Hadoop-compatible file system. None of them delete or overwrite data."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

_SOURCE = "_SOURCE"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        return self._system.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path (with scheme and authority), which resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """List the sorted names in `folder`, excluding those Spark hides. A missing directory is treated as empty."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file."""

        def write(staging_path: str) -> None:
            stream = self._system.create(self._path(staging_path), False)
            try:
                stream.write(json.dumps(content, indent=1).encode())
            finally:
                stream.close()

        self.publish(path, write)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a hidden staging path, then rename it to `path` so readers never see partial output."""
        staging_path = self._path(
            self._path(path).getParent(), f"_staged-{uuid.uuid4().hex}"
        ).toString()
        write_fn(staging_path)
        self.move(staging_path, path)


def fingerprint_input(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes whenever a file at `path` is added, removed, renamed or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    checksum = F.bit_xor(
        F.xxhash64("path", "length", F.unix_millis("modificationTime"))
    )
    file_count, total_bytes, checksum = files.agg(
        F.count("*"), F.sum("length"), F.hex(checksum)
    ).first()
    return f"{path} ({file_count} files, {total_bytes or 0} bytes, listing {checksum})"


def publish_once(
    spark: SparkSession,
    path: str,
    source: str | list[str],
    write_fn: Callable[[str], object],
) -> None:
    """Idempotently publish an output directory built from `source`.

    Raises `FileExistsError` if the directory exists but was not built from `source`, so that reusing an
    output path for different input is not mistaken for a completed run.
    """
    fs = HadoopFileSystem(spark, path)

    def write_with_source_marker(staging_path: str) -> None:
        write_fn(staging_path)
        fs.write_json(f"{staging_path}/{_SOURCE}", source)

    if not fs.exists(path):
        fs.publish(path, write_with_source_marker)
    elif fs.exists(f"{path}/{_SOURCE}") and fs.read_json(f"{path}/{_SOURCE}") == source:
        logger.warning(
            "%s was already published from %s and is left as it is", path, source
        )
    else:
        raise FileExistsError(f"{path} exists and was not made from {source}")


class CommitLog:
    """Commit log stored as numbered JSON files in a directory.

    Plain Parquet has no transactions, so jobs write their data to new directories and then commit one entry
    that points to it. A run that fails before committing leaves no changes visible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)

    def numbers(self) -> list[int]:
        """Return all commit IDs in ascending order."""
        return [
            int(name.removesuffix(".json")) for name in self._files.names(self._folder)
        ]

    def has(self, commit_id: int) -> bool:
        """Return whether an entry exists for `commit_id`."""
        return self._files.exists(self._entry(commit_id))

    def read(self, commit_id: int) -> dict[str, Any]:
        """Read the entry for `commit_id`."""
        return self._files.read_json(self._entry(commit_id))

    def add(self, commit_id: int, entry: dict[str, Any]) -> None:
        """Commit an entry, raising `FileExistsError` if another writer has already used `commit_id`."""
        self._files.write_json(self._entry(commit_id), entry)

    def _entry(self, commit_id: int) -> str:
        return f"{self._folder}/{commit_id:012d}.json"
