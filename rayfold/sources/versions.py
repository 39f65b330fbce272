"""Versioned outputs with atomic commits, so readers never see partial writes."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rayfold.sources import files


class Versions:
    """A snapshot of the versions under a root directory, plus any later published through this instance.

    Each version is written to its own directory and committed by creating an empty marker of the same name
    in `_committed`. An interrupted job leaves an uncommitted directory that readers ignore, and the retry
    writes to a new one. Nothing is renamed or deleted, so object stores are as safe as HDFS and readers of
    earlier versions are unaffected. Concurrent writers are not supported.

    Streams publish indefinitely, and their checkpoint already prevents a second writer. With `for_stream`,
    publishing skips the listing that detects conflicts and keeps only the latest version in memory.
    """

    def __init__(self, spark: SparkSession, root: str, for_stream: bool = False):
        self._spark = spark
        self._root = root
        self._for_stream = for_stream
        marker_names = files.list_matching_names(spark, f"{root}/_committed", "[0-9]*")
        self.folders = {
            int(name.partition("-")[0]): f"{root}/{name}" for name in marker_names
        }

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        return self.folders[max(self.folders)] if self.folders else None

    def current(self) -> str:
        """Return the directory of the latest committed version, or raise `FileNotFoundError` if there is none."""
        if not self.folders:
            raise FileNotFoundError(f"{self._root} holds no complete version")
        return self.latest()

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory path and commit it as `version` (default: the next one) if the block succeeds."""
        if version is None:
            version = max(self.folders, default=-1) + 1
        name = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self._root}/{name}"
        if self._for_stream:
            self.folders.clear()
        elif files.list_matching_names(
            self._spark, f"{self._root}/_committed", f"{version:010d}-*"
        ):
            raise RuntimeError(
                f"another job has published version {version} of {self._root}"
            )
        files.write_bytes(self._spark, f"{self._root}/_committed/{name}", b"")
        self.folders[version] = f"{self._root}/{name}"


def once(spark: SparkSession, root: str, write_fn: Callable[[str], object]) -> str:
    """Return the committed output directory, calling `write_fn` only if no earlier attempt was committed."""
    store = Versions(spark, root)
    if not store.folders:
        with store.publish() as version_dir:
            write_fn(version_dir)
    return store.current()


def record_job_start(spark: SparkSession, output: str, settings: dict) -> int:
    """Record the start of a restartable job and return its 1-based attempt number.

    Completed work is only valid for its original settings, so restarting with different ones raises `ValueError`.
    """
    attempts = Versions(spark, f"{output}/starts")
    if previous_dir := attempts.latest():
        previous_settings = files.read_json(spark, f"{previous_dir}/settings.json")
        if previous_settings != settings:
            raise ValueError(
                f"{output} was started with {previous_settings}, not with {settings}"
            )
    with attempts.publish() as version_dir:
        files.write_json(spark, f"{version_dir}/settings.json", settings)
    return len(attempts.folders)
