"""Versioned directories with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flockmart.errors import ConcurrentWriteError, MissingTableError
from flockmart.folders import Folder, OwnedFolder

COMMIT_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"(?P<number>\d{9})-(?P<kind>whole|added)-[0-9a-f]{32}")


class VersionedFolder:
    """A directory in which every write creates a new, numbered version subdirectory.

    A version is visible only once it has a commit marker. Unlike renaming a directory, creating
    a single file is atomic even on object stores. The current data is the latest snapshot
    (``whole``) plus all subsequent appends (``added``).
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._written: list[OwnedFolder] = []
        # Cache of committed versions. Commits are never revoked, so they need no rechecking.
        self._marked: set[str] = set()

    def exists(self) -> bool:
        return self._last_number() > 0

    def current(self) -> list[str]:
        """Return the paths of the latest snapshot and subsequent appends, oldest first."""
        paths = []
        for name in self._published():
            paths.insert(0, self._folder.path_of(name))
            if _VERSION_PATTERN.fullmatch(name)["kind"] == "whole":
                return paths
        raise MissingTableError(f"nothing is stored in {self._folder.path}")

    def unused(self) -> list[str]:
        """List superseded or uncommitted versions that a retention job may delete between loads."""
        active_paths = self.current() if self.exists() else []
        paths = map(
            self._folder.path_of,
            filter(_VERSION_PATTERN.fullmatch, self._folder.names()),
        )
        return [path for path in paths if path not in active_paths]

    @contextmanager
    def staging(self, *, adds: bool = False) -> Iterator[OwnedFolder]:
        """Yield a staging directory for the next version, removing it on exit unless published."""
        kind = "added" if adds else "whole"
        version = OwnedFolder(self._folder, f"{self._last_number() + 1:09d}-{kind}")
        try:
            yield version
        finally:
            if not version.has(COMMIT_MARKER):
                version.remove()

    def publish(self, version: OwnedFolder) -> None:
        """Commit a staged version, making it visible to readers.

        The data it replaces is retained for in-flight reads. Older versions written by this
        instance are deleted so that they do not accumulate in a long-running job.
        """
        latest_number = self._last_number()
        if latest_number >= int(_VERSION_PATTERN.fullmatch(version.name)["number"]):
            raise ConcurrentWriteError(
                f"another writer has changed {self._folder.path}"
            )
        active_paths = self.current() if latest_number and self._written else []
        version.create_empty_file(COMMIT_MARKER)
        self._remove_own(keep=active_paths)
        self._written.append(version)

    def remove_own_history(self) -> None:
        """Delete the superseded versions written by this instance, even if still being read."""
        self._remove_own(keep=self.current())

    def _remove_own(self, keep: list[str]) -> None:
        for stale_version in [
            version for version in self._written if version.path not in keep
        ]:
            self._written.remove(stale_version)
            stale_version.remove()

    def _published(self) -> Iterator[str]:
        """Yield the directory names of committed versions, newest first."""
        for name in filter(_VERSION_PATTERN.fullmatch, reversed(self._folder.names())):
            if name in self._marked or self._folder.has(f"{name}/{COMMIT_MARKER}"):
                self._marked.add(name)
                yield name

    def _last_number(self) -> int:
        return next(
            (
                int(_VERSION_PATTERN.fullmatch(name)["number"])
                for name in self._published()
            ),
            0,
        )
