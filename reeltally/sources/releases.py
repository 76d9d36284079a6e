"""Atomic replacement of whole tables, so that readers see either all old versions or all new ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reeltally.sources import files
from reeltally.sources.leases import lease

_PREFIX = "release-"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Releases:
    """Numbered `path/release-N` folders, each committed by writing a `_PUBLISHED` marker file.

    A table is read from the latest published release that contains it. Earlier releases are not deleted, as a
    reader may still be using one.
    """

    spark: SparkSession
    path: str

    def lease(self) -> AbstractContextManager[None]:
        """Hold the exclusive write lease while the block runs."""
        return lease(self.spark, f"{self.path}/_leases/releases")

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the folder of a new release and commit it if the block succeeds."""
        with self.lease():
            release = self._folder(max(self._numbers(), default=0) + 1)
            yield release
            # Re-entering the lease raises if it expired during the write.
            with self.lease():
                files.touch(self.spark, f"{release}/{_PUBLISHED}")

    def published(self, number: int) -> str:
        """Return the folder of the published release with the given number."""
        if self._folder(number) not in self._published():
            raise FileNotFoundError(f"there is no release {number} in {self.path}")
        return self._folder(number)

    def current(self, name: str) -> str:
        """Return the folder of the table's latest published version."""
        latest_folder = next(self.versions(name), None)
        if latest_folder is None:
            raise FileNotFoundError(f"{name} has not been published in {self.path}")
        return latest_folder

    def versions(self, name: str) -> Iterator[str]:
        """Return the folders of all published versions of the table, newest first."""
        candidates = (f"{release}/{name}" for release in self._published())
        return (folder for folder in candidates if files.exists(self.spark, folder))

    def _published(self) -> Iterator[str]:
        release_folders = (
            self._folder(number) for number in sorted(self._numbers(), reverse=True)
        )
        return (
            release
            for release in release_folders
            if files.exists(self.spark, f"{release}/{_PUBLISHED}")
        )

    def _numbers(self) -> list[int]:
        names = files.names(self.spark, self.path)
        return [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_PREFIX}{number:06d}"
