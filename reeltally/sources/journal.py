"""Write-ahead logging for crash recovery of multi-step changes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reeltally.sources import files

_READY = "_READY"
_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class Journal:
    """A write-ahead log that persists each change in full before applying it, so a later run can replay it.

    Attributes:
        apply: Applies the change stored in the given folder. Must be idempotent.
    """

    spark: SparkSession
    path: str
    apply: Callable[[str], None]

    @contextmanager
    def change(self) -> Iterator[str]:
        """Replay any pending change, yield a folder to stage the next one in, and apply it if the block succeeds."""
        self.complete()
        with files.folder_until_success(self.spark, self.path) as entry:
            yield entry
            files.touch(self.spark, f"{entry}/{_READY}")
            self._apply(entry)

    def complete(self) -> None:
        """Replay any change that an earlier run logged but did not finish applying."""
        for entry in self.unfinished():
            self._apply(entry)

    def unfinished(self) -> list[str]:
        """Return the folders of entries that are fully written but not marked as applied."""
        entries = (f"{self.path}/{name}" for name in files.names(self.spark, self.path))
        ready_entries = (
            entry for entry in entries if files.exists(self.spark, f"{entry}/{_READY}")
        )
        return [
            entry
            for entry in ready_entries
            if not files.exists(self.spark, f"{entry}/{_APPLIED}")
        ]

    def _apply(self, entry: str) -> None:
        self.apply(entry)
        files.touch(self.spark, f"{entry}/{_APPLIED}")
