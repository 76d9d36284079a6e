"""A merge-on-read table that accepts frequent small upserts without rewriting existing data."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from reeltally.sources import files
from reeltally.sources.stored import StoredTable

WRITES_PER_COMPACTION = 48

# Spark puts the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends changes and merges the rows for each key with `combine` at read time.

    `combine` must be unaffected by duplicate rows, so that replaying a batch is idempotent. A day partition is
    compacted only once it has more than `writes_per_compaction` writes.
    """

    stored: StoredTable
    combine: Callable[[DataFrame], DataFrame]
    writes_per_compaction: int = WRITES_PER_COMPACTION

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the merged row for each key, optionally filtered to `days`."""
        return self.combine(self.stored.read(days))

    def add(self, df: DataFrame, days: Iterable[date]) -> None:
        """Upsert `df`, whose rows fall on `days`, and compact those partitions if needed."""
        self.stored.recover()
        self.stored.append(self.combine(df))
        days_to_compact = [
            day for day in days if self._writes(day) > self.writes_per_compaction
        ]
        if days_to_compact:
            self.stored.replace_days(self.read(days_to_compact))

    def _writes(self, day: date) -> int:
        file_names = files.names(
            self.stored.spark, f"{self.stored.path}/{self.stored.table.day}={day}"
        )
        return len({match[1] for match in map(_WRITE_ID.match, file_names) if match})
