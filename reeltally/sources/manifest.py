"""The manifest of a mart release. Unchanged data is reused by referencing the folders of earlier releases."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

# Placeholder partition key for tables that are not partitioned by day.
UNPARTITIONED = "whole"


@dataclass(frozen=True)
class Part:
    """A data `folder`, relative to the store root. `multi_line` is set if its values may contain line breaks."""

    folder: str
    multi_line: bool = False


@dataclass(frozen=True)
class Lineage:
    """The input versions the marts were built from, used to detect changes on update. Contains no raw data values.

    Attributes:
        versions: For each warehouse table, a digest of its file names, keyed by day or `UNPARTITIONED`.
        dictionaries: The version of the stored dictionaries used for pseudonymization, if any.
    """

    versions: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    dictionaries: str | None = None


@dataclass(frozen=True)
class Manifest:
    """The `parts` of each table in a release: one per ISO date, or a single `UNPARTITIONED` part."""

    parts: Mapping[str, Mapping[str, Part]] = field(default_factory=dict)
    pseudonymized: bool = False
    origin: Lineage = field(default_factory=Lineage)

    def folders(self) -> set[str]:
        """Return the folders of all parts."""
        return {part.folder for parts in self.parts.values() for part in parts.values()}

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        data = json.loads(text)
        parts = {
            name: {day: Part(**part) for day, part in entries.items()}
            for name, entries in data["parts"].items()
        }
        return cls(parts, data["pseudonymized"], Lineage(**data["origin"]))
