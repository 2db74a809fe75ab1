"""Table version history. Each version is a small JSON manifest that records the schema and the data folders."""

import json
from bisect import bisect_left
from dataclasses import dataclass, field
from datetime import datetime
from typing import Self

from pyspark.sql.types import StructType

from millpond.files import Files


class VersionUnavailable(LookupError):
    """The version was never committed or has expired."""


class ConcurrentWrite(RuntimeError):
    """The commit was rejected because another application modified the table concurrently."""


@dataclass(frozen=True)
class Write:
    """Metadata for the ``folder`` written by one Spark job, with counts of its ``rows`` and tombstones (``outdates``).

    If ``has_keys`` is true, row ids and digests can be read from a key index without scanning the partitions.
    """

    folder: str
    schema: StructType
    rows: int
    outdates: int
    has_keys: bool = False


@dataclass(frozen=True)
class Version:
    """The state of a table after one ``operation``: create, append, merge or compact.

    The first of the ``writes`` is a snapshot, and the rest are deltas on top of it.
    """

    number: int
    operation: str
    committed_at: datetime
    schema: StructType
    partition_by: tuple[str, ...]
    writes: tuple[Write, ...]
    notes: dict = field(default_factory=dict)

    def to_json(self) -> str:
        writes = [
            vars(write) | {"schema": write.schema.jsonValue()} for write in self.writes
        ]
        encoded = {
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
            "writes": writes,
        }
        return json.dumps(vars(self) | encoded)

    @classmethod
    def from_json(cls, text: str) -> Self:
        manifest = json.loads(text)
        writes = (
            write | {"schema": StructType.fromJson(write["schema"])}
            for write in manifest["writes"]
        )
        parsed = {
            "committed_at": datetime.fromisoformat(manifest["committed_at"]),
            "schema": StructType.fromJson(manifest["schema"]),
            "partition_by": tuple(manifest["partition_by"]),
            "writes": tuple(Write(**write) for write in writes),
        }
        return cls(**manifest | parsed)


class History:
    """The commit log under ``<table>/_versions``. Versions are numbered sequentially from 1 and expire oldest first."""

    def __init__(self, files: Files, table_path: str):
        self._files = files
        self._table_path = table_path
        self._marks = f"{table_path}/_versions/oldest"

    def retained_numbers(self) -> range:
        """Return the readable version numbers. Uses exponential search, since a busy table has too many to list."""
        oldest, count = self._oldest(), 1
        while self._has(oldest + count - 1):
            count *= 2
        candidates = range(oldest, oldest + count)
        return candidates[
            : bisect_left(
                candidates, True, count // 2, key=lambda number: not self._has(number)
            )
        ]

    def is_latest(self, version_number: int) -> bool:
        """Return whether the given version is still the latest."""
        return not self._has(version_number + 1) and version_number >= self._oldest()

    def get(self, version_number: int) -> Version:
        """Load a version, raising :class:`VersionUnavailable` if it has expired or does not exist."""
        if 0 < version_number < self._oldest():
            raise VersionUnavailable(
                f"version {version_number} of {self._table_path} has been dropped"
            )
        if not self._has(version_number):
            raise VersionUnavailable(
                f"{self._table_path} has no version {version_number}"
            )
        return Version.from_json(self._files.read_text(self._note(version_number)))

    def add(self, version: Version) -> None:
        """Commit the version as the latest, raising :class:`ConcurrentWrite` on a conflict."""
        if version.number < self._oldest() or not self._files.create(
            self._note(version.number), version.to_json()
        ):
            raise ConcurrentWrite(
                f"{self._table_path} already has a version {version.number}"
            )

    def drop(self, version_numbers: range) -> None:
        """Expire the given range of oldest versions, making them unavailable to readers."""
        self._files.create(f"{self._marks}/{version_numbers.stop}", "")
        for path in (
            f"{self._marks}/{version_numbers.start}",
            *map(self._note, version_numbers),
        ):
            self._files.remove_own(path)

    def _oldest(self) -> int:
        return max(map(int, self._files.names(self._marks)), default=1)

    def _has(self, version_number: int) -> bool:
        return self._files.exists(self._note(version_number))

    def _note(self, version_number: int) -> str:
        return f"{self._table_path}/_versions/{version_number:010d}.json"
