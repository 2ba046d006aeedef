"""Metadata files stored inside a Parquet table so that readers and writers can avoid full table scans.

Metadata is written ahead of the data it describes, so a failed write can leave extra entries but never missing
ones. A table without metadata is scanned in full, and its metadata is created on the next write.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fare_engine.sources import files


@dataclass(frozen=True)
class TableMetadata:
    """Tracks a table's schema, its change log and the partitions written by each load."""

    spark: SparkSession
    table_path: str

    def schema(self) -> StructType | None:
        """Return the merged schema of all data files, or None if no schema is recorded."""
        latest = self._latest("schemas")
        return StructType.fromJson(self._read(f"schemas/{latest}")) if latest else None

    def note_schema(self, schema: StructType) -> None:
        """Record ``schema`` as the table's current schema."""
        self._append("schemas", schema.jsonValue())

    def partitions_of(self, load_id: str) -> set[str]:
        """Return the names of the partition directories that may contain rows from the load."""
        key = _load_metadata_key(load_id)
        return {
            partition
            for name in self._names(key)
            for partition in self._read(f"{key}/{name}")
        }

    def note_load(self, load_id: str, partitions: Iterable[str]) -> None:
        """Record additional partitions for a load."""
        self._append(_load_metadata_key(load_id), sorted(partitions))

    def covers_all_loads(self) -> bool:
        """Return whether the load metadata is complete, meaning an unrecorded load has no rows."""
        return self._latest("coverage") is not None

    def note_coverage(self) -> None:
        """Mark the load metadata as covering every stored load."""
        self._append("coverage", True)

    def revision(self) -> str | None:
        """Return the name of the latest change log entry."""
        return self._latest("changes")

    def note_change(
        self, load_id: str | None = None, is_first_attempt: bool = False
    ) -> None:
        """Record a new revision that affects only this load's rows, or any rows if ``load_id`` is None."""
        self._append("changes", [load_id, is_first_attempt])

    def has_only_gained(self, load_id: str, since: str) -> bool:
        """Return whether this load was first attempted after revision ``since`` and is the only change since then."""
        revisions = self._names("changes")
        changes = (
            self._read(f"changes/{revision}")
            for revision in revisions
            if revision > since
        )
        return (
            since in revisions
            and next(changes, None) == [load_id, True]
            and all(load == load_id for load, _ in changes)
        )

    def _append(self, key: str, payload) -> None:
        name = f"{len(self._names(key)):09}-{uuid.uuid4().hex}.json"
        files.write_text_atomically(
            self.spark, f"{self._folder}/{key}/{name}", json.dumps(payload)
        )

    def _latest(self, key: str) -> str | None:
        return max(self._names(key), default=None)

    def _names(self, key: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self._folder}/{key}")
            if name.endswith(".json")
        ]

    def _read(self, relative_path: str):
        return json.loads(
            files.read_text(self.spark, f"{self._folder}/{relative_path}")
        )

    @property
    def _folder(self) -> str:
        return f"{self.table_path}/_notes"


def _load_metadata_key(load_id: str) -> str:
    return f"loads/{hashlib.sha256(load_id.encode()).hexdigest()}"
