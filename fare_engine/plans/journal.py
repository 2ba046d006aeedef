"""A persistent log of completed stages, so that restarted or rerun jobs can skip them."""

import json
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql.functions import col

from fare_engine.session import create_small_df
from fare_engine.sources.tables import LOAD_ID, Store

# finished_at is an ISO string because it is the sort key, and some databases store timestamps only to the second.
_SCHEMA = f"{LOAD_ID} string, stage string, finished_at string, outcome string"
_START_OVER = "start_over"


class Journal:
    """An append-only table with one row per completed load stage, stored alongside the tables it tracks."""

    def __init__(self, store: Store):
        self.table = store.table("load_journal")

    def finished(self, load_id: str) -> dict[str, dict]:
        """Return the outcome of each stage completed since the load was last reset."""
        entries = self.table.read_if_present()
        if entries is None:
            return {}
        load_entries = entries.where(col(LOAD_ID) == load_id).collect()
        latest_first = sorted(
            load_entries, key=lambda entry: entry.finished_at, reverse=True
        )
        active_entries = takewhile(
            lambda entry: entry.stage != _START_OVER, latest_first
        )
        return {
            entry.stage: json.loads(entry.outcome)
            for entry in reversed(list(active_entries))
        }

    def start_over(self, load_id: str) -> None:
        """Append a reset marker that invalidates all of the load's completed stages."""
        self.record(load_id, _START_OVER, {})

    def record(self, load_id: str, stage: str, outcome: dict) -> None:
        """Mark a stage as completed. Call this only after all of the stage's writes have finished."""
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        entry = {
            LOAD_ID: load_id,
            "stage": stage,
            "finished_at": now,
            "outcome": json.dumps(outcome),
        }
        self.table.append(create_small_df(self.table.spark, [entry], _SCHEMA))
