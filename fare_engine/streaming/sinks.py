"""Exactly-once sinks for writing micro-batches to tables.

After a restart, Spark replays the in-flight batch with the same batch ID and rows. Every write here is idempotent:
it overwrites any output from the earlier attempt.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fare_engine.scaling.materialize import cached, partition_values
from fare_engine.scaling.spreading import rebalance_by
from fare_engine.sources.tables import Table

# Every state store partition commits files in every batch, regardless of its size, so a state of a few thousand
# groups uses fewer shuffle partitions than the session default.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
# State that grows with the data is kept in RocksDB on executor disks, and each batch uploads only its changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (on shared storage) and trigger interval for a streaming query.

    Without an ``interval`` such as '1 minute', the query processes all available data and stops. ``settings`` are
    per-query Spark settings, such as the shuffle partition count, which is fixed once the query has state.
    """

    checkpoint: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Its ``load_id`` is stable across replays and unique across streams."""

    rows: DataFrame
    load_id: str
    may_be_repeat: bool

    def append(self, table: Table, df: DataFrame, group_by: str | None = None) -> int:
        """Idempotently append rows derived from this batch to a table; see ``Table.put_load``."""
        return table.put_load(
            df, self.load_id, maybe_stored=self.may_be_repeat, group_by=group_by
        )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], object],
    config: StreamConfig,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``. ``config.settings`` overrides ``settings``."""
    batch_counter = count()

    def on_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Only the first batch after the query starts can be a replay.
        handler(
            MicroBatch(
                df,
                f"stream-{query_id}-{batch_id}",
                may_be_repeat=next(batch_counter) == 0,
            )
        )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _session_settings(
        stream_df.sparkSession, {**(settings or {}), **config.settings}
    ):
        return writer.start(checkpointLocation=config.checkpoint)


def start_upserts(
    aggregate_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    partition_column: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, overwriting only the partitions that contain updated rows.

    ``partition_column`` must be determined by the non-null ``keys``, e.g. a month derived from a date key.
    """

    def upsert(batch: MicroBatch) -> None:
        with cached(batch.rows) as updates_df:
            affected_partitions = partition_values(updates_df, partition_column)
            merged_df, existing_df = updates_df, table.read_if_present()
            if existing_df is not None:
                unchanged_df = existing_df.where(
                    col(partition_column).isin(affected_partitions)
                ).join(updates_df, list(keys), "left_anti")
                merged_df = updates_df.unionByName(unchanged_df)
            table.replace_slices(
                rebalance_by(merged_df, partition_column),
                partition_column,
                affected_partitions,
            )

    return start_foreach_batch(aggregate_df, upsert, config, "update")


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
