"""Tests that a load shuffles its rows only once, for the write. All bookings are synthetic."""

from collections.abc import Callable

import pytest
from pyspark.sql.functions import broadcast, expr
from fare_engine.sources.csv_feed import stream_feed
from fare_engine.sources.warehouse import fact_table
from fare_engine.streaming.feed import start_fact_ingest
from fare_engine.streaming.sinks import StreamConfig
from tests.rows import staged, write_feed_file

ROWS, RUNS = 6_000, 10


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    """Return a function that captures the physical plan each time a job calls the given DataFrame action."""

    def capture_plans(action_name: str, job: Callable[[], object]) -> str:
        df_class = type(spark.range(0))
        original_action = getattr(df_class, action_name)
        with monkeypatch.context() as patch:
            patch.setattr(
                df_class, action_name, lambda df: df.explain() or original_action(df)
            )
            job()
        return capsys.readouterr().out

    return capture_plans


@pytest.fixture
def scattered(spark):
    """Return staged records with every run date present in every partition."""
    ids_df = spark.range(ROWS, numPartitions=8).toDF("record_id")
    records_df = ids_df.crossJoin(broadcast(staged(spark, {}).drop("record_id")))
    return records_df.withColumn(
        "run_date", expr(f"run_date + int(record_id % {RUNS})")
    )


def test_micro_batch_is_shuffled_once(spark, store, tmp_path, plans_of):
    (tmp_path / "landing").mkdir()
    write_feed_file(tmp_path / "landing" / "feed.csv", *[{}] * 200)
    feed = stream_feed(spark, str(tmp_path / "landing"))
    config = StreamConfig(str(tmp_path / "run"))
    plans = plans_of(
        "toLocalIterator",
        lambda: start_fact_ingest(feed, store, config).awaitTermination(),
    )
    assert "collect_set" in plans and "REBALANCE" not in plans
    assert fact_table(store).read().count() == 200
