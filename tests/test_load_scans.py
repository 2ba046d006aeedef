"""Tests that loads avoid redundant scans. All bookings are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from fare_engine.sources.csv_feed import stream_feed
from fare_engine.sources.tables import BY_RUN_DATE
from fare_engine.sources.warehouse import fact_table
from fare_engine.streaming.feed import malformed_lines_table, start_fact_ingest
from fare_engine.streaming.sinks import StreamConfig
from tests.comparing import assert_same_rows
from tests.rows import staged, collect_column, write_feed_file


@pytest.fixture
def write_plans(monkeypatch, capsys):
    """Capture the physical plan of each Parquet write, in order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def stream_lines(spark, store, tmp_path):
    """Return a function that writes feed rows to a single landing file and streams them into the store."""

    def run_ingest(*row_overrides):
        write_feed_file(tmp_path / "landing" / "feed.csv", *row_overrides)
        feed = stream_feed(spark, str(tmp_path / "landing"))
        start_fact_ingest(
            feed, store, StreamConfig(str(tmp_path / "run"))
        ).awaitTermination()

    return run_ingest


def test_replace_slices_ignores_null_slice_values(spark, store):
    table = store.table("records", BY_RUN_DATE)
    table.append(staged(spark, {}, {"cabin": None}, {"cabin": "First"}))
    assert (
        table.replace_slices(
            staged(spark, {"record_id": 7}), "cabin", ["Economy", None]
        )
        == 1
    )
    assert sorted(collect_column(table.read(), "record_id")) == [2, 3, 7]


def test_micro_batch_fares_are_parsed_before_caching(stream_lines, write_plans):
    stream_lines({}, {"base_fare": "NA"})
    (fact_plan,) = (plan for plan in write_plans if "REBALANCE" in plan)
    uncached_plan, _, cached_plan = fact_plan.partition("InMemoryRelation")
    assert "regexp_replace" not in uncached_plan
    assert "regexp_replace" in cached_plan


def test_micro_batch_loads_dirty_rows_and_quarantines_raw_malformed_lines(
    store, stream_lines
):
    # The data quality issues in these rows are synthetic.
    stream_lines(
        *[{"line_id": 1, "base_fare": "BDT 1,000", "total_fare": "0"}] * 2,
        {
            "line_id": None,
            "airline": None,
            "departure_date_and_time": "soon",
            "remarks": "NA",
        },
        {"base_fare": None},
        {"airline": " NA ", "one cell too many": "x"},
    )
    assert_same_rows(
        fact_table(store)
        .read()
        .select("line_id", "airline", "total_fare", "season", "remarks"),
        [
            *[(1, "Air A", 1020.0, "Regular", "none given")] * 2,
            (None, "Unknown", 120.0, "Unknown", None),
        ],
    )
    (malformed_row,) = malformed_lines_table(store).read().collect()
    assert malformed_row.source_file.endswith("/landing/feed.csv")
    assert ", NA ,AAA," in malformed_row.line_text
