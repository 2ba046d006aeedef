"""Check that no stream loses or duplicates rows when restarted after a stop or a post-write failure."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from fare_engine.model.evaluation import Holdout
from fare_engine.model.forest import ForestSettings
from fare_engine.plans.kpi_refresh import read_kpis, refresh_kpis
from fare_engine.sources.csv_feed import stream_feed
from fare_engine.sources.files import file_stream
from fare_engine.sources.parquet import ParquetFolder
from fare_engine.sources.tables import BY_LOAD, LOAD_ID
from fare_engine.sources.warehouse import fact_table
from fare_engine.streaming import facts as fact_streams
from fare_engine.streaming import feed as feed_streams
from fare_engine.streaming import gate
from fare_engine.streaming.sinks import StreamConfig
from tests.comparing import assert_same_rows
from tests.rows import (
    MONDAY,
    NAN,
    TUESDAY,
    create_facts_df,
    feed,
    quotes,
    collect_column,
    write_feed_file,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run_with_a_failure(tmp_path, monkeypatch):
    """Run the stream on existing input, add more, fail that micro-batch once after all its writes, then restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_batch(writer, handler):
        return original_foreach_batch(
            writer, lambda batch_df, batch_id: (handler(batch_df, batch_id), 1 / 0)
        )

    def run(start, add_input):
        config = StreamConfig(str(tmp_path / "checkpoint"))
        start(config).awaitTermination()
        add_input()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", fail_after_batch)
            start(config).awaitTermination()
        start(config).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, landing, run_with_a_failure):
    """Stream two DataFrames through ``start(stream_df, *targets, config)``, with a stop and a failure between them."""

    def run(first_df, second_df, start, *targets):
        first_df.write.parquet(str(landing))
        stream_df = file_stream(spark).schema(first_df.schema).parquet(str(landing))
        run_with_a_failure(
            lambda config: start(stream_df, *targets, config),
            lambda: second_df.write.parquet(str(landing), "append"),
        )

    return run


def test_landing_files_are_ingested_exactly_once(
    spark, store, landing, run_with_a_failure
):
    write_feed_file(
        landing / "first.csv",
        {"line_id": 1},
        {"line_id": 1},
        {"line_id": 2, "base_fare": "NA"},
    )
    late_line = {
        "line_id": 4,
        "run_date": date(2025, 2, 1),
        "departure_date_and_time": "2025-04-01",
    }
    run_with_a_failure(
        lambda config: feed_streams.start_fact_ingest(
            stream_feed(spark, str(landing)), store, config
        ),
        lambda: write_feed_file(landing / "second.csv", {"line_id": 3}, late_line),
    )
    stored_df = (
        fact_table(store)
        .read()
        .where("processed_at IS NOT NULL")
        .select("line_id", "season")
    )
    assert_same_rows(
        stored_df, [(1, "Regular"), (1, "Regular"), (3, "Regular"), (4, "Eid_ul_Fitr")]
    )


def test_file_failing_quality_gate_is_fully_quarantined_until_released(
    spark, store, landing, run_with_a_failure
):
    def write_good_and_bad_files():
        write_feed_file(landing / "good.csv", *[{}] * 50, {"base_fare": ""})
        write_feed_file(landing / "bad.csv", {}, {"base_fare": "ask the desk"})

    write_feed_file(landing / "first.csv", {})
    run_with_a_failure(
        lambda config: gate.start_gated_ingest(
            stream_feed(spark, str(landing)), store, config
        ),
        write_good_and_bad_files,
    )
    report_df = gate.read_gate_report(store).select(
        "total_rows", "passed", "loaded_rows", "held_rows"
    )
    assert_same_rows(report_df, [(1, True, 1, 0), (51, True, 50, 0), (2, False, 0, 2)])
    assert sorted(
        collect_column(gate.quarantined_lines_table(store).read(), "base_fare")
    ) == ["100.00", "ask the desk"]
    quarantined_file = gate.quarantined_lines_table(store).read().first().delivery
    # The line without a valid base fare is still excluded from the fact table after release.
    assert [gate.release_delivery(store, quarantined_file) for _ in range(2)] == [1, 1]
    assert fact_table(store).read().count() == 1 + 50 + 1


@pytest.mark.parametrize(
    ("start", "loaded"),
    [(feed_streams.start_fact_ingest, 11), (gate.start_gated_ingest, 10)],
)
def test_malformed_lines_are_quarantined_without_stopping_stream(
    spark, store, landing, run_with_a_failure, start, loaded
):
    malformed = {"one cell too many": "200"}
    write_feed_file(landing / "mostly good.csv", *[{}] * 9, malformed)
    write_feed_file(landing / "good.csv", {})
    run_with_a_failure(
        lambda config: start(stream_feed(spark, str(landing)), store, config),
        lambda: write_feed_file(landing / "half bad.csv", malformed, {}),
    )
    assert fact_table(store).read().count() == loaded
    malformed_lines = feed_streams.malformed_lines_table(store).read().collect()
    assert [(line.reason, line.line_text.strip()[-4:]) for line in malformed_lines] == [
        ("too_many_cells", ",200")
    ] * 2
    if start is gate.start_gated_ingest:
        report_df = gate.read_gate_report(store).select(
            "malformed_lines", "quality_score", "loaded_rows", "held_rows"
        )
        assert_same_rows(report_df, [(1, 90, 9, 0), (0, 100, 1, 0), (1, 50, 0, 1)])


def test_quality_gate_can_group_files_by_folder(spark, store, landing, tmp_path):
    landing.mkdir()
    for name, valid_line_count in (("passes", 9), ("fails", 8)):
        write_feed_file(landing / name / "good.csv", *[{}] * valid_line_count)
        write_feed_file(landing / name / "bad.csv", {"total_fare": "1"})
    config = StreamConfig(str(tmp_path / "checkpoint"))
    gate.start_gated_ingest(
        stream_feed(spark, str(landing)), store, config, by_folder=True
    ).awaitTermination()
    report_df = gate.read_gate_report(store).select(
        "total_rows", "passed", "loaded_rows", "held_rows"
    )
    assert_same_rows(report_df, [(10, True, 10, 0), (9, False, 0, 9)])


def test_late_line_updates_hourly_quality_score(spark, store, deliver):
    may_line = {"received_at": datetime(2025, 5, 1, 23, 59)}
    first_df = feed(spark, {}, {"received_at": datetime(2025, 3, 3, 10)}, may_line)
    scores_table = store.table("scores")
    deliver(
        first_df,
        feed(spark, {"airline": " ", "base_fare": None}),
        feed_streams.start_hourly_quality,
        scores_table,
    )
    assert_same_rows(
        scores_table.read(),
        [
            (datetime(2025, 3, 3, 9), 2, 1, 1, 0, 0, True),
            (datetime(2025, 3, 3, 10), 1, 0, 0, 0, 100, False),
            (datetime(2025, 5, 1, 23), 1, 0, 0, 0, 100, False),
        ],
    )


def test_deduplicates_lines_across_restarts(spark, store, deliver):
    lines = [
        {"line_id": 1, "airline": ""},
        {"line_id": 2, "airline": None},
        {"line_id": 3, "airline": None},
    ]
    table = store.table("first_deliveries", BY_LOAD)
    deliver(
        feed(spark, *lines[:2] * 20),
        feed(spark, *lines * 2),
        feed_streams.start_first_deliveries,
        table,
    )
    assert_same_rows(table.read().drop(LOAD_ID), feed(spark, *lines))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_lines_are_routed_as_late_from_midnight_after_run_date(spark, store, deliver):
    midnight_line = {"received_at": datetime(2025, 3, 4)}
    first_df = feed(
        spark, {"received_at": datetime(2025, 3, 3, 23, 59, 59)}, {"run_date": TUESDAY}
    )
    on_time_table = store.table("on_time", BY_LOAD)
    late_table = store.table("late", BY_LOAD)
    deliver(
        first_df,
        feed(spark, midnight_line, midnight_line),
        feed_streams.start_late_routing,
        on_time_table,
        late_table,
    )
    assert_same_rows(on_time_table.read().drop(LOAD_ID), first_df)
    assert_same_rows(
        feed_streams.find_runs_to_reload(on_time_table.read(), late_table.read()),
        [
            (MONDAY, 1, 2, 1, datetime(2025, 3, 4), True),
            (TUESDAY, 1, 0, 0, datetime(2025, 3, 3, 9, 30), False),
        ],
    )


def test_streaming_kpis_match_batch_refresh(spark, store, tmp_path, deliver):
    first_df = create_facts_df(
        spark, {}, {"airline": None, "total_fare": NAN}, {"airline": "Air B"}
    )
    second_df = create_facts_df(
        spark, {"total_fare": 300.0}, {"source": "CCC", "season": None}
    )
    deliver(first_df, second_df, fact_streams.start_kpi_updates, store)
    batch_store = ParquetFolder(spark, str(tmp_path / "refreshed"))
    refresh_kpis(first_df.union(second_df), batch_store)
    assert_same_rows(read_kpis(store), read_kpis(batch_store))


def test_booking_counts_in_seven_sliding_windows_even_when_late(spark, store, deliver):
    first_df = create_facts_df(
        spark,
        {"run_date": TUESDAY, "total_fare": 300.0},
        {"total_fare": NAN},
        {"source": None},
    )
    deliver(
        first_df,
        create_facts_df(spark, {"total_fare": 100.0}),
        fact_streams.start_route_weeks,
        store,
    )
    windows = fact_streams.read_route_weeks(store).orderBy("week_start").collect()
    assert (windows[0].week_start, windows[-1].week_start) == (
        date(2025, 2, 25),
        TUESDAY,
    )
    assert [(window.booking_count, window.avg_fare) for window in windows] == [
        (2, 100),
        *[(3, 200)] * 6,
        (1, 300),
    ]


def test_streaming_predictions_match_saved_model(spark, store, tmp_path, deliver):
    bookings_df = create_facts_df(
        spark,
        *({"base_fare": fare * 10.0, "total_fare": fare * 12.0} for fare in range(40))
    )
    model = Holdout.fit(bookings_df, ForestSettings(tree_count=3)).model
    model.save(spark, str(tmp_path / "model"))
    first_df = quotes(spark, {}, {"base_fare": NAN})
    second_df = quotes(spark, {}, {"airline": "New Air", "base_fare": 300.0})
    scored_table = store.table("scored", BY_LOAD)
    deliver(
        first_df,
        second_df,
        fact_streams.start_quote_scoring,
        str(tmp_path / "model"),
        scored_table,
    )
    assert_same_rows(
        scored_table.read().drop(LOAD_ID), model.predict(first_df.union(second_df))
    )
