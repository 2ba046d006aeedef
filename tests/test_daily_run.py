from dataclasses import replace

import pytest

from fare_engine.errors import MalformedFeedError, QualityGateError
from fare_engine.operators.kpis import AIRLINE_KPI, ROUTE_KPI, SEASON_KPI
from fare_engine.operators.layouts import DATE_COLUMNS
from fare_engine.plans import daily_run
from fare_engine.plans.daily_run import DailyRun
from fare_engine.plans.ingest import Delivery, ingest_feed
from fare_engine.plans.journal import Journal
from fare_engine.sources.warehouse import fact_table, staging_table
from tests.comparing import assert_same_rows
from tests.rows import create_feed_dfs, write_feed_file

# A duplicated row, a row with no base fare, and enough valid rows to pass the quality gate.
FEED_LINES = [{"line_id": 1}, {"line_id": 1}, {"base_fare": "NA"}, *[{}] * 9]
REQUIRED_HEADER = "Airline,Source,Destination,Base Fare,Tax & Surcharge,Total Fare"


class SimulatedCrash(BaseException):
    """Simulates process termination, which bypasses the retry logic."""


class CrashingJournal(Journal):
    """Journal that crashes after the given stage runs but before it is marked complete."""

    def __init__(self, store, stage: str):
        super().__init__(store)
        self.stage = stage

    def record(self, load_id, stage, outcome):
        if stage == self.stage:
            raise SimulatedCrash
        super().record(load_id, stage, outcome)


@pytest.fixture
def load(store, tmp_path):
    return DailyRun(
        "monday", write_feed_file(tmp_path / "feed.csv", *FEED_LINES), store, store
    )


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(daily_run, "sleep", sleep_durations.append)
    return sleep_durations


def assert_loaded_once(store):
    assert fact_table(store).read().count() == 11
    assert_same_rows(store.table(AIRLINE_KPI).read(), [("Air A", 100, 120, 11)])


def fail(*_):
    raise OSError("made to fail")


@pytest.mark.parametrize("stage", ["transform", "kpis"])
def test_restart_skips_completed_stages_without_duplicating_rows(
    load, store, monkeypatch, stage
):
    with pytest.raises(SimulatedCrash):
        load.run(CrashingJournal(store, stage))
    monkeypatch.setattr(daily_run, "ingest_feed", fail)
    monkeypatch.setattr(daily_run, "validate", fail)
    replace(load, retries=0).run()
    assert_loaded_once(store)


def test_restart_reingests_when_another_load_overwrote_staging(load, store, tmp_path):
    with pytest.raises(SimulatedCrash):
        load.run(CrashingJournal(store, "transform"))
    ingest_feed(
        write_feed_file(tmp_path / "other.csv", {"airline": "Other"}),
        staging_table(store),
        load_id="tuesday",
    )
    load.run()
    assert_loaded_once(store)


def test_quality_gate_failure_is_not_retried_and_corrected_feed_is_reingested(
    load, store, tmp_path, waits
):
    write_feed_file(tmp_path / "feed.csv", {"base_fare": ""}, {})
    with pytest.raises(QualityGateError):
        load.run()
    assert waits == []
    assert fact_table(store).read_if_present() is None
    write_feed_file(tmp_path / "feed.csv", *FEED_LINES)
    load.run()
    assert_loaded_once(store)


def test_malformed_feed_error_is_not_retried(load, tmp_path, waits):
    write_feed_file(tmp_path / "feed.csv", *FEED_LINES, {"one cell too many": "200"})
    with pytest.raises(MalformedFeedError):
        load.run()
    assert waits == []


def test_detailed_run_derives_season_from_available_date_column(load, store, tmp_path):
    lines = [
        "A,AAA,BBB,100,20,120,2025-05-01",
        "A,AAA,BBB,160,20,180,2025-04-01",
        "A,BBB,AAA,100,20,120,",
    ]
    (tmp_path / "feed.csv").write_text(
        "\n".join([f"{REQUIRED_HEADER},Booking Date", *lines])
    )
    outcomes = replace(load, detailed=True, date_columns=DATE_COLUMNS).run()
    assert outcomes["ingest"]["columns"]["Booking Date"] == "booking_date"
    seasons_df = store.table(SEASON_KPI).read().select("season", "variation_pct")
    assert_same_rows(
        seasons_df, [("Regular", 50), ("Eid_ul_Fitr", 50), ("Unknown", 50)]
    )
    routes_df = (
        store.table(ROUTE_KPI)
        .read()
        .where("calculated_at IS NOT NULL")
        .select("source", "route_rank")
    )
    assert_same_rows(routes_df, [("AAA", 1), ("BBB", 2)])


def test_delivery_loads_only_valid_files_and_resolves_date_column_per_file(
    spark, load, store
):
    feed_dfs = create_feed_dfs(
        spark,
        [
            f"{REQUIRED_HEADER},Booking Date,Departure Date & Time",
            *["A,AAA,BBB,1,1,2,2025-04-01,"] * 8,
            "1," * 8,
        ],
        [
            f"Departure Date,{REQUIRED_HEADER}",
            "2025-06-01,A,AAA,BBB,1,1,2",
            "2025-06-01,A,AAA,BBB,,1,2",
        ],
        ["Airline,Sorce", "A,AAA"],
        [REQUIRED_HEADER],
    )
    outcomes = replace(
        load, source=Delivery(*feed_dfs), date_columns=DATE_COLUMNS
    ).run()
    assert outcomes["ingest"].pop("columns")["Sorce"] == "sorce"
    rejected_counts = {"missing_columns": 1, "empty": 1}
    assert outcomes["ingest"] == {
        "rows_kept": 10,
        "lines_skipped": 2,
        "files_refused": rejected_counts,
    }
    assert (
        outcomes["validate"]["null_base_fare_pct"],
        outcomes["validate"]["null_airlines_pct"],
    ) == (10, 0)
    assert_same_rows(
        fact_table(store).read().groupBy("season").count(),
        [("Unknown", 8), ("Eid_ul_Adha_Summer", 1)],
    )


def test_failed_stage_is_retried_twice_with_five_minute_delay(
    load, store, waits, monkeypatch
):
    monkeypatch.setattr(daily_run, "ingest_feed", fail)
    with pytest.raises(OSError, match="made to fail"):
        load.run()
    assert waits == [300, 300]
    assert Journal(store).finished("monday") == {}


def test_retry_after_fact_write_is_idempotent(load, store, waits, monkeypatch):
    append_facts = daily_run.append_facts

    def append_and_fail_once(*args):
        row_count = append_facts(*args)
        return row_count if waits else fail()

    monkeypatch.setattr(daily_run, "append_facts", append_and_fail_once)
    load.run()
    assert len(waits) == 1
    assert_loaded_once(store)
