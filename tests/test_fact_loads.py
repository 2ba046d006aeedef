from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from fare_engine.columns import DEPARTURE_COLUMN
from fare_engine.operators.fact_audit import build_load_calendar
from fare_engine.operators.facts import label_seasons
from fare_engine.operators.layouts import DATE_COLUMNS
from fare_engine.plans.current_fares import (
    read_current_fares,
    rebuild_current_fares,
    upsert_current_fares,
)
from fare_engine.sources.warehouse import fact_table
from tests.comparing import assert_same_rows
from tests.rows import (
    IN_APRIL,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    create_facts_df,
    staged,
    collect_column,
)


@pytest.fixture
def table(store):
    return fact_table(store)


def read_record_ids(table) -> list[int]:
    return sorted(collect_column(table.read(), "record_id"))


def list_partition_files(table, run_date: date) -> set[Path]:
    return set(Path(table.path, f"run_date={run_date}").iterdir())


def test_season_uses_first_available_date_column(spark):
    staged_df = staged(spark, {DEPARTURE_COLUMN: None}).withColumn(
        "booking_date", lit("2025-07-01")
    )
    assert collect_column(label_seasons(staged_df, DATE_COLUMNS), "season") == [
        "Unknown"
    ]
    assert collect_column(
        label_seasons(staged_df.drop(DEPARTURE_COLUMN), DATE_COLUMNS), "season"
    ) == ["Eid_ul_Adha_Summer"]
    assert collect_column(
        label_seasons(staged_df.drop(DEPARTURE_COLUMN)), "season"
    ) == ["Unknown"]


def test_load_calendar_flags_missing_repeated_and_late_runs(spark):
    late_overrides = {"processed_at": datetime(2025, 3, 7)}
    assert_same_rows(
        build_load_calendar(
            create_facts_df(
                spark, {}, late_overrides, late_overrides | {"run_date": WEDNESDAY}
            )
        ),
        [
            (MONDAY, 2, 2, 0, "repeated"),
            (TUESDAY, 0, 0, None, "missing"),
            (WEDNESDAY, 1, 1, 2, "late"),
        ],
    )


def test_upsert_ignores_stale_fares_and_is_idempotent(spark, store):
    rebuild_current_fares(
        create_facts_df(
            spark, {"cabin": "same day"}, {"cabin": "newer", "run_date": TUESDAY}, {}
        ),
        store,
    )
    updates_df = staged(
        spark,
        {"cabin": "same day"},
        {"cabin": "newer"},
        {"cabin": "new", DEPARTURE_COLUMN: IN_APRIL},
    )
    for _ in range(2):
        upsert_current_fares(updates_df, store)
        assert_same_rows(
            read_current_fares(store).select("cabin", "outcome"),
            [
                ("same day", "updated"),
                ("newer", "kept"),
                ("Economy", "kept"),
                ("new", "inserted"),
            ],
        )


def test_current_fares_can_be_initialized_from_empty_history(spark, store):
    rebuild_current_fares(create_facts_df(spark), store)
    upsert_current_fares(staged(spark, {}), store)
    assert collect_column(read_current_fares(store), "outcome") == ["inserted"]
