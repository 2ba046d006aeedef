import pytest

from fare_engine.operators.kpis import (
    AIRLINE_KPI,
    ROUTE_KPI,
    SEASON_KPI,
    peak_variation,
)
from fare_engine.plans import kpi_refresh
from fare_engine.plans.ingest import ingest_feed
from fare_engine.plans.kpi_refresh import (
    load_and_refresh,
    merge_load,
    read_kpis,
    refresh_kpis,
)
from fare_engine.sources.parquet import ParquetFolder
from fare_engine.sources.warehouse import staging_table
from tests.comparing import assert_same_rows
from tests.rows import DIRTY_CSV, NAN, create_facts_df, collect_column


def test_dirty_feed_kpis_match_hand_calculated_values(store, tmp_path):
    (tmp_path / "feed.csv").write_text(DIRTY_CSV)
    ingest_feed(str(tmp_path / "feed.csv"), staging_table(store))
    load_and_refresh(staging_table(store).read(), store)
    airlines_df, seasons_df, routes_df = (
        store.table(name).read() for name in (AIRLINE_KPI, SEASON_KPI, ROUTE_KPI)
    )
    variation_pct = (2950 / 3 - 67.75) / 67.75 * 100
    assert_same_rows(
        airlines_df.drop("calculated_at"),
        [("A", 1000, 1200, 2), ("C", 0.5, 5.5, 1), ("Unknown", 300, 340, 2)],
    )
    assert_same_rows(
        seasons_df,
        [
            ("Eid_ul_Fitr", True, 1200, 1, variation_pct),
            ("Eid_ul_Adha_Summer", True, 1200, 1, variation_pct),
            ("Winter_Holiday", True, 550, 1, variation_pct),
            ("Regular", False, 67.75, 2, variation_pct),
        ],
    )
    assert_same_rows(
        routes_df.drop("calculated_at"),
        [
            ("AAA", "BBB", 2, 1200, 1, 1),
            ("AAA", "CCC", 1, 130, 2, 2),
            ("AAA", "DDD", 1, 550, 3, 2),
            ("EEE", "CCC", 1, 5.5, 4, 2),
        ],
    )
    assert (
        len(
            {
                *collect_column(airlines_df, "calculated_at"),
                *collect_column(routes_df, "calculated_at"),
            }
        )
        == 1
    )


def test_refresh_overwrites_tables_and_filters_null_keys_per_table(spark, store):
    refresh_kpis(create_facts_df(spark, {"airline": "Gone"}), store)
    refresh_kpis(
        create_facts_df(
            spark,
            {"total_fare": NAN},
            {"airline": None, "total_fare": -30.0},
            {"season": None},
        ),
        store,
    )
    rows_by_table = {
        name: [row.asDict() for row in store.table(name).read().collect()]
        for name in kpi_refresh.ALL_KPIS
    }
    assert rows_by_table == {
        AIRLINE_KPI: [
            {
                "airline": "Air A",
                "avg_base_fare": 100,
                "avg_total_fare": 120,
                "booking_count": 2,
            }
        ],
        SEASON_KPI: [
            {
                "season": "Regular",
                "is_peak_season": False,
                "avg_fare": -30,
                "booking_count": 2,
            }
        ],
        ROUTE_KPI: [
            {"source": "AAA", "destination": "BBB", "booking_count": 3, "avg_fare": 45}
        ],
    }


def test_incremental_merge_matches_full_refresh_after_failure_and_replay(
    spark, store, tmp_path, monkeypatch
):
    history_df = create_facts_df(spark, {}, {"total_fare": None})
    incremental_df = create_facts_df(
        spark, {"total_fare": 300.0}, {"airline": "Air B", "source": "CCC"}
    )
    assert merge_load(history_df, "history", store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(kpi_refresh, "publish_kpis", lambda *_: 1 / 0)
        merge_load(incremental_df, "monday", store)
    assert merge_load(incremental_df, "monday", store)
    assert not merge_load(incremental_df, "monday", store)
    full_refresh_store = ParquetFolder(spark, str(tmp_path / "refreshed"))
    refresh_kpis(history_df.union(incremental_df), full_refresh_store)
    assert_same_rows(read_kpis(store), read_kpis(full_refresh_store))


def test_peak_variation_uses_configured_non_peak_seasons(spark):
    bookings_df = create_facts_df(
        spark, {"total_fare": 100.0}, {"season": "Off-Peak", "total_fare": 150.0}
    )
    assert_same_rows(peak_variation(bookings_df), [(0, 2, None, 125, None)])
    assert_same_rows(
        peak_variation(bookings_df, non_peak=["Regular"]), [(1, 1, 150, 100, 50)]
    )
