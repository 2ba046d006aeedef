import pytest

from fare_engine.errors import EmptyInputError, MissingColumnsError, QualityGateError
from fare_engine.operators.duplicates import drop_duplicates
from fare_engine.operators.plausibility import (
    find_implausible_durations,
    find_spelling_variants,
)
from fare_engine.operators.profiling import fare_statistics
from fare_engine.operators.quality import validation_report
from fare_engine.plans.ingest import ingest_feed
from fare_engine.plans.validate import validate_staged, quarantine_rows, validate
from fare_engine.sources.warehouse import staging_table
from tests.comparing import assert_same_rows
from tests.rows import DIRTY_CSV, NAN, STAGED_RECORD, TUESDAY, staged, collect_column


def test_dirty_feed_produces_quality_counters_and_profile(store, tmp_path):
    (tmp_path / "feed.csv").write_text(DIRTY_CSV)
    ingest_feed(str(tmp_path / "feed.csv"), staging_table(store))
    result = validate_staged(staging_table(store).read())
    assert {name: value for name, value in result.counters.items() if value} == {
        "total_rows": 7,
        "null_source": 1,
        "null_source_pct": pytest.approx(100 / 7),
        "null_base_fare": 2,
        "null_base_fare_pct": pytest.approx(200 / 7),
        "duplicates": 1,
        "valid_rows": 4,
        "quality_score": pytest.approx(400 / 7),
    }
    statistics = {
        row.pop("column_name"): list(row.values())
        for row in result.profile["fare_statistics"]
    }
    assert statistics["base_fare"] == pytest.approx(
        [5, 520.1, 476.3088, 0.5, 100, 500, 1000, 1000]
    )
    assert statistics["total_fare"] == pytest.approx(
        [7, 460.0714, 536.5003, 5.5, 67.5, 130, 875, 1200]
    )
    assert [row["airline"] for row in result.profile["top_airlines"]] == [
        "A",
        "B",
        "Unknown",
        "C",
    ]
    assert result.profile["top_routes"][0] == {
        "route_rank": 1,
        "source": "AAA",
        "destination": "BBB",
        "record_count": 2,
    }


@pytest.mark.parametrize(
    ("rows", "faulty", "passed"), [(10, 1, True), (1000, 100, True), (999, 100, False)]
)
def test_quality_threshold_of_ninety_is_inclusive(spark, rows, faulty, passed):
    staged_df = staged(spark, *[{"airline": ""}] * faulty, *[{}] * (rows - faulty))
    assert validation_report(staged_df).first().passed is passed


def test_quality_gate_error_includes_counters_and_allows_negative_score(spark):
    with pytest.raises(QualityGateError, match="null_total_fare") as exc_info:
        validate(staged(spark, {"airline": None, "base_fare": -1.0, "total_fare": NAN}))
    assert exc_info.value.counters["valid_rows"] == -2
    assert exc_info.value.counters["quality_score"] == -200


def test_empty_table_fails_validation(spark):
    with pytest.raises(EmptyInputError):
        validate(staged(spark))


def test_validation_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="source, tax_and_surcharge"):
        validate(staged(spark, {}).drop("tax_and_surcharge", "source"))


def test_every_row_is_routed_unchanged_to_clean_or_quarantine_table(spark, store):
    valid_rows = [
        {"airline": " "},
        {"source": "Unknown"},
        {"tax_and_surcharge": None},
        {"total_fare": 120.005},
    ]
    staged_df = staged(
        spark,
        *valid_rows,
        {"total_fare": 120.02},
        {"destination": "", "tax_and_surcharge": -20.0}
    )
    clean_table = store.table("clean")
    quarantine_table = store.table("quarantine")
    assert quarantine_rows(staged_df, clean_table, quarantine_table) == {
        "clean_rows": 4,
        "quarantined_rows": 2,
    }
    assert_same_rows(
        clean_table.read().union(quarantine_table.read().select(staged_df.columns)),
        staged_df,
    )
    assert collect_column(quarantine_table.read().orderBy("record_id"), "issues") == [
        "inconsistent_totals",
        "null_destination,negative_tax,inconsistent_totals",
    ]


def test_deduplication_keeps_first_record_without_merging_values(spark):
    staged_df = staged(
        spark,
        {"record_id": 9, "base_fare": None},
        {"record_id": 2, "base_fare": NAN, "run_date": TUESDAY, "remarks": None},
        {"record_id": 5, "airline": None},
        {"record_id": 6, "airline": ""},
    )
    deduped_df = drop_duplicates(staged_df)
    assert sorted(collect_column(deduped_df, "record_id")) == [2, 5, 6]
    assert_same_rows(
        deduped_df.where("record_id = 2").select("run_date", "base_fare", "remarks"),
        [(TUESDAY, None, None)],
    )
    assert_same_rows(drop_duplicates(deduped_df), deduped_df)


def test_fare_statistics_include_columns_with_only_missing_values(spark):
    statistics_df = fare_statistics(
        staged(spark, {"base_fare": NAN}), ["base_fare", "total_fare"]
    )
    assert_same_rows(
        statistics_df,
        [("base_fare", 0, *[None] * 7), ("total_fare", 1, 120.0, None, *[120.0] * 5)],
    )


def test_spelling_variants_differ_in_case_padding_or_unicode_form_but_not_accents(
    spark,
):
    names = ["Aéro", "Aéro", "Ae\u0301ro", "\xa0aéro", "Aero"]
    variants_df = find_spelling_variants(
        staged(spark, *({"airline": name} for name in names))
    )
    assert_same_rows(
        variants_df, [("airline", name, 1, "Aéro", 2) for name in names[2:4]]
    )


def test_durations_are_validated_against_route_median(spark):
    departure = STAGED_RECORD["departure_date_and_time"]
    arrival_hours = [12, 12, 12, 12, 7, 9, 23]
    implausible_df = find_implausible_durations(
        staged(
            spark,
            *(
                {"arrival_date_and_time": departure.replace(hour=h)}
                for h in arrival_hours
            )
        )
    )
    assert_same_rows(
        implausible_df.select("record_id", "usual_minutes", "problem"),
        [
            (5, 240.0, "not_after_departure"),
            (6, 240.0, "too_short"),
            (7, 240.0, "too_long"),
        ],
    )
