"""Tests for CSV ingestion into the staging table. The malformed files are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from fare_engine.columns import DEPARTURE_COLUMN, FARE_COLUMNS, KEY_COLUMNS
from fare_engine.errors import (
    EmptyInputError,
    DuplicateHeaderError,
    MalformedFeedError,
    TooManyValuesError,
)
from fare_engine.plans.ingest import (
    FeedOptions,
    archive_cells,
    ingest_feed,
    ingest_files,
)
from fare_engine.scaling import spreading
from fare_engine.sources.warehouse import staging_table
from tests.comparing import assert_same_rows
from tests.rows import (
    DIRTY_CSV,
    MONDAY,
    TUESDAY,
    create_feed_dfs,
    collect_column,
    write_feed_file,
)


@pytest.fixture
def staging(store):
    return staging_table(store)


@pytest.fixture
def ingest(tmp_path, staging):
    def ingest_text(text: str, **options) -> dict:
        path = tmp_path / "feed.csv"
        path.write_bytes(text.encode())
        return ingest_feed(str(path), staging, FeedOptions(**options))

    return ingest_text


@pytest.mark.parametrize("multiline", [True, False])
def test_cleans_dirty_values_without_dropping_rows(ingest, staging, multiline):
    column_mapping = dict(
        zip(
            DIRTY_CSV.splitlines()[0].split(","),
            [*KEY_COLUMNS, DEPARTURE_COLUMN, *FARE_COLUMNS],
        )
    )
    report = ingest(DIRTY_CSV, multiline=multiline)
    assert report == {
        "rows_read": 7,
        "rows_kept": 7,
        "rows_removed": 0,
        "columns": column_mapping,
    }
    assert_same_rows(
        staging.read().select(*KEY_COLUMNS, DEPARTURE_COLUMN, *FARE_COLUMNS),
        [
            ("A", "AAA", "BBB", datetime(2025, 4, 10, 8), 1000.0, 200.0, 1200.0),
            ("A", "AAA", "BBB", datetime(2025, 6, 1), 1000.0, 200.0, 1200.0),
            (
                "Unknown",
                "AAA",
                "DDD",
                datetime(2025, 12, 15, 23, 59, 59),
                500.0,
                50.0,
                550.0,
            ),
            ("B", "", "CCC", datetime(2025, 1, 15, 12), None, 50.0, 75.0),
            ("B", "Unknown", "CCC", None, None, 50.0, 60.0),
            ("Unknown", "AAA", "CCC", datetime(2025, 12, 14), 100.0, None, 130.0),
            ("C", "EEE", "CCC", datetime(2025, 1, 16), 0.5, 5.0, 5.5),
        ],
    )


def test_rerun_overwrites_staging_with_single_timestamp_and_unique_ids(ingest, staging):
    ingest(DIRTY_CSV)
    ingest(DIRTY_CSV, run_date=MONDAY)
    rows = staging.read().collect()
    assert len(rows) == len({row.record_id for row in rows}) == 7
    assert len({row.created_at for row in rows}) == 1
    assert {row.run_date for row in rows} == {MONDAY}


def test_only_missing_or_invalid_run_dates_default_to_load_date(ingest, staging):
    ingest("Line Id,Run Date\n1,2025-03-04\n2,\n3,soon\n", run_date=MONDAY)
    assert_same_rows(
        staging.read().select("line_id", "run_date"),
        [(1, TUESDAY), (2, MONDAY), (3, MONDAY)],
    )


def test_skips_missing_columns_and_passes_through_extra_columns(ingest, staging):
    ingest("\ufeffTotal Fare,Duration (hrs),No. of `Stops`\r\n0, 1.5 ,NA\r\n")
    (row,) = staging.read().drop("record_id", "run_date", "created_at").collect()
    assert row.asDict() == {
        "total_fare": 0.0,
        "duration": " 1.5 ",
        "no._of_`stops`": None,
    }


def test_preserves_free_text_values(tmp_path, staging):
    remarks = [
        'a "quote", and a comma',
        "two\nlines",
        "ends in \\",
        '\\"',
        " padded ",
        "#1",
        "৳" * 30_000,
    ]
    ingest_feed(
        write_feed_file(
            tmp_path / "feed.csv", *({"remarks": text} for text in remarks)
        ),
        staging,
    )
    assert collect_column(staging.read().orderBy("line_id"), "remarks") == remarks


def test_skips_blank_lines_and_pads_short_rows(ingest, staging):
    ingest("Airline,Source\nA,AAA\n\n  \nB\n")
    assert_same_rows(
        staging.read().select("airline", "source"), [("A", "AAA"), ("B", "Unknown")]
    )


def test_options_preserve_signs_and_drop_rows_with_all_null_keys(ingest, staging):
    report = ingest(
        "Airline,Source,Base Fare\nA,,-5\nNA,,7\n, ,9\n",
        keep_sign=True,
        require_some_key=True,
    )
    assert report.pop("columns") == {
        "Airline": "airline",
        "Source": "source",
        "Base Fare": "base_fare",
    }
    assert report == {"rows_read": 3, "rows_kept": 2, "rows_removed": 1}
    assert sorted(collect_column(staging.read(), "base_fare")) == [-5.0, 9.0]


def test_duplicate_headers_raise_before_staging_is_modified(ingest, staging):
    ingest(DIRTY_CSV)
    with pytest.raises(DuplicateHeaderError, match="base_fare"):
        ingest("Base Fare (BDT),base fare (USD)\n1,2\n")
    assert staging.read().count() == 7


def test_file_without_header_raises(ingest):
    with pytest.raises(EmptyInputError):
        ingest("")


@pytest.mark.parametrize(
    "line",
    ["A,1,200", '"two\nlines",1,', pytest.param(f'"{"a, " * 800_000}",1,x', id="long")],
)
def test_row_with_extra_fields_raises_and_leaves_staging_unchanged(
    ingest, staging, line
):
    ingest(DIRTY_CSV)
    original_rows = staging.read().collect()
    with pytest.raises(MalformedFeedError, match="more cells than its header"):
        ingest(f"Airline,Base Fare\nB,5\n{line}\nC,6\n")
    assert_same_rows(staging.read(), original_rows)


def test_duplicates_share_record_id_and_generated_ids_are_unique_across_loads(
    ingest, staging
):
    ids_by_load = []
    for _ in range(2):
        ingest("Line Id,Airline\n7,A\n7,A\n,B\nunreadable,B\n")
        ids_by_load.append(sorted(collect_column(staging.read(), "record_id")))
    assert ids_by_load[0][:2] == ids_by_load[1][:2] == [7, 7]
    assert len({*ids_by_load[0][2:], *ids_by_load[1][2:]}) == 4


def test_large_file_is_repartitioned_and_record_ids_preserve_file_order(
    ingest, staging, monkeypatch
):
    monkeypatch.setattr(spreading, "ROW_GROUP_BYTES", 4_000)
    ingest("Base Fare,Remarks\n" + "".join(f'{i},"two\nlines"\n' for i in range(2_000)))
    assert len(list(Path(staging.path).glob("*.parquet"))) >= 4
    assert collect_column(staging.read().orderBy("record_id"), "base_fare") == list(
        range(2_000)
    )


def test_mismatched_headers_raise_instead_of_misaligning_columns(tmp_path, staging):
    (tmp_path / "a.csv").write_text("Base Fare,Total Fare\n1,2\n")
    (tmp_path / "b.csv").write_text("Total Fare,Base Fare\n2,1\n")
    with pytest.raises(MalformedFeedError, match="header does not conform"):
        ingest_feed(f"{tmp_path}/*.csv", staging)


def test_mixed_schema_ingest_reports_invalid_files_and_lines_without_failing(
    spark, store, staging
):
    files_df, lines_df = create_feed_dfs(
        spark,
        ["Airline,Total Fare (BDT)", "A,1", '"unclosed', "B,2,3"],
        ["total fare,SOURCE", "4,"],
        ["Airline,airline", "C,D"],
        [None, "E"],
    )
    rejected_table = store.table("refused")
    assert ingest_files(files_df, lines_df, staging, rejected_table) == {
        "rows_kept": 2,
        "lines_skipped": 4,
        "files_refused": 2,
    }
    assert_same_rows(
        staging.read().select(*KEY_COLUMNS[:2], "total_fare"),
        [("A", None, 1.0), (None, "Unknown", 4.0)],
    )
    assert_same_rows(
        rejected_table.read().select("file_id", "header_fault"),
        [(2, "name_clash"), (3, "no_header")],
    )


def test_archive_schema_evolution_preserves_existing_rows(spark, store):
    archive = store.table("archive")
    archive_cells(
        *create_feed_dfs(spark, ["Airline", " A "], ["Never Filled", '"unclosed']),
        archive,
    )
    with pytest.raises(TooManyValuesError):
        archive_cells(
            *create_feed_dfs(spark, ["Seat,Airline", "1F,NA"]), archive, max_columns=1
        )
    archive_cells(*create_feed_dfs(spark, ["Seat,Airline", "1F,NA"]), archive)
    assert sorted(archive.read().columns) == ["airline", "loaded from", "seat"]
    assert_same_rows(
        archive.read().select("airline", "seat"), [(" A ", None), (None, "1F")]
    )
