import json

import pytest

from fare_engine.cli.main import BAD_DATA, FAILED, SUCCEEDED, main
from fare_engine.operators.kpis import AIRLINE_KPI, ROUTE_KPI, SEASON_KPI
from fare_engine.sources.warehouse import fact_table
from tests.rows import DIRTY_CSV, quotes, write_feed_file


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts its exit code and returns the parsed JSON report."""

    def run_command(command: str, status: int = SUCCEEDED) -> dict:
        assert main(command.split()) == status
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def dirty_feed(tmp_path):
    (tmp_path / "feed.csv").write_text(DIRTY_CSV)
    return tmp_path / "feed.csv"


def test_runs_each_pipeline_job_in_sequence(spark, run, dirty_feed, tmp_path):
    staging_args = f"--staging {tmp_path}/staging"
    analytics_args = f"--analytics {tmp_path}/analytics --fact-table bookings"
    ingest_report = run(
        f"ingest --input {dirty_feed} {staging_args} --run-date 2025-03-03"
    )
    assert (ingest_report["rows_kept"], len(ingest_report["preview"])) == (7, 5)
    assert run(f"validate {staging_args}", BAD_DATA)["null_base_fare"] == 2
    assert len(run(f"validate {staging_args} --min-score 50")["top_airlines"]) == 4
    assert run(f"transform {staging_args} {analytics_args}") == {"fact_rows": 5}
    assert run(f"transform {staging_args} {analytics_args} --reload") == {
        "fact_rows": 5
    }
    assert run(f"transform {staging_args} {analytics_args} --only-unseen") == {
        "fact_rows": 0
    }
    assert run(f"kpis {analytics_args}") == {
        AIRLINE_KPI: 3,
        SEASON_KPI: 4,
        ROUTE_KPI: 4,
    }
    # One of the five fact rows has a null tax value.
    assert (
        run(f"retrain {analytics_args} --model {tmp_path}/model --tree-count 2")[
            "usable_rows"
        ]
        == 4
    )
    quotes(spark, {}, {"airline": None}).write.parquet(f"{tmp_path}/quotes")
    assert run(
        f"score --quotes {tmp_path}/quotes --model {tmp_path}/model --output {tmp_path}"
    ) == {"scored_quotes": 2}


def test_daily_run_is_idempotent(run, dirty_feed, store):
    command = f"daily-run --load-id a --input {dirty_feed} --staging {store.path} --analytics {store.path} --min-score 50"
    assert run(command) == run(command)
    assert fact_table(store).read().count() == 5


@pytest.mark.parametrize(("option", "loaded"), [("", 2), ("--min-score 90", 1)])
def test_stream_processes_files_in_landing_directory(
    run, store, tmp_path, option, loaded
):
    write_feed_file(tmp_path / "landing" / "good.csv", {})
    write_feed_file(tmp_path / "landing" / "bad.csv", {"total_fare": "1"})
    run(
        f"stream --input {tmp_path}/landing --analytics {store.path} --checkpoint {tmp_path}/checkpoint {option}"
    )
    assert fact_table(store).read().count() == loaded


def test_query_writes_result_table(run, store, small_tables):
    assert run(
        f"query top_routes_by_records --data {small_tables} --output {store.path}"
    ) == {"rows": 10}
    assert store.table("top_routes_by_records").read().count() == 10


def test_malformed_feed_exits_with_bad_data_status(run, store, tmp_path):
    feed_path = write_feed_file(tmp_path / "feed.csv", {"one cell too many": "200"})
    assert (
        "more cells"
        in run(f"ingest --input {feed_path} --staging {store.path}", BAD_DATA)["error"]
    )


def test_other_errors_exit_with_failed_status(run, tmp_path):
    assert "does not exist" in run(f"kpis --analytics {tmp_path}", FAILED)["error"]
