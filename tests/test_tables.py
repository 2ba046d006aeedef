"""Tests for the table contract shared by the Parquet and database stores."""

import pytest
from pyspark.sql.functions import col, lit
from fare_engine.sources.tables import BY_LOAD, BY_RUN_DATE, LOAD_ID
from fare_engine.sources.warehouse import open_store
from tests.comparing import assert_same_rows
from tests.rows import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    corrupt_partition,
    staged,
    collect_column,
)


def test_load_and_retry_do_not_read_unrelated_partitions(spark, store):
    table = store.table("records", BY_RUN_DATE)
    table.put_load(
        staged(spark, {"run_date": MONDAY}, {"run_date": TUESDAY}), "earlier"
    )
    corrupt_partition(table.path, MONDAY)
    for run_date in (TUESDAY, WEDNESDAY):
        table.put_load(
            staged(spark, {"record_id": 7, "run_date": run_date}).withColumn(
                "seat", lit("1F")
            ),
            "retried",
        )
    assert_same_rows(
        table.read_load("retried").select("run_date", "seat"), [(WEDNESDAY, "1F")]
    )
    assert sorted(
        collect_column(table.read().where(col("run_date") > MONDAY), "record_id")
    ) == [2, 7]


def test_load_id_accepts_arbitrary_strings(spark, store):
    table = store.table("records", BY_LOAD)
    load_ids = ["007", "2025-03-03T00:00 a/b%"]
    for load_id in load_ids:
        table.put_load(staged(spark, {}), load_id)
        assert load_id in collect_column(table.read(), LOAD_ID)
    table.put_load(staged(spark), load_ids[1])
    assert collect_column(table.read(), LOAD_ID) == ["007"]


def test_read_fails_when_directory_has_only_uncommitted_write(store, tmp_path):
    (tmp_path / "store" / "records" / "_temporary").mkdir(parents=True)
    with pytest.raises(LookupError):
        store.table("records").read()


def test_credentials_are_passed_to_jdbc_but_redacted_from_logs(spark):
    # The URL and credentials are dummy values; no connection is opened.
    database = open_store(
        spark,
        "jdbc:postgresql://db.invalid/fares?password=made-up",
        "someone",
        "made-up",
    )
    assert database.source_options()["password"] == "made-up"
    assert "made-up" not in f"{database} {database.table('records')}"
