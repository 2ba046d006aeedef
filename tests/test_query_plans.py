"""Check that the physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from fare_engine.operators.cleaning import clean_feed
from fare_engine.operators.facts import keep_latest_attempts, to_facts, find_new_records
from fare_engine.operators.kpis import kpi_totals
from fare_engine.operators.quality import validation_report
from fare_engine.queries.catalog import all_queries
from fare_engine.queries.inputs import fare_facts, raw_fares, staged_fares
from fare_engine.sources.warehouse import fact_table
from tests.rows import TUESDAY, create_facts_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def list_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, bottom-up from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def count_shuffled_rows(node) -> int:
    """Return the number of rows shuffled by an executed plan node and its descendants."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_feed_to_facts_has_no_shuffle_or_python_udf(spark, small_tables, plan_of):
    plan = plan_of(to_facts(clean_feed(raw_fares(spark, small_tables))))
    assert set(list_plan_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


def test_fact_load_filters_are_pushed_down(spark, small_tables, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: .*", plan_of(to_facts(staged_fares(spark, small_tables)))
    )[0]
    assert "IsNotNull(airline)" in pushed_filters
    assert "GreaterThanOrEqual(total_fare,0.0)" in pushed_filters


@pytest.mark.parametrize(
    ("report", "shuffles"), [(kpi_totals, 1), (validation_report, 2)]
)
def test_kpi_and_validation_reports_use_single_scan_with_column_pruning(
    spark, small_tables, plan_of, report, shuffles
):
    plan = plan_of(report(fare_facts(spark, small_tables)))
    assert (
        list_plan_operators(plan).count("Scan"),
        list_plan_operators(plan).count("Exchange"),
    ) == (1, shuffles)
    assert "remarks" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_audit",
        "quality_trend_by_run",
        "top_routes_by_records",
        "route_airline_comparison",
        "fare_by_weeks_ahead",
        "airline_season_totals",
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, small_tables, plan_of, name):
    operators = list_plan_operators(plan_of(all_queries()[name](spark, small_tables)))
    assert operators.count("Scan") == 1
    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")


@pytest.mark.parametrize("name", ["preview_staging", "top_airlines_by_records"])
def test_top_n_query_avoids_full_sort(spark, small_tables, plan_of, name):
    operators = list_plan_operators(plan_of(all_queries()[name](spark, small_tables)))
    assert "TakeOrderedAndProject" in operators
    assert "Sort" not in operators


def test_date_filter_prunes_fact_table_partitions(spark, store, plan_of):
    table = fact_table(store)
    table.replace(create_facts_df(spark, {}, {"run_date": TUESDAY}))
    assert re.search(
        r"PartitionFilters: .*2025-03-04",
        plan_of(table.read().where("run_date = '2025-03-04'")),
    )


def test_deduplication_avoids_shuffling_full_rows_for_unique_records(spark):
    def make_bookings(first_id: int, last_id: int):
        with_ids_df = create_facts_df(spark, {}).withColumn(
            "record_id", explode(sequence(lit(first_id), lit(last_id)))
        )
        return with_ids_df.withColumn("total_fare", col("record_id").cast("double"))

    history_df = make_bookings(1, 5_000)
    incoming_df = make_bookings(4_981, 6_000)
    for df, expected_count in (
        (find_new_records(incoming_df, history_df), 1_000),
        (keep_latest_attempts(history_df.union(incoming_df)), 6_000),
    ):
        assert len(df.collect()) == expected_count
        assert 20 <= count_shuffled_rows(df._jdf.queryExecution().executedPlan()) < 200
