import math

import pytest
from pyspark.sql.functions import col, when

from fare_engine.model.features import filter_trainable_rows
from fare_engine.model.splits import with_holdout_flag, with_folds, with_test_flag
from fare_engine.queries.fare_model import train_test_split
from fare_engine.queries.inputs import fare_facts
from tests.comparing import assert_same_rows
from tests.rows import create_facts_df, collect_column


@pytest.fixture
def with_a_hot_record(spark):
    """A skewed DataFrame of 6,000 rows, a third of which share one ``record_id``."""
    return spark.range(6_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("record_id")
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_split_holds_out_twenty_percent_overall_and_per_airline_and_run(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    split_df = train_test_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("is_test"),
        filter_trainable_rows(fare_facts(spark, data_dir)).select(
            split_df.columns[:-1]
        ),
    )
    pdf = split_df.toPandas()
    assert pdf.groupby("record_id").is_test.nunique().max() == 1
    for group in [
        pdf,
        *(group for name in ("airline", "run_date") for _, group in pdf.groupby(name)),
    ]:
        records = group.drop_duplicates("record_id")
        assert (
            abs(records.is_test.sum() - len(records) / 5)
            <= 2 * math.sqrt(len(records)) + 1
        )


def test_split_assignment_depends_on_seed_but_not_order_or_other_rows(spark):
    def get_holdout_ids(df, seed=42) -> set[int]:
        return set(
            collect_column(
                with_test_flag(df.toDF("record_id"), seed=seed).where("is_test"),
                "record_id",
            )
        )

    assert get_holdout_ids(spark.range(500)) == get_holdout_ids(
        spark.range(1000).repartition(7)
    ) & set(range(500))
    assert get_holdout_ids(spark.range(500)) != get_holdout_ids(
        spark.range(500), seed=1
    )


def test_rows_without_ids_are_split_by_content(spark):
    facts_df = create_facts_df(
        spark, *({"total_fare": float(i % 50)} for i in range(200))
    ).drop("record_id")
    assignments_df = with_test_flag(facts_df).select("total_fare", "is_test").distinct()
    assert assignments_df.count() == 50
    assert set(collect_column(assignments_df, "is_test")) == {True, False}


@pytest.mark.parametrize("seed", range(6))
def test_hot_key_does_not_skew_holdout_fraction(with_a_hot_record, seed):
    pdf = with_holdout_flag(with_a_hot_record, seed=seed).toPandas()
    assert abs(pdf.is_test.sum() - 1_200) <= 2 * math.sqrt(6_000)
    assert pdf.groupby("record_id").is_test.nunique().max() == 1


def test_folds_are_balanced_and_grouped_by_record_id(with_a_hot_record):
    pdf = with_folds(with_a_hot_record, 3).toPandas()
    assert pdf.fold.value_counts().sort_index().tolist() == pytest.approx(
        [2_000] * 3, rel=0.1
    )
    assert pdf.groupby("record_id").fold.nunique().max() == 1
