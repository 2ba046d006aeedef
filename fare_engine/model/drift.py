"""Input drift between the quotes being scored and the bookings used to train the model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from fare_engine.columns import KEY_COLUMNS
from fare_engine.functions.numbers import log_scale_bucket, percent
from fare_engine.model.features import (
    AMOUNT_INPUTS,
    PEAK_INPUT,
    has_inputs,
    filter_trainable_rows,
)

# Common rule of thumb: a population stability index (PSI) above this indicates significant drift.
MAX_STABLE_PSI = 0.2
# Amounts are compared in log-scale buckets, each spanning a factor of about 1.6.
_BUCKET_RESOLUTION = 2
# Additive smoothing keeps the log ratio finite when a bucket is empty in either dataset.
_SMOOTHING = 0.5
_NOISE_STDDEVS = 3


def measure_input_drift(
    facts: DataFrame, quotes: DataFrame, max_stable_psi: float = MAX_STABLE_PSI
) -> DataFrame:
    """Compute the PSI of scorable quotes against trainable facts for each input_column.

    Samples from the same population also differ, especially small ones. chance_index estimates this sampling noise
    as the mean of its chi-squared distribution plus three standard deviations. An input is flagged as drifted when
    its PSI exceeds chance_index by more than ``max_stable_psi``. If either dataset is empty, both indexes and the
    flag are null. unseen_pct is the percentage of scorable quotes in buckets with no training data.
    """
    bucket_counts = (
        _bucketize_inputs(filter_trainable_rows(facts), is_quote=False)
        .unionByName(_bucketize_inputs(quotes.where(has_inputs()), is_quote=True))
        .groupBy("input_column", "bucket")
        .agg(
            count_if("is_quote").alias("quotes"),
            count_if(~col("is_quote")).alias("facts"),
        )
    )
    smoothed_quotes = col("quotes") + _SMOOTHING
    smoothed_facts = col("facts") + _SMOOTHING

    def mean_log_ratio(weight: Column) -> Column:
        return F.sum(weight * log(smoothed_quotes / smoothed_facts)) / F.sum(weight)

    # The dataset totals cancel out, so counts can replace proportions and a single aggregation is enough.
    psi = mean_log_ratio(smoothed_quotes) - mean_log_ratio(smoothed_facts)
    unseen_quotes = when(col("facts") == 0, col("quotes")).otherwise(0)
    quote_rows = F.sum("quotes")
    fact_rows = F.sum("facts")
    degrees_of_freedom = count("*") - 1
    sample_size_factor = try_divide(
        quote_rows + fact_rows, quote_rows.cast("double") * fact_rows
    )
    noise_threshold = (
        degrees_of_freedom + _NOISE_STDDEVS * sqrt(2 * degrees_of_freedom)
    ) * sample_size_factor
    return bucket_counts.groupBy("input_column").agg(
        quote_rows.alias("quote_rows"),
        fact_rows.alias("fact_rows"),
        count("*").alias("bucket_count"),
        when(least(quote_rows, fact_rows) > 0, psi).alias("stability_index"),
        noise_threshold.alias("chance_index"),
        percent(F.sum(unseen_quotes), quote_rows).alias("unseen_pct"),
        (psi > max_stable_psi + noise_threshold).alias("drifted"),
    )


def _bucketize_inputs(df: DataFrame, is_quote: bool) -> DataFrame:
    buckets = {name: col(name) for name in (*KEY_COLUMNS, PEAK_INPUT)}
    buckets |= {
        name: log_scale_bucket(name, _BUCKET_RESOLUTION) for name in AMOUNT_INPUTS
    }
    return (
        df.select(
            *(bucket.cast("string").alias(name) for name, bucket in buckets.items())
        )
        .unpivot([], list(buckets), "input_column", "bucket")
        .withColumn("is_quote", lit(is_quote))
    )
