"""Streaming queries over fact rows and quote requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fare_engine.columns import ROUTE_COLUMNS
from fare_engine.functions.calendar import truncate_to_month
from fare_engine.model.forest import FareModel
from fare_engine.operators.kpis import kpi_totals
from fare_engine.operators.route_reports import (
    daily_route_totals,
    aggregate_sliding_weeks,
)
from fare_engine.plans.kpi_refresh import publish_kpis
from fare_engine.scaling.materialize import checkpoint
from fare_engine.sources.tables import BY_MONTH, Store, Table
from fare_engine.streaming.sinks import (
    SMALL_STATE_SETTINGS,
    MicroBatch,
    StreamConfig,
    start_foreach_batch,
    start_upserts,
)


def start_kpi_updates(
    facts: DataFrame, store: Store, run: StreamConfig
) -> StreamingQuery:
    """Overwrite the three KPI tables after each micro-batch. State is one row per airline, season and route."""

    def publish_batch(batch: MicroBatch) -> None:
        publish_kpis(checkpoint(batch.rows), store)

    return start_foreach_batch(
        kpi_totals(facts), publish_batch, run, "complete", SMALL_STATE_SETTINGS
    )


def start_route_weeks(
    facts: DataFrame, store: Store, run: StreamConfig
) -> StreamingQuery:
    """Upsert daily booking and fare totals per route for ``read_route_weeks``, including arbitrarily late rows.

    The state and table hold daily totals rather than the seven sliding windows each row falls into. This takes a
    seventh of the work per row, and weekly totals are summed from the daily ones.
    """
    daily_df = daily_route_totals(facts).withColumn(
        BY_MONTH.column, truncate_to_month("run_date")
    )
    return start_upserts(
        daily_df,
        _route_days_table(store),
        ["run_date", *ROUTE_COLUMNS],
        BY_MONTH.column,
        run,
    )


def read_route_weeks(store: Store) -> DataFrame:
    """Return bookings and mean fare per route for the 7-day window starting each day, as of the latest micro-batch."""
    return aggregate_sliding_weeks(_route_days_table(store).read())


def start_quote_scoring(
    quotes: DataFrame, model_path: str, scored: Table, run: StreamConfig
) -> StreamingQuery:
    """Append quotes and their predictions to ``scored``. The model is loaded once, when the stream starts."""
    model = FareModel.load(quotes.sparkSession, model_path)
    return start_foreach_batch(
        model.predict(quotes), lambda batch: batch.append(scored, batch.rows), run
    )


def _route_days_table(store: Store) -> Table:
    return store.table("route_totals_by_day", BY_MONTH)
