"""Jobs that refresh the KPI tables, either in full from the fact table or incrementally from new loads."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from fare_engine.functions.calendar import timestamp_literal
from fare_engine.operators import kpis
from fare_engine.operators.kpis import AIRLINE_KPI, KPI_GROUPS, ROUTE_KPI, SEASON_KPI
from fare_engine.operators.layouts import DATE_COLUMNS
from fare_engine.plans.fact_load import append_facts
from fare_engine.plans.journal import Journal
from fare_engine.scaling.materialize import checkpoint
from fare_engine.session import run_concurrently
from fare_engine.sources.tables import BY_LOAD, Store, Table
from fare_engine.sources.warehouse import fact_table

log = logging.getLogger(__name__)

ALL_KPIS = tuple(KPI_GROUPS)
_MERGE_STAGE = "kpi_merge"


def refresh_kpis(
    facts: DataFrame,
    store: Store,
    kpi_names: Sequence[str] = ALL_KPIS,
    detailed: bool = False,
) -> dict[str, int]:
    """Rebuild the KPI tables from a single scan of the facts. Returns the row count per table.

    ``detailed`` adds route ranks, the peak variation and a calculated_at timestamp.
    """
    return publish_kpis(
        checkpoint(kpis.kpi_totals(facts, kpi_names)), store, kpi_names, detailed
    )


def publish_kpis(
    totals: DataFrame,
    store: Store,
    kpi_names: Sequence[str] = ALL_KPIS,
    detailed: bool = False,
    calculated_at: datetime | None = None,
) -> dict[str, int]:
    """Overwrite the KPI tables from ``kpi_totals`` output that is already checkpointed or cached."""
    timestamp = timestamp_literal(calculated_at)

    def publish(name: str) -> int:
        return store.table(name).replace(
            _build_detailed_kpi(name, totals, timestamp)
            if detailed
            else _build_basic_kpi(name, totals)
        )

    counts = dict(
        zip(
            kpi_names,
            run_concurrently(
                store.spark, [partial(publish, name) for name in kpi_names]
            ),
        )
    )
    log.info("replaced the KPI tables: %s", counts)
    return counts


def load_and_refresh(
    staged: DataFrame, store: Store, load_id: str | None = None
) -> dict[str, int]:
    """Append a staged load to the fact table and refresh the detailed KPI tables.

    Seasons are derived from the departure time, falling back to a booking or departure date if staging lacks it.
    """
    facts = fact_table(store)
    append_facts(staged, facts, load_id, DATE_COLUMNS)
    return refresh_kpis(facts.read(), store, detailed=True)


def update_kpis(
    facts: Table, load_id: str, store: Store, detailed: bool = False
) -> dict[str, int]:
    """Refresh the KPI tables after a load, incrementally when that is guaranteed to match ``refresh_kpis``.

    Running totals are stored with the fact table revision they reflect. If appending this load is the only change
    since that revision, its totals are merged in. Any other change triggers a full table scan.
    """
    totals_table = store.table("kpi_running_totals")
    revision = facts.revision()
    stored_totals = totals_table.read_if_present() if revision else None
    stored_revisions = (
        []
        if stored_totals is None
        else [row.fact_revision for row in stored_totals.take(1)]
    )
    if stored_revisions == [revision]:
        totals = stored_totals.drop("fact_revision")
    elif stored_revisions and facts.has_only_gained(load_id, *stored_revisions):
        totals = kpis.merge_totals(
            stored_totals.drop("fact_revision").unionByName(
                kpis.kpi_totals(facts.read_load(load_id))
            )
        )
    else:
        totals = kpis.kpi_totals(facts.read())
    totals = checkpoint(totals)
    if revision:
        totals_table.replace(totals.withColumn("fact_revision", lit(revision)))
    return publish_kpis(totals, store, detailed=detailed)


def merge_load(new_facts: DataFrame, load_id: str, store: Store) -> bool:
    """Merge one load into the KPI tables without reading earlier facts. Returns False if it was already merged.

    Totals are stored per load ID and summed to build the KPI tables. Rerun the merge to recover from a partial
    failure. To bootstrap from an existing fact table, merge the whole table as the first load.
    """
    journal = Journal(store)
    if _MERGE_STAGE in journal.finished(load_id):
        log.info("load %s is already in the KPI tables", load_id)
        return False
    totals_table = store.table("kpi_totals", BY_LOAD)
    totals_table.put_load(kpis.kpi_totals(new_facts), load_id)
    journal.record(
        load_id,
        _MERGE_STAGE,
        publish_kpis(checkpoint(kpis.merge_totals(totals_table.read())), store),
    )
    return True


def read_kpis(store: Store) -> DataFrame:
    """Return the union of the three stored KPI tables."""
    return kpis.union_kpis(
        *run_concurrently(store.spark, [store.table(name).read for name in ALL_KPIS])
    )


def _build_basic_kpi(name: str, totals: DataFrame) -> DataFrame:
    return {
        AIRLINE_KPI: kpis.airline_kpi,
        SEASON_KPI: kpis.season_kpi,
        ROUTE_KPI: kpis.route_kpi,
    }[name](totals)


def _build_detailed_kpi(name: str, totals: DataFrame, timestamp: Column) -> DataFrame:
    if name == SEASON_KPI:
        return kpis.season_kpi_with_overall_variation(totals)
    kpi_df = _build_basic_kpi(name, totals)
    if name == ROUTE_KPI:
        kpi_df = kpis.with_shared_rank(kpis.with_route_rank(kpi_df))
    return kpi_df.withColumn("calculated_at", timestamp)
