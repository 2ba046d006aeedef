"""Daily pipeline: ingest, validate, transform, refresh KPIs and retrain. Safe to rerun after any interruption."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from time import sleep

from fare_engine.columns import DEPARTURE_COLUMN
from fare_engine.errors import InputError
from fare_engine.functions.issues import MIN_QUALITY_SCORE
from fare_engine.model.forest import ForestSettings
from fare_engine.operators.layouts import SEASON_DATE
from fare_engine.plans.fact_load import append_facts
from fare_engine.plans.ingest import Delivery, FeedOptions, ingest_delivery, ingest_feed
from fare_engine.plans.journal import Journal
from fare_engine.plans.kpi_refresh import update_kpis
from fare_engine.plans.retrain import retrain
from fare_engine.plans.validate import validate
from fare_engine.sources.tables import Store
from fare_engine.sources.warehouse import fact_table, staging_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """A single load of ``source``, which is either a CSV feed path or a ``Delivery`` of files with mixed layouts.

    Seasons are derived from the first of ``date_columns`` present in the feed or in each delivered file.
    ``detailed`` adds route ranks, the peak variation and a timestamp to the KPI tables. Retraining is skipped
    unless ``model_path`` is set.

    Each stage reads persisted upstream output, is idempotent, and is recorded in the journal on completion.
    Rerunning the same ``load_id`` therefore resumes from the first unfinished stage.
    """

    load_id: str
    source: str | Delivery
    staging_store: Store
    analytics_store: Store
    model_path: str | None = None
    feed: FeedOptions = FeedOptions()
    forest: ForestSettings = ForestSettings()
    min_score: float = MIN_QUALITY_SCORE
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)
    detailed: bool = False
    date_columns: Sequence[str] = (DEPARTURE_COLUMN,)

    def run(self, journal: Journal | None = None) -> dict[str, dict]:
        """Run the unfinished stages in order and return the results of all stages. Raise if a stage fails."""
        journal = journal or Journal(self.analytics_store)
        log.info("load %s started", self.load_id)
        results = journal.finished(self.load_id)
        if (
            results
            and "transform" not in results
            and not self._is_still_staged(results["ingest"]["rows_kept"])
        ):
            log.warning(
                "load %s: its staged rows have been replaced, so it starts over",
                self.load_id,
            )
            journal.start_over(self.load_id)
            results = {}
        for stage, stage_fn in self._stages().items():
            if stage in results:
                log.info("load %s: %s was finished earlier", self.load_id, stage)
                continue
            try:
                results[stage] = self._attempt(stage, stage_fn)
            except InputError:
                if stage == "validate":
                    # The next run must re-ingest the feed in case it has been corrected.
                    journal.start_over(self.load_id)
                raise
            journal.record(self.load_id, stage, results[stage])
            log.info("load %s: %s finished: %s", self.load_id, stage, results[stage])
        log.info("load %s completed", self.load_id)
        return results

    def _stages(self) -> dict[str, Callable[[], dict]]:
        staging = staging_table(self.staging_store)
        facts = fact_table(self.analytics_store)
        date_columns = (
            [SEASON_DATE] if isinstance(self.source, Delivery) else self.date_columns
        )
        stages = {
            "ingest": self._ingest,
            "validate": lambda: validate(staging.read(), self.min_score).counters,
            "transform": lambda: {
                "fact_rows": append_facts(
                    staging.read(), facts, self.load_id, date_columns
                )
            },
            "kpis": lambda: update_kpis(
                facts, self.load_id, self.analytics_store, self.detailed
            ),
        }
        if self.model_path:
            stages["retrain"] = lambda: retrain(
                facts.read(), self.model_path, self.forest
            )
        return stages

    def _ingest(self) -> dict:
        if isinstance(self.source, Delivery):
            return ingest_delivery(
                self.source, self.staging_store, self.date_columns, self.load_id
            )
        return ingest_feed(
            self.source, staging_table(self.staging_store), self.feed, self.load_id
        )

    def _is_still_staged(self, row_count: int) -> bool:
        staging = staging_table(self.staging_store)
        return (
            staging.read_if_present() is not None
            and staging.read_load(self.load_id).count() == row_count
        )

    def _attempt(self, stage: str, stage_fn: Callable[[], dict]) -> dict:
        retries_left = self.retries
        while True:
            try:
                return stage_fn()
            except Exception as error:
                if isinstance(error, InputError) or retries_left <= 0:
                    log.error(
                        "load %s: %s failed, so no later stage runs: %s",
                        self.load_id,
                        stage,
                        error,
                    )
                    raise
                log.warning(
                    "load %s: %s failed and is retried in %s: %s",
                    self.load_id,
                    stage,
                    self.retry_delay,
                    error,
                )
            retries_left -= 1
            sleep(self.retry_delay.total_seconds())
