"""An incremental index of a corpus's line hashes, stored as levels of sorted runs like an LSM tree.

A run is a Parquet table, bucketed and sorted by hash, so a batch is merge-joined against it without shuffling or
sorting the run. Each batch adds a run at level 0, and a full level is compacted into one run at the next level.
An entry is thus rewritten once per level, and a batch is joined against a logarithmic number of runs.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fare_engine.llm.frames import (
    RELEASE_SHUFFLES,
    settings,
    get_shuffle_partitions,
    stored,
)
from fare_engine.sources import files

_RUN_SCHEMA = "line_hash binary, documents bigint, keeper bigint"
_MERGE_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Spark 4.1 assumes a union of bucketed tables co-locates matching buckets, but only a row-based union does.
    "spark.sql.parquet.enableVectorizedReader": "false",
    **RELEASE_SHUFFLES,
}


class LineIndex:
    """Tracks each line hash's document frequency and its keeper (the document that retains the line).

    The keeper is the largest doc_id with the line in the first batch that contained it. The index is stored in
    ``folder`` and can be reopened by later jobs, with one writer at a time. A change is committed by publishing
    its manifest, so a failed job leaves the index unchanged. ``buckets`` is fixed on the first write.
    Compacted runs stay on disk for readers; any folder under ``runs`` not listed in ``levels`` may be removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.runs_per_level = runs_per_level
        manifest = {
            "buckets": buckets or get_shuffle_partitions(spark),
            "batches": [],
            "levels": [],
        }
        manifest_names = [
            name
            for name in files.list_names(spark, f"{self.folder}/manifests")
            if name.endswith(".json")
        ]
        if manifest_names:
            manifest = json.loads(
                files.read_text(spark, f"{self.folder}/manifests/{manifest_names[-1]}")
            )
        self.buckets: int = manifest["buckets"]
        self.batches: list[str] = manifest["batches"]
        self.levels: list[list[str]] = manifest["levels"]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Add (line_hash, doc_id) rows as one batch. This is a no-op if ``batch_id`` is already indexed.

        A document must belong to a single batch, where it counts once per line. Rows with a null doc_id are ignored.
        """
        if batch_id in self.batches:
            return
        line_doc_pairs = (
            lines.where(col("doc_id").isNotNull())
            .select("line_hash", col("doc_id").cast("long"))
            .distinct()
        )
        line_stats = line_doc_pairs.groupBy("line_hash").agg(
            count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        with self._opened(self._all_runs()) as runs:
            if runs:
                new_lines = line_stats.drop("documents")
                for run in runs:
                    new_lines = new_lines.join(
                        run.hint("merge"), "line_hash", "left_anti"
                    )
                line_stats = line_stats.drop("keeper").join(
                    new_lines.hint("merge"), "line_hash", "left"
                )
            new_run = self._write(line_stats)
        self._publish([*self.batches, batch_id], self._compacted_with(new_run))

    def repeated(self, min_documents: int) -> DataFrame:
        """Return line_hash, documents and keeper for lines that occur in at least ``min_documents`` documents."""
        with self._opened(self._all_runs()) as runs:
            entries = (
                _merged(runs) if runs else self.spark.createDataFrame([], _RUN_SCHEMA)
            )
            return stored(entries.where(col("documents") >= min_documents))

    def _all_runs(self) -> list[str]:
        return [run_name for level in self.levels for run_name in level]

    def _compacted_with(self, new_run: str) -> list[list[str]]:
        levels, pending_runs = [], [new_run]
        for level in self.levels:
            level, pending_runs = level + pending_runs, []
            if len(level) >= self.runs_per_level:
                with self._opened(level) as runs:
                    level, pending_runs = [], [self._write(_merged(runs))]
            levels.append(level)
        return [*levels, pending_runs] if pending_runs else levels

    def _write(self, entries: DataFrame) -> str:
        """Write the entries as a new run and return its name.

        Entries already hash-partitioned into ``buckets`` partitions give one file per bucket without a repartition.
        """
        run_name = uuid.uuid4().hex
        if self.buckets != get_shuffle_partitions(self.spark):
            entries = entries.repartition(self.buckets, "line_hash")
        with self._table_name() as table:
            writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=self._location(run_name))
        return run_name

    @contextmanager
    def _opened(self, run_names: list[str]) -> Iterator[list[DataFrame]]:
        with settings(self.spark, _MERGE_SETTINGS), ExitStack() as stack:
            tables = [stack.enter_context(self._table_name()) for _ in run_names]
            for table, run_name in zip(tables, run_names):
                self.spark.sql(
                    f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                    f"SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION {{location}}",
                    location=self._location(run_name),
                )
            yield [self.spark.table(table) for table in tables]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only tracks bucketing through its catalog. The tables are external, so dropping them keeps their files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _location(self, name: str) -> str:
        file_system, location = files.hadoop_path(
            self.spark, f"{self.folder}/runs/{name}"
        )
        return file_system.makeQualified(location).toString()

    def _publish(self, batch_ids: list[str], levels: list[list[str]]) -> None:
        manifest = json.dumps(
            {"buckets": self.buckets, "batches": batch_ids, "levels": levels}
        )
        try:
            files.write_text_atomically(
                self.spark,
                f"{self.folder}/manifests/{len(batch_ids):09}.json",
                manifest,
            )
        except FileExistsError as exc:
            raise RuntimeError(
                f"another job has added to the line index in {self.folder}; open it again"
            ) from exc
        self.batches, self.levels = batch_ids, levels


def _merged(runs: list[DataFrame]) -> DataFrame:
    """Merge runs, summing document counts per line. Only the first run to contain a line has a non-null keeper."""
    entries = reduce(DataFrame.unionByName, runs)
    return entries.groupBy("line_hash").agg(
        F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
    )
