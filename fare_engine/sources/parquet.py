"""Tables stored as Parquet directories on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from fare_engine.errors import ColumnTypeError
from fare_engine.scaling.materialize import checkpoint, partition_values
from fare_engine.scaling.spreading import WriteLayout, rebalance_by
from fare_engine.sources import files
from fare_engine.sources.table_notes import TableMetadata
from fare_engine.sources.tables import LOAD_ID, Partitioning, Store, Table

# Spark's directory name for a null partition value, and the characters it escapes in other values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_IN_PATHS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


@dataclass(frozen=True)
class ParquetTable(Table):
    """A table backed by a Parquet file or directory.

    Files become visible only on job commit, so lost executors and task retries leave no partial output.
    ``TableMetadata`` lets a load into a partitioned table list and read only its own partitions.
    """

    spark: SparkSession = field(repr=False)
    path: str
    partitioning: Partitioning | None = field(default=None, repr=False)

    def read_if_present(self) -> DataFrame | None:
        schema = self._stored_schema()
        return (
            None
            if schema is None
            else self.spark.read.schema(schema).parquet(self.path)
        )

    def read_load(self, load_id: str) -> DataFrame:
        if not (
            self._tracks_loads
            and self._notes.covers_all_loads()
            and files.has_data_files(self.spark, self.path)
        ):
            return super().read_load(load_id)
        rows = self._read_partitions(self._notes.partitions_of(load_id))
        return rows.where(
            col(LOAD_ID) == load_id if LOAD_ID in rows.columns else lit(False)
        )

    def replace(self, rows: DataFrame) -> int:
        if files.has_data_files(self.spark, self.path):
            # Spark clears the directory before running the query, which could fail or read from that directory.
            rows = checkpoint(rows)
        row_count = self._write(rows, "overwrite", partitionOverwriteMode="static")[
            "rows"
        ]
        self._notes.note_schema(self._with_partition_last(rows.schema))
        if self._tracks_loads:
            self._notes.note_change()
        return row_count

    def append(self, rows: DataFrame) -> int:
        self._announce(rows)
        return self._write(rows, "append")["rows"]

    def replace_slices(self, rows: DataFrame, column: str, values: Sequence) -> int:
        """Overwrite matching rows, without a table scan if ``column`` is the partition column.

        In that case ``rows`` may derive from this table. For other columns, only affected partitions are rewritten.
        """
        self._announce(rows)
        if self.partitioning and column == self.partitioning.column:
            return self._replace_partitions(rows, values)["rows"]
        return self._replace_among(self.read_if_present(), rows, column, values)

    def put_load(
        self,
        rows: DataFrame,
        load_id: str,
        maybe_stored: bool = True,
        group_by: str | None = None,
        layout: WriteLayout | None = None,
    ) -> int:
        if not self._tracks_loads:
            return super().put_load(rows, load_id, maybe_stored, group_by)
        self._note_stored_loads()
        load_df = rows.withColumn(LOAD_ID, lit(load_id))
        prior_partitions = self._notes.partitions_of(load_id)
        self._announce(
            load_df, load_id, is_first_attempt=not prior_partitions, layout=layout
        )
        may_have_stale_rows = (
            maybe_stored
            and prior_partitions
            and files.has_data_files(self.spark, self.path)
        )
        existing_df = (
            self._read_partitions(prior_partitions) if may_have_stale_rows else None
        )
        return self._replace_among(existing_df, load_df, LOAD_ID, [load_id], group_by)

    def revision(self) -> str | None:
        return self._notes.revision()

    def has_only_gained(self, load_id: str, since: str) -> bool:
        return self._notes.has_only_gained(load_id, since)

    @property
    def _notes(self) -> TableMetadata:
        return TableMetadata(self.spark, self.path)

    @property
    def _tracks_loads(self) -> bool:
        return self.partitioning is not None and self.partitioning.column != LOAD_ID

    def _stored_schema(self) -> StructType | None:
        if not files.has_data_files(self.spark, self.path):
            return None
        recorded_schema = self._notes.schema()
        return recorded_schema or self._with_partition_last(
            self.spark.read.parquet(self.path, mergeSchema=True).schema
        )

    def _with_partition_last(self, schema: StructType) -> StructType:
        """Put the partition column last, with its declared type. Type inference would read load ID '007' as 7."""
        if not self.partitioning:
            return schema
        partition_field = StructField(
            self.partitioning.column, DataType.fromDDL(self.partitioning.data_type)
        )
        return StructType(
            [
                *(column for column in schema if column.name != partition_field.name),
                partition_field,
            ]
        )

    def _read_partitions(self, partition_names: Iterable[str]) -> DataFrame:
        paths = [
            path
            for name in partition_names
            if files.exists(self.spark, path := f"{self.path}/{name}")
        ]
        return (
            self.spark.read.schema(self._stored_schema())
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _announce(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        is_first_attempt: bool = False,
        layout: WriteLayout | None = None,
    ) -> None:
        """Update the table metadata before writing ``rows``."""
        schema = self._with_partition_last(
            _merge_schemas(self._stored_schema() or StructType(), rows.schema)
        )
        if self._tracks_loads:
            self._notes.note_change(load_id, is_first_attempt)
            if layout and layout.column == self.partitioning.column:
                self._notes.note_load(load_id, map(self._partition_name, layout.values))
            elif LOAD_ID in rows.columns:
                self._note_loads(rows)
        if schema != self._notes.schema():
            self._notes.note_schema(schema)

    def _note_stored_loads(self) -> None:
        """Backfill load metadata with a one-time scan if the table was overwritten or written externally."""
        if not self._notes.covers_all_loads():
            if LOAD_ID in (self._stored_schema() or StructType()).names:
                self._note_loads(self.read())
            self._notes.note_coverage()

    def _note_loads(self, rows: DataFrame) -> None:
        load_partitions_df = (
            rows.where(isnotnull(LOAD_ID))
            .select(LOAD_ID, self.partitioning.column)
            .distinct()
        )
        loads_df = load_partitions_df.groupBy(LOAD_ID).agg(
            collect_set(struct(self.partitioning.column))
        )
        for load_id, partitions in loads_df.toLocalIterator():
            self._notes.note_load(
                load_id, (self._partition_name(value) for (value,) in partitions)
            )

    def _replace_among(
        self,
        existing_df: DataFrame | None,
        rows: DataFrame,
        column: str,
        values: Sequence,
        group_by: str | None = None,
    ) -> int:
        """Overwrite matching rows. ``existing_df`` must consist of whole partitions and include every stale row."""
        new_df = rebalance_by(rows, group_by) if group_by else rows
        matches_values = col(column).isin(
            [value for value in values if value is not None]
        )
        affected_partitions = (
            []
            if existing_df is None
            else self._partitions_holding(existing_df.where(matches_values))
        )
        if not affected_partitions:
            return self._write(new_df, "append")["rows"]
        row_count = rows.count()
        # This form of the predicate is pushed down to the scan, which skips files containing only stale rows.
        merged_df = existing_df.where(isnull(column) | ~matches_values).unionByName(
            new_df, allowMissingColumns=True
        )
        if self.partitioning:
            partition_col = col(self.partitioning.column)
            is_affected = when(
                partition_col.isNull(), None in affected_partitions
            ).otherwise(partition_col.isin(set(affected_partitions) - {None}))
            metrics = self._replace_partitions(
                merged_df.where(is_affected),
                affected_partitions,
                count_if(matches_values).alias("new"),
            )
            if metrics["new"] != row_count:
                self._write(new_df.where(~is_affected), "append")
        else:
            self.replace(merged_df)
        return row_count

    def _partitions_holding(self, rows: DataFrame) -> list:
        """Return the partition values of the given stored rows. An unpartitioned table counts as one partition."""
        if self.partitioning:
            return partition_values(rows, self.partitioning.column)
        return [] if rows.isEmpty() else [None]

    def _write(
        self, rows: DataFrame, mode: str, *extra_metrics: Column, **options: str
    ) -> dict:
        """Write ``rows`` and return the observed row count along with any ``extra_metrics``."""
        partition_by = self.partitioning.column if self.partitioning else None
        observation = Observation()
        observed_df = rows.observe(
            observation, count("*").alias("rows"), *extra_metrics
        )
        observed_df.write.options(**options).parquet(self.path, mode, partition_by)
        if (
            partition_by
            and not observation.get["rows"]
            and not files.has_data_files(self.spark, self.path)
        ):
            # The table needs at least one file to exist, so write an empty partition.
            self._empty_partition(None, rows)
        return observation.get

    def _replace_partitions(
        self, rows: DataFrame, values: Sequence, *extra_metrics: Column
    ) -> dict:
        partitions_metric = collect_set(struct(self.partitioning.column)).alias(
            "partitions"
        )
        metrics = self._write(
            rows,
            "overwrite",
            partitions_metric,
            *extra_metrics,
            partitionOverwriteMode="dynamic",
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        for value in set(values) - {value for (value,) in metrics["partitions"]}:
            if files.exists(self.spark, f"{self.path}/{self._partition_name(value)}"):
                self._empty_partition(value, rows)
        return metrics

    def _empty_partition(self, value, template_df: DataFrame) -> None:
        empty_df = template_df.drop(self.partitioning.column).limit(0)
        empty_df.write.parquet(
            f"{self.path}/{self._partition_name(value)}", "overwrite"
        )

    def _partition_name(self, value) -> str:
        escaped_value = (
            _NULL_PARTITION
            if value is None
            else _ESCAPED_IN_PATHS.sub(_percent_encode, str(value))
        )
        return f"{self.partitioning.column}={escaped_value}"


@dataclass(frozen=True)
class ParquetFolder(Store):
    """A store backed by a directory, with one subdirectory per table."""

    spark: SparkSession = field(repr=False)
    path: str

    def table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path.rstrip('/')}/{name}", partitioning)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if existing_types.get(column.name.lower(), incoming_type) != incoming_type:
            raise ColumnTypeError(
                f"{column.name} is stored as {existing_types[column.name.lower()]}, not as {incoming_type}"
            )
    return StructType(
        [
            *existing,
            *(
                column
                for column in incoming
                if column.name.lower() not in existing_types
            ),
        ]
    )


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"
