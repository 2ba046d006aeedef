"""The ``warc`` data source: one row per record in ``.warc`` and ``.warc.gz`` files, on any PyArrow file system."""

import gzip
import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from fare_engine.llm.shipping import ship_library
from fare_engine.llm.warc import records
from fare_engine.sources.files import hadoop_path

# Maps each header column to the WARC header it is read from.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_HEADER_FIELDS = [
    *((name, pa.string()) for name in HEADER_COLUMNS),
    ("content_length", pa.int64()),
    ("headers", pa.map_(pa.string(), pa.string())),
    ("file", pa.string()),
]
_PAYLOAD_FIELDS = [("http_status", pa.int32()), ("payload", pa.binary())]
_FILTERABLE_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_BYTES = 128 * 1024**2
_BATCH_ROWS, _BATCH_BYTES = 2048, 4 * 1024**2
_BUFFER_BYTES = 256 * 1024
_COMPRESSION_LEVEL = 3


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read the records matching ``where`` from an archive, or from all archives under a directory.

    Predicates on ``HEADER_COLUMNS``, content_length and file are pushed down and evaluated as soon as a record's
    headers are parsed. Blocks of filtered-out records, or all blocks if ``payloads`` is false, are skipped without
    decoding, although gzip files still have to be decompressed. ``headers`` maps all lowercase header names to
    their values; a missing header is null. A corrupt file fails the job unless ``skip_corrupt`` is set, which
    keeps the records before the corruption. A directory without archives returns an empty DataFrame.
    """
    register(spark)
    reader = spark.read.format("warc").option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    df = reader.load(
        _qualify_path(spark, path),
        payloads=payloads,
        skipCorrupt=skip_corrupt,
        pushFilters=where is not None,
    )
    # Spark 4.1 reuses a Python reader's pushed filters for all later queries on the same DataFrame. A
    # non-deterministic filter acts as a pushdown barrier, so every such query pushes the same filters.
    return df if where is None else df.where(where).where(spark_partition_id() >= 0)


def write_warc(
    df: DataFrame,
    directory: str,
    compress: bool = True,
    file_bytes: int = _DEFAULT_BYTES,
) -> None:
    """Append rows to a directory as archives of about ``file_bytes``, with one gzip member per record by default.

    Accepts the columns returned by ``read_warc`` and ignores any others. Missing or null values default to a
    response record with status 200, an empty payload, a generated id and the current time. Files are committed
    only after all tasks succeed, and from only one attempt per task.
    """
    register(df.sparkSession)
    supported_columns = [
        name
        for name in df.columns
        if name in {*HEADER_COLUMNS, "headers", "http_status", "payload"}
    ]
    writer = df.select(supported_columns).write.format("warc").mode("append")
    writer.save(
        _qualify_path(df.sparkSession, directory),
        compress=compress,
        fileBytes=file_bytes,
    )


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` available in the session."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(datasource.DataSource):
    """A Spark data source for WARC files.

    Read options: payloads, skipCorrupt, partitionBytes, minPartitions and pushFilters. With pushFilters, reload
    the DataFrame for each query; see ``read_warc``. Write options: compress and fileBytes.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self):
        return from_arrow_schema(self._arrow_schema())

    def reader(self, schema) -> "WarcReader":
        return WarcReader(
            path=_to_absolute_path(self.options["path"]),
            schema=self._arrow_schema(),
            takes_filters=self._flag("pushFilters", False),
            skip_corrupt=self._flag("skipCorrupt", False),
            partition_bytes=int(self.options.get("partitionBytes", _DEFAULT_BYTES)),
            min_partitions=int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use the mode 'append'"
            )
        file_bytes = int(self.options.get("fileBytes", _DEFAULT_BYTES))
        return WarcWriter(
            _to_absolute_path(self.options["path"]),
            self._flag("compress", True),
            file_bytes,
        )

    def _arrow_schema(self) -> pa.Schema:
        return pa.schema(
            _HEADER_FIELDS + _PAYLOAD_FIELDS
            if self._flag("payloads", True)
            else _HEADER_FIELDS
        )

    def _flag(self, name: str, default: bool) -> bool:
        return str(self.options.get(name, default)).lower() == "true"


@dataclass
class WarcReader(datasource.DataSourceReader):
    """Bin-packs whole files into partitions. Files are not splittable, as a payload can look like a record start."""

    path: str
    schema: pa.Schema
    takes_filters: bool
    skip_corrupt: bool
    partition_bytes: int
    min_partitions: int
    filters: tuple[datasource.Filter, ...] = ()

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        if not self.takes_filters:
            return filters
        self.filters = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        archives = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        target_bytes = min(
            self.partition_bytes,
            sum(file.size for file in archives) / self.min_partitions,
        )
        groups, group_bytes = [[]], 0
        for file in archives:
            if groups[-1] and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = _resolve_filesystem(self.path)
        batch, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(file_system, path) for path in partition.value
        ):
            batch.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(batch) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, self.schema)
                batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, self.schema)

    def _archives(self) -> list[fs.FileInfo]:
        file_system, path = _resolve_filesystem(self.path)
        if (path_info := file_system.get_file_info(path)).is_file:
            return [path_info]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and file.path.endswith((".warc", ".warc.gz"))
        ]

    def _rows(self, file_system: fs.FileSystem, path: str) -> Iterator[dict]:
        include_payload = "payload" in self.schema.names
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if file.peek(2)[:2] == b"\x1f\x8b"
                else file
            )
            try:
                for record in records.read_records(stream):
                    headers = record.headers
                    row = {
                        column: headers.get(header.lower())
                        for column, header in HEADER_COLUMNS.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        headers=headers,
                        file=path,
                    )
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        if include_payload:
                            row["http_status"], row["payload"] = record.content()
                        yield row
            except (
                records.CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                if not self.skip_corrupt:
                    raise records.CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The staging files written by one task attempt. Readers ignore them until they are committed."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes staging files in each task, and renames those from successful attempts on commit."""

    def __init__(self, directory: str, compress: bool, file_bytes: int):
        self.folder = directory
        self.compress = compress
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, directory = _resolve_filesystem(self.folder)
        file_system.create_dir(directory)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        encoded_records = (
            self._encode(row) for chunk in chunks for row in chunk.to_pylist()
        )
        staging_paths = []
        for first_record in encoded_records:
            staging_paths.append(
                f"{directory}/{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}.draft"
            )
            with file_system.open_output_stream(
                staging_paths[-1], compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(encoded_records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(staging_paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, directory = _resolve_filesystem(self.folder)
        file_system.create_dir(directory)
        for staging_path in chain.from_iterable(message.paths for message in messages):
            file_system.move(staging_path, staging_path.removesuffix(".draft"))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, _ = _resolve_filesystem(self.folder)
        for staging_path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            with suppress(FileNotFoundError):
                file_system.delete_file(staging_path)

    def _encode(self, row: dict) -> bytes:
        record = records.format_record(*_build_headers_and_block(row))
        return (
            gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
            if self.compress
            else record
        )


def _build_headers_and_block(row: dict) -> tuple[dict[str, str], bytes]:
    headers = {
        header: row[column]
        for column, header in HEADER_COLUMNS.items()
        if row.get(column) is not None
    }
    block = row.get("payload") or b""
    record_type = headers.setdefault("WARC-Type", "response")
    headers["WARC-Record-ID"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
    headers["WARC-Date"] = row.get("date") or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    if record_type == "response":
        headers["WARC-Payload-Digest"] = row.get(
            "payload_digest"
        ) or records.payload_digest(block)
        headers["Content-Type"] = "application/http; msgtype=response"
        block = records.format_http_response(row.get("http_status") or 200, block)
    elif headers.get("Content-Type", "").lower().startswith("application/http"):
        # The reader strips the HTTP envelope from the payload, and it can only be rebuilt for responses.
        headers["Content-Type"] = "application/octet-stream"
    reserved_names = {"content-length", "warc-block-digest", *map(str.lower, headers)}
    extra_headers = row.get("headers") or ()
    headers |= {
        name: value
        for name, value in extra_headers
        if value is not None and name.lower() not in reserved_names
    }
    if record_type == "revisit" and "warc-profile" not in map(str.lower, headers):
        headers["WARC-Profile"] = _REVISIT_PROFILE
    return headers, block


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path against the cluster's default file system, as PyArrow treats paths without a scheme as local."""
    file_system, location = hadoop_path(spark, path)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(location).toUri().toASCIIString()
    )


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    )


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in _FILTERABLE_COLUMNS
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: a comparison with null returns None, as does its negation."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
