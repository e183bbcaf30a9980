"""The ``warc`` data source, which reads and writes web archives on local disk, HDFS, S3, GCS or Azure.

    read_warc(spark, input_dir, "record_type = 'response' AND target_uri LIKE 'https:%'")

    register_warc(spark)
    spark.read.format("warc").load(input_dir).write.format("warc").mode("append").save(output_dir)

Pushed-down filters on header columns are evaluated as soon as a record's headers are parsed, and the payloads of
non-matching records are skipped. All payloads are skipped if the read schema omits both ``payload`` and
``http_headers``. Any additional string or integer column maps to a header: ``warc_page_id`` is ``WARC-Page-Id``.

Spark 4.1 caches one Python reader per ``load``, along with the filters last pushed to it, and reuses it for every scan
of that DataFrame. Filtering the same DataFrame in two different ways would silently drop records. Filter pushdown
therefore requires the ``pushFilters`` option, which ``read_warc`` enables safely.

Paths are resolved as in Spark, so a path without a scheme refers to the cluster's default file system. PyArrow opens
the files with its own credentials, and schemes it does not support are rejected.

The reader also accepts ``maxPartitionBytes`` and ``ignoreCorruptFiles``, which keeps the records preceding the
corruption instead of failing. The writer is append-only and accepts ``maxFileBytes`` and ``compression`` (``gzip`` or
``none``).
"""

import heapq
import io
import operator
import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachline.files import FileSystem
from reachline.llm.warc_format import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    split_http,
)

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, content_type string, content_length bigint,"
    " payload_digest string, refers_to string, headers map<string, string>, http_headers string, payload binary,"
    " file string"
)

_HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BLOCK_COLUMNS = ("http_headers", "payload")
_NON_HEADER_COLUMNS = (*_BLOCK_COLUMNS, "headers", "file")

_COMPARISON_OPERATORS = {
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
_NULL_SAFE_FILTERS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)

_PATH_PATTERN = re.compile(
    r"(?:([a-zA-Z][\w+.-]*):(?=/))?(?://([^/]*))?(.*)", re.DOTALL
)
_ARROW_SCHEMES = {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}

_DEFAULT_PARTITION_BYTES = 32 << 20
_DEFAULT_FILE_BYTES = 128 << 20
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 256 << 10


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")

    class SessionWarcSource(WarcSource):
        working_folder = FileSystem(spark, ".").qualified(".")

    spark.dataSource.register(SessionWarcSource)


def read_warc(
    spark: SparkSession,
    location: str,
    condition: str = "true",
    schema: str = RECORD_SCHEMA,
    **options,
) -> DataFrame:
    """Read the records in a file or directory that match a SQL ``condition``, which is pushed down to the scan."""
    register_warc(spark)
    records_df = (
        spark.read.format("warc")
        .schema(schema)
        .load(location, pushFilters=True, **options)
    )
    # The generator blocks pushdown of downstream filters, so every use of the result pushes the same filters.
    return records_df.where(condition).selectExpr("inline(array(struct(*)))")


class WarcSource(datasource.DataSource):
    """The WARC data source.

    Data sources run without a session, so ``register_warc`` supplies Spark's working directory for path resolution.
    """

    working_folder: str

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            schema,
            resolve_arrow_uri(self.options["path"], self.working_folder),
            self.options,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or write to a new folder"
            )
        return WarcWriter(
            resolve_arrow_uri(self.options["path"], self.working_folder), self.options
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, location: str, options: dict):
        self.schema = to_arrow_schema(schema)
        self.location = location
        self.conditions = []
        self.partition_bytes = int(
            options.get("maxPartitionBytes", _DEFAULT_PARTITION_BYTES)
        )
        self.ignores_damage = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self.takes_filters = options.get("pushFilters", "false").lower() == "true"
        self.header_columns = {
            field.name: (
                _column_to_header_name(field.name).lower(),
                pa.types.is_integer(field.type),
            )
            for field in self.schema
            if field.name not in _NON_HEADER_COLUMNS
        }

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported filters on header columns, if enabled, and yield the rest for Spark to evaluate."""
        for condition in filters:
            predicate = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            is_supported = isinstance(
                predicate, (*_COMPARISON_OPERATORS, *_NULL_SAFE_FILTERS)
            )
            if (
                self.takes_filters
                and is_supported
                and predicate.attribute[0] in self.header_columns
            ):
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        """Assign files, largest first, to the currently smallest partition.

        Files are not splittable because record boundaries cannot be detected from an arbitrary offset.
        """
        fs, root = pyarrow.fs.FileSystem.from_uri(self.location)
        archives = [fs.get_file_info(root)]
        if not archives[0].is_file:
            entries = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
            archives = [
                entry
                for entry in entries
                if entry.is_file and _is_archive(entry.path[len(root) :])
            ]
        target_partitions = -(
            -sum(archive.size for archive in archives) // self.partition_bytes
        )
        partitions = [
            (0, []) for _ in range(max(min(target_partitions, len(archives)), 1))
        ]
        for archive in sorted(archives, key=lambda entry: (-entry.size, entry.path)):
            size, paths = partitions[0]
            paths.append(archive.path)
            heapq.heapreplace(partitions, (size + archive.size, paths))
        return [datasource.InputPartition(paths) for _, paths in partitions]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        fs = pyarrow.fs.FileSystem.from_uri(self.location)[0]
        rows = []
        n_bytes = 0
        for path in partition.value:
            for row in self._rows(fs, path):
                rows.append(row)
                n_bytes += len(row.get("payload", b""))
                if len(rows) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, fs: pyarrow.fs.FileSystem, path: str) -> Iterator[dict]:
        needs_block = any(column in self.schema.names for column in _BLOCK_COLUMNS)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
            reader = RecordReader(file)
            try:
                for headers in reader:
                    row = {"headers": headers, "file": path}
                    for column, (name, is_integer) in self.header_columns.items():
                        row[column] = (
                            _try_parse_int(headers.get(name))
                            if is_integer
                            else headers.get(name)
                        )
                    if not all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        continue
                    if needs_block and headers.get(
                        "content-type", ""
                    ).lower().startswith("application/http"):
                        row["http_headers"], row["payload"] = split_http(reader.block())
                    elif needs_block:
                        row["payload"] = reader.block()
                    yield row
            except CorruptArchiveError as error:
                if not self.ignores_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, renames only those from the task attempts that Spark accepts.

    Lost or retried tasks therefore never produce duplicate records.
    """

    def __init__(self, location: str, options: dict):
        compression = options.get("compression", "gzip").lower()
        if compression not in ("gzip", "none"):
            raise ValueError(f"compression must be gzip or none, not {compression}")
        self.gzip_level, self.suffix = (
            (3, ".warc.gz") if compression == "gzip" else (None, ".warc")
        )
        self.location = location
        self.file_bytes = int(options.get("maxFileBytes", _DEFAULT_FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = pyarrow.fs.FileSystem.from_uri(self.location)
        fs.create_dir(output_dir)
        file_names, remaining_bytes = [], 0
        with ExitStack() as stack:
            for batch in iterator:
                header_names = {
                    name: _column_to_header_name(name)
                    for name in batch.schema.names
                    if name not in _NON_HEADER_COLUMNS
                }
                for row in batch.to_pylist():
                    if remaining_bytes <= 0:
                        stack.close()
                        file_names.append(f"part-{uuid4().hex}{self.suffix}")
                        stream = fs.open_output_stream(
                            f"{output_dir}/_{file_names[-1]}", None, _BUFFER_BYTES
                        )
                        archive, remaining_bytes = (
                            stack.enter_context(stream),
                            self.file_bytes,
                        )
                    remaining_bytes -= archive.write(self._record(row, header_names))
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        fs, output_dir = pyarrow.fs.FileSystem.from_uri(self.location)
        fs.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            fs.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, output_dir = pyarrow.fs.FileSystem.from_uri(self.location)
        staging_paths = [
            f"{output_dir}/_{name}"
            for message in messages
            if message
            for name in message.names
        ]
        for entry in fs.get_file_info(staging_paths):
            if entry.is_file:
                fs.delete_file(entry.path)

    def _record(self, row: dict, header_names: dict[str, str]) -> bytes:
        if any(row.get(column) is None for column in _REQUIRED_COLUMNS):
            raise ValueError(f"every record needs {', '.join(_REQUIRED_COLUMNS)}")
        header_pairs = [
            *(row.get("headers") or []),
            *((name, row[column]) for column, name in header_names.items()),
        ]
        by_lower_name = {name.lower(): (name, value) for name, value in header_pairs}
        by_lower_name.pop("content-length", None)
        headers = {
            name: value for name, value in by_lower_name.values() if value is not None
        }
        http_headers = (
            b""
            if row.get("http_headers") is None
            else f"{row['http_headers']}\r\n\r\n".encode()
        )
        return encode_record(
            headers, http_headers + (row.get("payload") or b""), self.gzip_level
        )


def resolve_arrow_uri(location: str, working_dir: str) -> str:
    """Resolve the Spark path ``location`` to a PyArrow URI. Spark paths are not percent-encoded."""
    scheme, host, path = _PATH_PATTERN.fullmatch(location).groups()
    default_scheme, default_host, base_path = _PATH_PATTERN.fullmatch(
        working_dir
    ).groups()
    if scheme in (None, default_scheme):
        scheme = default_scheme
        host = host or default_host
        path = posixpath.join(base_path, path or "/")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"archives cannot lie on the file system {scheme}, only on {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}://{host or ''}{quote(posixpath.normpath(path or '/'))}"


def _is_archive(relative_path: str) -> bool:
    is_hidden = any(name.startswith(("_", ".")) for name in relative_path.split("/"))
    return (
        relative_path.lower().endswith(
            (".warc", ".wat", ".wet", ".warc.gz", ".wat.gz", ".wet.gz")
        )
        and not is_hidden
    )


def _column_to_header_name(column: str) -> str:
    return _HEADER_NAMES.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _try_parse_int(value: str | None) -> int | None:
    try:
        return int(value)
    except (TypeError, ValueError):
        return None


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: a comparison with a missing header returns ``None``."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_SAFE_FILTERS):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(condition)](value, condition.value)
    )
