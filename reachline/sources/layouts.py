"""Read folders whose files have different schemas.

By default, Spark infers a folder's schema from one file and silently drops or misaligns the columns of the others.
Schema merging alone is not enough, because a missing column must be distinguished from a null value. Files are
therefore grouped by layout, in parallel using Spark's built-in readers, and each layout is scanned separately.
"""

import csv
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import array, from_csv, inline, lit
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from reachline.columns import INPUT_COLUMNS
from reachline.errors import DamagedInputError, InvalidInputError
from reachline.files import escape_glob
from reachline.functions.sql import any_of, exprs, literal, quoted
from reachline.sources.csv_records import is_complete_record, assemble_records
from reachline.sources.uploads import list_files

CSV = "CSV"
MULTILINE_CSV = "CSV with quoted line breaks"
PARQUET = "Parquet"
XLSX = "XLSX"

# Each layout adds a branch to every query plan that reads the input.
MAX_LAYOUTS = 64

_FILE_PATH_COLUMN = "_metadata.file_path"

# Sentinels near the limit of each type's range, so they never collide with a real ID, phone, timestamp or result.
_MISSING_SENTINELS = {
    "string": literal("\U0010ffff absent"),
    "tinyint": "-128Y",
    "smallint": "-32768S",
    "int": "-2147483648",
    "bigint": "-9223372036854775808L",
    "float": "-3.4E38F",
    "double": "-1.7E308D",
    "date": "DATE '9999-12-30'",
    "timestamp": "TIMESTAMP_LTZ '9999-12-30 00:00:00.000001Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 00:00:00.000001'",
}


@dataclass(frozen=True)
class Part:
    """Input rows that share a schema. ``source`` identifies their table or one of their files."""

    rows: DataFrame
    source: str
    kind: str


@dataclass(frozen=True)
class FileSet:
    """Files of a single format at or under a location. ``example`` is the path of one of them."""

    spark: SparkSession
    location: str
    example: str
    is_partitioned: bool = False
    n_files: int = 1

    def reader(self) -> DataFrameReader:
        return self.spark.read.options(
            recursiveFileLookup=not self.is_partitioned, ignoreCorruptFiles=False
        )


def csv_parts(files: FileSet) -> list[Part]:
    """Read CSV files into one part per layout, with all columns as strings.

    A single pass finds each file's header and checks whether every line is a complete record. If so, the file is
    split across tasks as usual. Files with quoted line breaks have their records reassembled first, and fall back to
    one task per file only if they also contain stray quotes.
    """
    lines_df = files.reader().text(files.location).filter("trim(value) != ''")
    # Including collect_set makes Spark use hash-based rather than sort-based aggregation.
    layout_aggs = exprs(
        "first(value) FILTER (WHERE _metadata.file_block_start = 0) AS header",
        f"array_min(collect_set({is_complete_record('value')})) AS is_splittable",
    )
    layouts = _by_layout(
        lines_df.groupBy(*exprs(f"{_FILE_PATH_COLUMN} AS file")).agg(*layout_aggs),
        files,
    )
    nonblank_paths = [path for *_, paths in layouts for path in paths]
    if len(nonblank_paths) < files.n_files:
        blank_file = (
            list_files(files.spark, files.location)
            .filter(f"NOT {_build_file_filter(nonblank_paths)}")
            .select("path")
            .first()
        )
        raise DamagedInputError(f"{blank_file.path} is blank: it has not even a header")

    def read_layout(header: str | None, is_splittable: bool, paths: list[str]) -> Part:
        schema = _build_header_schema(header or "")
        file_filter = "true" if len(layouts) == 1 else _build_file_filter(paths)
        records_df = not is_splittable and assemble_records(
            files.reader().text(files.location, lineSep="\n").filter(file_filter)
        )
        if records_df:
            fields = from_csv("value", lit(schema.toDDL()), {"escape": '"'})
            df = records_df.select(
                inline(array(fields)), *map(quoted, records_df.columns[1:])
            )
        else:
            reader = (
                files.reader()
                .schema(schema)
                .options(header=True, multiLine=not is_splittable, escape='"')
            )
            df = reader.csv(files.location).filter(file_filter)
        return Part(df, min(paths), CSV if is_splittable else MULTILINE_CSV)

    return [read_layout(*layout) for layout in layouts]


def parquet_parts(files: FileSet) -> list[Part]:
    """Read Parquet files into one part per distinct set of known columns and types. Unknown columns are merged."""
    schema = _infer_merged_schema(files.reader(), [files.location])
    if files.n_files == 1:
        return [
            Part(
                files.reader().schema(schema).parquet(files.location),
                files.example,
                PARQUET,
            )
        ]
    if schema is not None:
        return list(_split_by_missing_columns(files, schema, "true", files.location))

    file_entries = (
        list_files(files.spark, files.location)
        .selectExpr("path", f"{_FILE_PATH_COLUMN} AS file")
        .collect()
    )
    file_groups = [sorted(file_entries)]
    paths_by_schema = {}
    for group in file_groups:
        if len(file_groups) > 8 * MAX_LAYOUTS:
            raise InvalidInputError(
                f"the types of columns change too often among the files of {files.location}"
            )
        schema = _infer_merged_schema(
            files.spark.read, [escape_glob(entry.path) for entry in group]
        )
        if schema is None:
            file_groups += [group[: len(group) // 2], group[len(group) // 2 :]]
        else:
            paths_by_schema.setdefault(schema, []).extend(entry.file for entry in group)
    schema_groups = paths_by_schema.items()
    return [
        part
        for schema, paths in schema_groups
        for part in _split_by_missing_columns(
            files, schema, _build_file_filter(paths), min(paths)
        )
    ]


def _infer_merged_schema(
    reader: DataFrameReader, paths: Sequence[str]
) -> StructType | None:
    """Return the merged schema from the Parquet footers, or None if column types conflict."""
    try:
        return reader.option("mergeSchema", True).parquet(*paths).schema
    except (Py4JJavaError, PySparkException) as error:
        if footer_match := re.search(r"CANNOT_READ_FILE_FOOTER\] (.*)", str(error)):
            raise DamagedInputError(footer_match[1]) from error
        if "CANNOT_MERGE" in str(error):
            return None
        raise


def _split_by_missing_columns(
    files: FileSet, schema: StructType, file_filter: str, source: str
) -> Iterator[Part]:
    """Group the files matching ``file_filter`` by which known columns they are missing.

    The files must be compatible with ``schema``. Files with all columns are ruled out from footer statistics alone.
    """
    partition_columns = (
        set(re.findall("/([^/=]+)=", files.example.lower()))
        if files.is_partitioned
        else set()
    )
    probe_schema, missing_checks = build_missing_column_checks(
        f for f in schema if f.name.lower() in set(INPUT_COLUMNS) - partition_columns
    )
    missing_names_sql = ", ".join(
        f"if({check}, {literal(name)}, NULL)" for name, check in missing_checks.items()
    )
    incomplete_df = (
        files.reader()
        .schema(probe_schema)
        .parquet(files.location)
        .filter(file_filter)
        .filter(any_of([*missing_checks.values()]))
    )
    layouts = _by_layout(
        incomplete_df.selectExpr(
            f"{_FILE_PATH_COLUMN} AS file",
            f"concat_ws(',', array({missing_names_sql}))",
        ).distinct(),
        files,
    )

    df = files.reader().schema(schema).parquet(files.location).filter(file_filter)
    for missing_names, paths in layouts:
        yield Part(
            df.filter(_build_file_filter(paths)).drop(*missing_names.split(",")),
            min(paths),
            PARQUET,
        )
    complete_df = df.filter(
        f"NOT {_build_file_filter([path for _, paths in layouts for path in paths])}"
    )
    if not layouts or not complete_df.isEmpty():
        yield Part(complete_df, source, PARQUET)


def build_missing_column_checks(
    fields: Iterable[StructField],
) -> tuple[StructType, dict[str, str]]:
    """Return a Parquet read schema and, per column, a SQL predicate that is true if the row's file is missing it.

    Spark fills a missing column with its default value, so a sentinel default identifies exactly those files.
    """
    field_sentinels = [
        (field, sentinel)
        for field in fields
        if (sentinel := _get_missing_sentinel(field))
    ]
    probe_fields = [
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        for field, sentinel in field_sentinels
    ]
    return StructType(probe_fields), {
        field.name: f"{quoted(field.name)} = {sentinel}"
        for field, sentinel in field_sentinels
    }


def _get_missing_sentinel(field: StructField) -> str | None:
    dtype = field.dataType
    if isinstance(dtype, DecimalType):
        return f"-{'9' * (dtype.precision - dtype.scale)}.{'9' * dtype.scale}BD"
    return _MISSING_SENTINELS.get(dtype.simpleString())


def _by_layout(traits: DataFrame, files: FileSet) -> list[Row]:
    """Group files by layout. Each returned row holds the layout's attributes followed by its list of ``file`` paths."""
    layouts = (
        traits.groupBy(*map(quoted, traits.columns[1:]))
        .agg(*exprs("collect_list(file)"))
        .take(MAX_LAYOUTS + 1)
    )
    if len(layouts) > MAX_LAYOUTS:
        raise InvalidInputError(
            f"the files of {files.location} have more than {MAX_LAYOUTS} different layouts"
        )
    return sorted(layouts, key=lambda layout: min(layout[-1]))


def _build_file_filter(paths: Sequence[str]) -> str:
    """Build a predicate that Spark uses for file pruning, so only ``paths`` are opened."""
    return (
        f"{_FILE_PATH_COLUMN} IN ({', '.join(map(literal, paths))})"
        if paths
        else "false"
    )


def _build_header_schema(header: str) -> StructType:
    """Build a string schema from a CSV header. Empty names and repeats (case-insensitive) become ``_c<index>``."""
    names = []
    for index, name in enumerate(next(csv.reader([header])) or [""]):
        names.append(
            f"_c{index}" if name.lower() in ("", *map(str.lower, names)) else name
        )
    return StructType([StructField(name, StringType()) for name in names])
