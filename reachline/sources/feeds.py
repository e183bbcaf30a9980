"""Batch and streaming readers for incremental feeds, validating each file against its own columns.

With a single declared schema, Spark reads a missing column as null. This is unsafe because feed rows overwrite entire
stored rows: a file without the attempt timestamp column would cause all of its attempts to be deleted as undated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reachline.columns import RAW_ATTEMPT_COLUMNS
from reachline.errors import MissingInputError
from reachline.files import FileSystem
from reachline.functions.times import parse_timestamp
from reachline.operators.cleaning import RAW_KEYS, conform_schema, require_columns
from reachline.operators.joins import union_by_name
from reachline.schemas import (
    ATTEMPT_FEED_SCHEMA,
    RAW_ATTEMPTS_SCHEMA,
    STATUS_UPDATES_SCHEMA,
)
from reachline.session import create_small_df
from reachline.sources.layouts import Part, build_missing_column_checks
from reachline.sources.tables import CATALOG_PREFIX, read_parts

# As in the history, fall back to the detailed result when a file has no coarse result column.
_FALLBACK_COLUMNS = {"resultado": "resultado_gestion"}


@dataclass(frozen=True)
class Feed:
    """A feed's ``schema`` and its ``optional`` columns. Files missing any other column are rejected."""

    schema: str
    optional: tuple[str, ...] = ()

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read all rows from any location supported by ``read_parts``. An empty folder gives an empty DataFrame."""
        try:
            parts = read_parts(spark, location)
        except MissingInputError:
            if (
                not location
                or location.startswith(CATALOG_PREFIX)
                or not FileSystem(spark, location).exists(location)
            ):
                raise
            return create_small_df(spark, self.schema)
        return union_by_name(*map(self._bound, parts))

    def read_stream(self, reader: DataStreamReader, location: str) -> DataFrame:
        """Stream Parquet files whose column types match the schema.

        A micro-batch that uses a required column fails if a file is missing it, and succeeds once the file is replaced.
        """
        schema, missing_checks = build_missing_column_checks(
            StructType.fromDDL(self.schema)
        )

        def column_expr(name: str) -> str:
            if name in self.optional:
                fallback = (
                    column_expr(_FALLBACK_COLUMNS[name])
                    if name in _FALLBACK_COLUMNS
                    else "NULL"
                )
            else:
                fallback = (
                    f"raise_error(_metadata.file_path || ' has no column {name}')"
                )
            return f"if({missing_checks[name]}, {fallback}, {name})"

        return (
            reader.schema(schema)
            .parquet(location)
            .selectExpr(*(f"{column_expr(name)} AS {name}" for name in missing_checks))
        )

    def _bound(self, part: Part) -> DataFrame:
        target_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        require_columns(
            part.rows,
            [name for name in target_types if name not in self.optional],
            part.source,
        )
        source_types = {name.lower(): dtype for name, dtype in part.rows.dtypes}

        def column_expr(name: str) -> str:
            if name not in source_types:
                return _FALLBACK_COLUMNS.get(name, "NULL")
            return (
                parse_timestamp(name)
                if (source_types[name], target_types[name])
                == ("string", "timestamp_ntz")
                else name
            )

        string_columns = [
            name
            for name, dtype in target_types.items()
            if dtype == "string" and name not in RAW_KEYS
        ]
        cast_exprs = (
            f"cast({column_expr(name)} AS {dtype}) AS {name}"
            for name, dtype in target_types.items()
        )
        return conform_schema(part.rows, string_columns, part.source).selectExpr(
            *cast_exprs
        )


NEW_ATTEMPTS_FEED = Feed(
    RAW_ATTEMPTS_SCHEMA, optional=("attempt_id", *RAW_ATTEMPT_COLUMNS[2:])
)
ATTEMPT_CHANGES_FEED = Feed(ATTEMPT_FEED_SCHEMA, optional=("resultado", "changed_at"))
LINE_STATUS_FEED = Feed(STATUS_UPDATES_SCHEMA)
