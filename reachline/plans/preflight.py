"""Preflight validation of all campaign inputs, reporting every problem at once instead of one per failed run."""

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import RAW_ATTEMPT_COLUMNS
from reachline.errors import DamagedInputError, InvalidInputError, MissingInputError
from reachline.functions.sql import literal
from reachline.operators.cleaning import RAW_KEYS, column_names, require_columns
from reachline.operators.joins import union_by_name
from reachline.session import create_small_df
from reachline.sources.inputs import (
    InputPaths,
    validate_sheet,
    normalize_locations,
    label_column,
)
from reachline.sources.layouts import Part
from reachline.sources.tables import read_parts

_REFERENCE_VALUE_COLUMNS = {
    "line_status": "activo",
    "activations": "fecha_act",
    "blacklist": "motivo",
}
_STATE_BY_ERROR = {
    MissingInputError: "absent",
    DamagedInputError: "damaged",
    InvalidInputError: "unusable",
}
_REPORT_SCHEMA = (
    "input_name string, state string, kind string, absent_columns string, n_rows bigint, n_with_value bigint,"
    " source string, problem string"
)


def check_inputs(spark: SparkSession, paths: InputPaths) -> DataFrame:
    """Validate each configured input, returning a row per file layout, or a ``problem`` row if a location fails.

    ``state`` is ``ok``, ``absent``, ``damaged`` or ``unusable``. An ``ok`` row reports the missing standard columns,
    the row count, and the non-null count of the input's main column: timestamp, status, activation month or reason.
    """
    summaries, error_rows = [], []
    for name in ("history", "sample", *_REFERENCE_VALUE_COLUMNS):
        for location in filter(None, normalize_locations(getattr(paths, name))):
            try:
                summaries += [
                    _summarize_part(name, part)
                    for part in _read_validated_parts(spark, name, location)
                ]
            except tuple(_STATE_BY_ERROR) as error:
                error_rows.append(
                    (
                        name,
                        _STATE_BY_ERROR[type(error)],
                        None,
                        None,
                        None,
                        None,
                        location,
                        str(error),
                    )
                )
    return union_by_name(create_small_df(spark, _REPORT_SCHEMA, error_rows), *summaries)


def _read_validated_parts(spark: SparkSession, name: str, location: str) -> list[Part]:
    parts = read_parts(spark, location, _REFERENCE_VALUE_COLUMNS.get(name))
    for part in parts:
        require_columns(part.rows, RAW_KEYS, part.source)
    if name == "sample":
        label_column(parts)
    if name in _REFERENCE_VALUE_COLUMNS:
        validate_sheet(parts, _REFERENCE_VALUE_COLUMNS[name])
    return parts


def _summarize_part(name: str, part: Part) -> DataFrame:
    value_column = _REFERENCE_VALUE_COLUMNS.get(name, "fecha_de_gestion")
    actual_columns = column_names(part.rows)
    expected_columns = (
        [value_column]
        if name in _REFERENCE_VALUE_COLUMNS
        else ["attempt_id", *RAW_ATTEMPT_COLUMNS]
    )
    return part.rows.selectExpr(
        f"'{name}' AS input_name",
        "'ok' AS state",
        f"'{part.kind}' AS kind",
        f"'{', '.join(column for column in expected_columns if column not in actual_columns)}' AS absent_columns",
        "count(*) AS n_rows",
        f"count({value_column if value_column in actual_columns else 'NULL'}) AS n_with_value",
        f"{literal(part.source)} AS source",
    )
