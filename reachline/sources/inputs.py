"""Read and clean the inputs of the ranking, IVR and training jobs, resolving columns by name."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reachline.errors import InvalidInputError, MissingInputError
from reachline.functions.sql import quoted
from reachline.operators import cleaning
from reachline.operators.joins import union_by_name
from reachline.operators.profiles import Portfolio
from reachline.operators.training import TrainingInputs
from reachline.session import run_concurrently, create_small_df
from reachline.sources.feeds import ATTEMPT_CHANGES_FEED, LINE_STATUS_FEED
from reachline.sources.layouts import Part
from reachline.sources.tables import read_parts

log = logging.getLogger(__name__)

Locations = str | Sequence[str]


@dataclass(frozen=True)
class InputPaths:
    """Input locations, in any form supported by ``read_parts``. Jobs ignore the inputs they do not need.

    The history and reference tables can each have multiple locations, such as a snapshot plus later uploads.
    ``time_formats`` lists Spark datetime patterns accepted for timestamps and dates in addition to ISO format.
    Set ``needs_history`` once a portfolio has history, so a mistyped path is not mistaken for a new portfolio.
    """

    line_status: Locations
    activations: Locations
    blacklist: Locations | None = None
    history: Locations | None = None
    sample: str | None = None
    time_formats: Sequence[str] = ()
    needs_history: bool = False


def normalize_locations(locations: Locations | None) -> Sequence[str | None]:
    return [locations] if isinstance(locations, str) else locations or [None]


def _read_parts_or_empty(
    spark: SparkSession,
    location: str | None,
    required: bool,
    value_column: str | None = None,
) -> list[Part]:
    """Read an input's parts, or return an empty list if it is optional and missing. Corrupt inputs always raise."""
    try:
        return read_parts(spark, location, value_column)
    except MissingInputError as error:
        if required:
            raise
        if location is not None:
            log.warning("%s; going on as if it were empty", error)
        return []


def _empty_parts(spark: SparkSession) -> list[Part]:
    return [
        Part(
            create_small_df(spark, "dni string, telefono string"),
            "an absent input",
            "nothing",
        )
    ]


def validate_sheet(parts: Sequence[Part], value_column: str) -> None:
    """Warn about files missing ``value_column``. Reject a blacklist if all of its files are missing it."""
    incomplete_sources = [
        part.source
        for part in parts
        if value_column not in cleaning.column_names(part.rows)
    ]
    if (
        value_column == "motivo"
        and incomplete_sources
        and len(incomplete_sources) == len(parts)
    ):
        raise InvalidInputError(
            f"the blacklist {incomplete_sources[0]} has no column motivo; found {parts[0].rows.columns}"
        )
    for source in incomplete_sources:
        log.warning(
            "%s has no column %s, so its rows have no such value", source, value_column
        )


def _read_sheet(
    spark: SparkSession,
    locations: Locations | None,
    value_column: str,
    time_formats: Sequence[str] = (),
    required: bool = True,
) -> DataFrame:
    parts = []
    for location in normalize_locations(locations):
        location_parts = _read_parts_or_empty(spark, location, required, value_column)
        validate_sheet(location_parts, value_column)
        parts += location_parts
    normalized = (
        (cleaning.with_iso_times(part.rows, time_formats), part.source)
        for part in parts or _empty_parts(spark)
    )
    return union_by_name(
        *(
            cleaning.clean_reference_table(df, value_column, source)
            for df, source in normalized
        )
    )


def _union_attempt_parts(
    parts: Sequence[Part], time_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform each part separately. To union multiple parts, cast unknown columns to string so their types match."""
    conformed_dfs = [
        cleaning.conform_attempts(
            cleaning.with_iso_times(p.rows, time_formats), p.source
        )
        for p in parts
    ]
    if len(conformed_dfs) == 1:
        return conformed_dfs[0]
    cast_exprs = (
        [f"string({name}) AS {name}" for name in map(quoted, df.columns[1:])]
        for df in conformed_dfs
    )
    return union_by_name(
        *(
            df.selectExpr("attempt_id", *columns)
            for df, columns in zip(conformed_dfs, cast_exprs)
        )
    )


def read_attempts(spark: SparkSession, location: str) -> DataFrame:
    """Read raw attempts, mapping the columns present in each file to the standard names."""
    return _union_attempt_parts(read_parts(spark, location))


def read_raw_history(
    spark: SparkSession,
    locations: Locations | None,
    time_formats: Sequence[str] = (),
    required: bool = False,
) -> DataFrame:
    """Read attempts from all locations. Missing history is empty by default, since a new portfolio has none yet."""
    parts = [
        part
        for location in normalize_locations(locations)
        for part in _read_parts_or_empty(spark, location, required)
    ]
    projected_parts = [
        replace(part, rows=cleaning.select_attempt_columns(part.rows))
        for part in parts or _empty_parts(spark)
    ]
    return _union_attempt_parts(projected_parts, time_formats)


def read_history(
    spark: SparkSession,
    locations: Locations | None,
    time_formats: Sequence[str] = (),
    required: bool = False,
) -> DataFrame:
    """Read the attempt history with ``read_raw_history`` and clean it."""
    return cleaning.clean_attempts(
        read_raw_history(spark, locations, time_formats, required)
    )


def label_column(parts: Sequence[Part]) -> str:
    """Return the sample's label column, preferring ``resultado``. Every file needs a timestamp and a result column."""
    for part in parts:
        cleaning.require_columns(
            part.rows, ["fecha_de_gestion"], f"the training sample {part.source}"
        )
        if not cleaning.column_names(part.rows) & {"resultado", "resultado_gestion"}:
            raise InvalidInputError(
                f"the training sample {part.source} has neither resultado nor resultado_gestion"
            )
    return (
        "resultado"
        if any("resultado" in cleaning.column_names(p.rows) for p in parts)
        else "resultado_gestion"
    )


def read_sample(
    spark: SparkSession, location: str | None, time_formats: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Return the training sample and the name of its label column."""
    parts = read_parts(spark, location)
    label_col = label_column(parts)
    log.info("labels are taken from the column %s", label_col)
    return (
        cleaning.normalize_for_dedup(_union_attempt_parts(parts, time_formats)),
        label_col,
    )


def read_line_status(spark: SparkSession, locations: Locations) -> DataFrame:
    return _read_sheet(spark, locations, "activo")


def read_activations(
    spark: SparkSession, locations: Locations, time_formats: Sequence[str] = ()
) -> DataFrame:
    return _read_sheet(spark, locations, "fecha_act", time_formats)


def read_blacklist(
    spark: SparkSession, locations: Locations | None, required: bool = True
) -> DataFrame:
    return _read_sheet(spark, locations, "motivo", required=required)


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read the change feed of new and corrected attempts."""
    return ATTEMPT_CHANGES_FEED.read(spark, location)


def read_status_updates(spark: SparkSession, location: str) -> DataFrame:
    """Read the feed of dated line status updates."""
    return LINE_STATUS_FEED.read(spark, location)


def read_portfolio(
    spark: SparkSession, paths: InputPaths, needs_blacklist: bool = True
) -> Portfolio:
    """Read a campaign's inputs. Both master tables are required, and by default so is the blacklist."""
    tables = run_concurrently(
        spark,
        lambda: read_history(
            spark, paths.history, paths.time_formats, paths.needs_history
        ),
        lambda: read_line_status(spark, paths.line_status),
        lambda: read_activations(spark, paths.activations, paths.time_formats),
        lambda: read_blacklist(spark, paths.blacklist, needs_blacklist),
    )
    return Portfolio(*tables)


def read_training_inputs(spark: SparkSession, paths: InputPaths) -> TrainingInputs:
    """Read the training inputs. Training places no calls, so a missing blacklist is treated as empty."""
    (sample_df, label_col), *reference_dfs = run_concurrently(
        spark,
        lambda: read_sample(spark, paths.sample, paths.time_formats),
        lambda: read_line_status(spark, paths.line_status),
        lambda: read_activations(spark, paths.activations, paths.time_formats),
        lambda: read_blacklist(spark, paths.blacklist, required=False),
    )
    return TrainingInputs(sample_df, *reference_dfs, label_col)
