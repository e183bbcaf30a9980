"""Row-level operators on the line status and activation master tables, for jobs that do not aggregate them per pair."""

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.features import line_active, line_age_months
from reachline.functions.sql import exprs
from reachline.functions.times import parse_date
from reachline.operators.joins import full_join, union_by_name
from reachline.rules import DEFAULT_RULES, Rules


def distinct_master_values(
    line_status: DataFrame, activations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate each pair's raw ``activo`` and ``fecha_act`` values, so duplicates do not fan out a join."""
    return (
        line_status.selectExpr(*PAIR_KEY, "activo").distinct(),
        activations.selectExpr(*PAIR_KEY, "fecha_act").distinct(),
    )


def build_master_variants(line_status: DataFrame, activations: DataFrame) -> DataFrame:
    """Return every status and activation date combination per pair, with null where a master table lacks the pair."""
    return full_join(*distinct_master_values(line_status, activations), PAIR_KEY)


def with_line_features(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``line_active`` and ``line_age_months``, derived from each row's ``activo`` and ``fecha_act``."""
    return df.selectExpr(
        "*",
        f"{line_active('activo', rules)} AS line_active",
        f"{line_age_months(parse_date('fecha_act'), rules)} AS line_age_months",
    )


def find_master_conflicts(
    line_status: DataFrame, activations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pairs listed as both active and inactive, or with multiple activation dates."""
    master_rows = union_by_name(
        line_status.selectExpr(
            *PAIR_KEY, f"{line_active('activo', rules)} AS line_active"
        ),
        activations.selectExpr(*PAIR_KEY, f"{parse_date('fecha_act')} AS activated_on"),
    )
    aggs = exprs(
        "count(line_active) AS n_status_rows",
        "count_if(line_active = 1) AS n_active_rows",
        "count(DISTINCT activated_on) AS n_dates",
        "min(activated_on) AS first_activated_on",
        "max(activated_on) AS last_activated_on",
    )
    return (
        master_rows.groupBy(*PAIR_KEY)
        .agg(*aggs)
        .filter("n_active_rows NOT IN (0, n_status_rows) OR n_dates > 1")
    )
