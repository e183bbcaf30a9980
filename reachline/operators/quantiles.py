"""Exact quantiles computed from value counts.

Counts, days, ratios and gaps have low cardinality, so aggregating by value first leaves little to shuffle and sort.
This is as cheap as a sketch, but is exact, deterministic and avoids a single-task merge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reachline.functions.features import FEATURE_NAME_EXPR, EXPLODE_FEATURES_EXPR
from reachline.functions.sql import exprs
from reachline.operators.joins import join_on
from reachline.operators.running import with_prior_aggregates


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the nearest-rank percentile of ``value_column`` per group and ``pct``, with the group size ``n_rows``."""
    value_counts = with_prior_aggregates(
        df.groupBy(*keys, value_column).count(),
        keys,
        [value_column],
        sums={"n_below": "count"},
    )
    group_sizes = value_counts.groupBy(*keys).agg(*exprs("sum(count) AS n_rows"))
    targets = group_sizes.selectExpr(
        "*", f"explode(array({', '.join(map(str, percentiles))})) AS pct"
    )
    rank_expr = "greatest((pct * n_rows + 99) DIV 100, 1)"
    quantiles = join_on(value_counts, targets, keys).filter(
        f"{rank_expr} > n_below AND {rank_expr} <= n_below + count"
    )
    return quantiles.selectExpr(*keys, "pct", "n_rows", value_column)


def feature_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles for each of the 16 features."""
    quantiles = compute_quantiles(
        df.selectExpr(EXPLODE_FEATURES_EXPR), ["feature_no"], "value", percentiles
    )
    return quantiles.selectExpr(
        f"{FEATURE_NAME_EXPR} AS feature", "pct", "n_rows", "value AS estimate"
    )
