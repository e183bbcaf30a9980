"""Skew-resistant running aggregates over ordered groups.

A standard window sorts each group in a single task, and one hot key (the unidentified customer, a placeholder
phone, one label) can account for much of the table. Large groups are therefore range-partitioned into slices of
roughly equal size. Each slice is windowed independently, then combined with the aggregates of the preceding slices.

Sum, min and max over preceding rows are enough to implement ranks, lags, as-of joins and cumulative distributions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from reachline.functions.sql import exprs
from reachline.operators.joins import (
    SAMPLES_PER_SLICE,
    join_on,
    get_max_slices,
    get_min_slice_rows,
)
from reachline.scratch import materialize_with_count

# SQL templates that combine two nullable partial results, keyed by aggregate function.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


def with_prior_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
    is_stored: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Args:
        keys: Grouping columns; empty to treat the whole table as one group.
        order: Sort expressions within a group, each ascending with nulls first.
        sums: Output column name -> expression to sum; 0 for a group's first row.
        maxima: Output column name -> expression to take the maximum of; null if no preceding row has a value.
        minima: Same as ``maxima``, for the minimum.
        is_stored: Whether ``rows`` is read directly from a table. If not, it is materialized for repeated scans.
        slice_rows: Group size above which a group is sliced. Overrides the session setting.
    """
    inputs_by_func = {"sum": sums or {}, "max": maxima or {}, "min": minima or {}}
    agg_funcs = {
        name: func for func, inputs in inputs_by_func.items() for name in inputs
    }
    agg_exprs = {
        name: f"{func}({inputs_by_func[func][name]})"
        for name, func in agg_funcs.items()
    }
    input_columns = rows.columns
    if not keys:
        rows = rows.selectExpr("*", "0 AS _whole")
        keys = ["_whole"]
    rows, n_rows = (rows, rows.count()) if is_stored else materialize_with_count(rows)

    boundaries = _sample_slice_boundaries(rows, n_rows, keys, order, slice_rows)
    if boundaries is None:
        return rows.selectExpr(
            "*", *_prior_window_exprs(agg_exprs, keys, order)
        ).selectExpr(
            *input_columns,
            *(
                f"{_COMBINE_TEMPLATES[func].format(name, 'NULL')} AS {name}"
                for name, func in agg_funcs.items()
            ),
        )

    sliced = _with_slice_id(rows, boundaries, keys, order)
    slice_keys = [*keys, "_slice"]
    slice_aggs = exprs(
        *(f"{agg_expr} AS {name}" for name, agg_expr in agg_exprs.items())
    )
    slice_totals = sliced.filter("_is_cut").groupBy(*slice_keys).agg(*slice_aggs)
    prior_slice_aggs = {
        f"_before_{name}": f"{func}({name})" for name, func in agg_funcs.items()
    }
    prior_slice_totals = slice_totals.selectExpr(
        *slice_keys, *_prior_window_exprs(prior_slice_aggs, keys, ["_slice"])
    )
    windowed = sliced.selectExpr(
        "*", *_prior_window_exprs(agg_exprs, slice_keys, order)
    )
    # Safe to broadcast: one row per slice of a split group, at most about 2 * get_max_slices() rows.
    return join_on(
        windowed, broadcast(prior_slice_totals), slice_keys, "left"
    ).selectExpr(
        *input_columns,
        *(
            f"{_COMBINE_TEMPLATES[func].format(name, f'_before_{name}')} AS {name}"
            for name, func in agg_funcs.items()
        ),
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_column: str,
    is_stored: bool = False,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_prior_aggregates(
        rows, keys, order, sums={output_column: "1L"}, is_stored=is_stored
    ).withColumn(output_column, F.expr(f"{output_column} + 1"))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based row number.

    No slicing is needed: Spark limits each group to ``n`` rows per task before the shuffle.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return rows.selectExpr("*", f"{row_number_expr} AS {output_column}").filter(
        f"{output_column} <= {n}"
    )


def top_n_rows(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the global top ``n`` rows with a 1-based rank in ``place``. Each task emits at most ``n`` rows."""
    top_rows = rows.orderBy(*exprs(*order)).limit(n)
    sorted_rows = top_rows.selectExpr(
        f"sort_array(collect_list(struct({_sort_key_expr(order)}, struct(*) AS row))) AS rows"
    )
    return sorted_rows.selectExpr("posexplode(rows.row) AS (i, row)").selectExpr(
        "i + 1 AS place", "row.*"
    )


def _prior_window_exprs(
    agg_exprs: Mapping[str, str], keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return [
        f"{agg_expr} OVER ({window} {frame}) AS {name}"
        for name, agg_expr in agg_exprs.items()
    ]


def _sort_key_expr(order: Sequence[str]) -> str:
    return (
        "struct("
        + ", ".join(f"{expr} AS part_{i}" for i, expr in enumerate(order))
        + ")"
    )


def _sample_slice_boundaries(
    rows: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    order: Sequence[str],
    min_slice_rows: int | None = None,
) -> DataFrame | None:
    """Return the sorted slice boundaries (``_cuts``) of each large group, or None if no group needs slicing.

    The sampling fraction decreases as the table grows, giving at most about ``get_max_slices()`` boundaries. They
    are collected once, so that slice assignment is deterministic across later passes and task retries.
    """
    spark = rows.sparkSession
    slice_rows = max(
        min_slice_rows or get_min_slice_rows(spark), n_rows // get_max_slices(spark)
    )
    if n_rows <= slice_rows:
        return None
    step = min(SAMPLES_PER_SLICE, slice_rows)
    sample = rows.sample(step / slice_rows, seed=0).selectExpr(
        *keys, f"{_sort_key_expr(order)} AS position"
    )
    numbered = sample.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY position) AS n",
    )
    boundaries = (
        numbered.filter(f"n % {step} = 0")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(position)) AS _cuts"))
    )
    arrow_table = boundaries.toArrow()
    return (
        spark.createDataFrame(arrow_table, boundaries.schema)
        if arrow_table.num_rows
        else None
    )


def _with_slice_id(
    rows: DataFrame, boundaries: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the count of the group's boundaries at or before the row, using an unrolled binary search."""
    sliced = join_on(rows, broadcast(boundaries), keys, "left").selectExpr(
        "*",
        "_cuts IS NOT NULL AS _is_cut",
        f"{_sort_key_expr(order)} AS _position",
        "0 AS _slice",
    )
    for bit in reversed(range(get_max_slices(rows.sparkSession).bit_length())):
        stride = 1 << bit
        increment_expr = (
            f"if(get(_cuts, _slice + {stride - 1}) <= _position, {stride}, 0)"
        )
        sliced = sliced.withColumn("_slice", F.expr(f"_slice + {increment_expr}"))
    return sliced.drop("_cuts", "_position")
