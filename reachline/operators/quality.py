"""Data quality reports for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reachline.columns import PAIR_KEY
from reachline.functions.outcomes import outcome_kind_conditions
from reachline.functions.phones import is_valid, classify_phone
from reachline.functions.sql import exprs, literal
from reachline.functions.times import parse_timestamp
from reachline.operators.cleaning import CLEAN_KEYS, RAW_TIMES, column_names
from reachline.operators.joins import union_by_name
from reachline.operators.running import top_n_rows
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize
from reachline.session import create_small_df


def with_phone_validity(pairs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``verdict`` (the line type, or the reason the phone is invalid) and ``is_valid`` to each pair."""
    return pairs.selectExpr(
        "*", f"{classify_phone(rules)} AS verdict", f"{is_valid(rules)} AS is_valid"
    )


def summarize_outcome_codes(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count attempts per outcome and detail code, with a 0/1 flag per outcome kind. Unknown codes get all zeros."""
    code_counts = attempts.groupBy("outcome", "detail").agg(
        *exprs("count(*) AS n_attempts")
    )
    return code_counts.selectExpr(
        "*",
        *(
            f"int({condition}) AS is_{kind}"
            for kind, condition in outcome_kind_conditions(rules).items()
        ),
    )


def most_frequent_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return a column's ``n`` most frequent values, including null, with rank (``place``) and ``share`` of all rows."""
    counts = materialize(df.groupBy(column).agg(*exprs("count(*) AS n_rows")))
    top_values = top_n_rows(counts, ["-n_rows", f"{column} IS NULL", column], n)
    return top_values.withColumn(
        "share", col("n_rows") / counts.selectExpr("sum(n_rows)").scalar()
    )


def summarize_input_quality(
    raw_tables: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per raw table with an unknown ID, an unnormalized or invalid phone, or no parseable date."""

    def prepare_source(name: str, raw_df: DataFrame) -> DataFrame:
        time_columns = [
            column for column in RAW_TIMES if column in column_names(raw_df)
        ]
        undated_expr = (
            f"{parse_timestamp(time_columns[0])} IS NULL" if time_columns else "false"
        )
        return raw_df.selectExpr(
            f"{literal(name)} AS source_table",
            *CLEAN_KEYS,
            "telefono",
            f"{undated_expr} AS is_undated",
        )

    combined = union_by_name(
        *(prepare_source(name, raw_df) for name, raw_df in raw_tables.items())
    )
    pair_counts = combined.groupBy("source_table", *PAIR_KEY).agg(
        *exprs(
            "count(*) AS n",
            "count_if(phone != telefono) AS n_changed",
            "count_if(is_undated) AS n_undated",
        )
    )
    metrics = {
        "n_rows": "n",
        "n_pairs": "int(n > 0)",
        "n_unknown_id": "if(customer_id = 0, n, 0)",
        "n_phone_changed": "n_changed",
        "n_invalid_phone": f"if({is_valid(rules)}, 0, n)",
        "n_undated": "n_undated",
    }
    # Add a placeholder row of nulls per table so that empty tables still appear in the report.
    placeholders = create_small_df(
        combined.sparkSession, "source_table string", [(name,) for name in raw_tables]
    )
    agg_exprs = exprs(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )
    return (
        union_by_name(pair_counts, placeholders).groupBy("source_table").agg(*agg_exprs)
    )
