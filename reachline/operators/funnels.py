"""Count the rows remaining after each filter of a job. All stages of a funnel are counted in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.outcomes import outcome_kind_conditions
from reachline.functions.phones import IS_SELF_NUMBER, is_valid
from reachline.functions.sql import exprs
from reachline.operators.joins import union_by_name
from reachline.operators.profiles import IS_ELIGIBLE, IS_KEPT
from reachline.operators.training import (
    DistinctInputs,
    TrainingInputs,
    deduplicate_inputs,
)
from reachline.rules import DEFAULT_RULES, Rules


def _aggregate_by_stage(
    df: DataFrame, measures_by_stage: dict[str, dict[str, str]]
) -> DataFrame:
    """Return one row per stage with its measures summed over ``df``."""

    def build_stage_struct(stage_no: int, stage: str, measures: dict[str, str]) -> str:
        sums = ", ".join(
            f"coalesce(sum({expr}), 0) AS {name}" for name, expr in measures.items()
        )
        return f"struct('{stage}' AS stage, {stage_no} AS stage_no, {sums})"

    stages = (
        build_stage_struct(stage_no, *stage)
        for stage_no, stage in enumerate(measures_by_stage.items(), 1)
    )
    return df.selectExpr(f"array({', '.join(stages)}) AS stages").selectExpr(
        "inline(stages)"
    )


def _campaign_funnel(
    universe: DataFrame, filters: Sequence[tuple[str, str]], n_slots: int
) -> DataFrame:
    stages = {"universe": "true", "not_self": f"NOT {IS_SELF_NUMBER}", **dict(filters)}
    customers = universe.groupBy("customer_id").agg(
        *exprs(
            *(
                f"count_if({condition}) AS n_{stage}"
                for stage, condition in stages.items()
            )
        )
    )
    counts = {stage: f"n_{stage}" for stage in stages} | {
        "selected": f"least(n_{filters[-1][0]}, {n_slots})"
    }
    return _aggregate_by_stage(
        customers,
        {
            stage: {
                "n_rows": n,
                "n_customers": f"int({n} > 0)",
                "n_unknown_id": f"if(customer_id = 0, {n}, 0)",
            }
            for stage, n in counts.items()
        },
    )


def ranking_funnel(profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the pairs and customers remaining at each stage from the universe to the dialer list."""
    filters = [
        ("valid", "dialer_state != 'invalid'"),
        ("not_blocked", IS_ELIGIBLE),
        ("not_discarded", IS_KEPT),
    ]
    return _campaign_funnel(profiles, filters, rules.dialer_slots)


def ivr_funnel(universe: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows and customers remaining at each stage from the master tables to the IVR load."""
    filters = [
        ("valid", "ivr_state != 'invalid'"),
        ("not_suppressed", "ivr_state = 'kept'"),
    ]
    return _campaign_funnel(universe, filters, rules.ivr_slots)


def training_funnel(inputs: TrainingInputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows and direct contacts remaining at each stage from the sample to the training set."""
    return training_funnel_from_distinct(deduplicate_inputs(inputs), rules)


def training_funnel_from_distinct(
    inputs: DistinctInputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``training_funnel`` from deduplicated inputs and their duplicate counts.

    Joining the master tables fans out attempts. Multiplying each table's per-pair counts gives the same totals
    without materializing the join.
    """
    direct_flag = f"int({outcome_kind_conditions(rules)['direct']})"

    def select_master_counts(master: DataFrame, value_col: str) -> DataFrame:
        return master.selectExpr(
            *PAIR_KEY, f"n_copies AS all_{value_col}", f"1 AS unique_{value_col}"
        )

    counts = union_by_name(
        inputs.attempts.selectExpr(
            *PAIR_KEY,
            "n_copies AS all_rows",
            "1 AS unique_rows",
            f"n_copies * {direct_flag} AS all_direct",
            f"{direct_flag} AS unique_direct",
        ),
        select_master_counts(inputs.line_status, "activo"),
        select_master_counts(inputs.activations, "fecha_act"),
        inputs.blacklist.selectExpr(*PAIR_KEY, "int(motivo IS NOT NULL) AS n_reasons"),
    )
    sums = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in counts.columns
        if name not in PAIR_KEY
    )
    pairs = (
        counts.groupBy(*PAIR_KEY)
        .agg(*exprs(*sums))
        .selectExpr(
            "*",
            "greatest(all_activo, 1) * greatest(all_fecha_act, 1) AS all_variants",
            "greatest(unique_activo, 1) * greatest(unique_fecha_act, 1) AS unique_variants",
            f"{is_valid(rules)} AS is_valid",
        )
    )

    def build_measures(prefix: str, factor: str) -> dict[str, str]:
        n_rows = f"{prefix}_rows * {factor}"
        return {
            "n_rows": n_rows,
            "n_direct": f"{prefix}_direct * {factor}",
            "n_unknown_id": f"if(customer_id = 0, {n_rows}, 0)",
        }

    return _aggregate_by_stage(
        pairs,
        {
            "sample": build_measures("all", "1"),
            "merged": build_measures("all", "all_variants"),
            "distinct": build_measures("unique", "unique_variants"),
            "not_self": build_measures(
                "unique", f"if({IS_SELF_NUMBER}, 0, unique_variants)"
            ),
            "valid": build_measures("unique", "if(is_valid, unique_variants, 0)"),
            "not_blocked": build_measures(
                "unique", "if(is_valid AND n_reasons = 0, unique_variants, 0)"
            ),
        },
    )
