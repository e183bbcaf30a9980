"""Build the training set: sampled attempts with their labels and point-in-time features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reachline.columns import ATTEMPT_COLUMNS, COUNT_KINDS, LINE_FEATURES, PAIR_KEY
from reachline.functions.features import history_feature_exprs
from reachline.functions.outcomes import outcome_kind_conditions
from reachline.functions.phones import is_valid
from reachline.operators.cleaning import (
    CLEAN_CODES,
    get_blocked_pairs,
    deduplicate_attempts,
    with_outcome_flags,
    filter_without_pushdown,
)
from reachline.operators.joins import join_on, lookup_join, split_by_keys
from reachline.operators.masters import with_line_features
from reachline.operators.running import with_prior_aggregates
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize
from reachline.session import run_concurrently

# Null timestamps sort last. Line features break ties between duplicates caused by conflicting master rows.
_HISTORY_ORDER = ("attempt_ts IS NULL", "attempt_ts", "attempt_id", *LINE_FEATURES)


@dataclass(frozen=True)
class TrainingInputs:
    """The sample, as returned by ``cleaning.normalize_for_dedup``, and the three reference tables with cleaned keys.

    ``label_column`` is the raw source column for the sample's outcomes, and therefore for the labels.
    """

    sample: DataFrame
    line_status: DataFrame
    activations: DataFrame
    blacklist: DataFrame
    label_column: str = "resultado"

    @property
    def tables(self) -> tuple[DataFrame, ...]:
        return self.sample, self.line_status, self.activations, self.blacklist


@dataclass(frozen=True)
class DistinctInputs:
    """The deduplicated sample and master tables, with occurrence counts in ``n_copies``, plus the blacklist."""

    attempts: DataFrame
    line_status: DataFrame
    activations: DataFrame
    blacklist: DataFrame


def deduplicate_inputs(inputs: TrainingInputs) -> DistinctInputs:
    """Deduplicate the sample and master tables, keeping counts, so that duplicates cannot cause join fan-out."""
    masters = _deduplicate_master(inputs.line_status, "activo"), _deduplicate_master(
        inputs.activations, "fecha_act"
    )
    return DistinctInputs(
        _deduplicate_sample(inputs.sample), *masters, inputs.blacklist
    )


def materialize_distinct_inputs(inputs: TrainingInputs) -> DistinctInputs:
    """Like ``deduplicate_inputs``, but write scratch tables so that each input is cleaned and aggregated only once.

    The master tables cover all customers. Most rows for pairs outside the sample are filtered out before any shuffle.
    """
    attempts = materialize(_deduplicate_sample(inputs.sample))
    sample_pairs = attempts.select(*PAIR_KEY)

    def materialize_master(master: DataFrame, value_column: str) -> DataFrame:
        candidates, unmatched = split_by_keys(master, sample_pairs)
        if unmatched is None:
            candidates = join_on(master, sample_pairs.distinct(), PAIR_KEY, "semi")
        return materialize(_deduplicate_master(candidates, value_column))

    masters = run_concurrently(
        attempts.sparkSession,
        lambda: materialize_master(inputs.line_status, "activo"),
        lambda: materialize_master(inputs.activations, "fecha_act"),
    )
    return DistinctInputs(attempts, *masters, inputs.blacklist)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    return deduplicate_attempts(sample).selectExpr(
        "attempt_id", *PAIR_KEY, "attempt_ts", *CLEAN_CODES, "n_copies"
    )


def _deduplicate_master(master: DataFrame, value_column: str) -> DataFrame:
    return (
        master.groupBy(*PAIR_KEY, value_column)
        .count()
        .withColumnRenamed("count", "n_copies")
    )


def build_training_rows(
    inputs: TrainingInputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct attempts on valid, unblocked pairs, once per master variant, labelled 1 for a direct contact."""
    return training_rows_from_distinct(
        deduplicate_inputs(inputs), rules, probe=inputs.sample
    )


def training_rows_from_distinct(
    inputs: DistinctInputs, rules: Rules = DEFAULT_RULES, probe: DataFrame | None = None
) -> DataFrame:
    """Like ``build_training_rows``, but for deduplicated inputs. See ``lookup_join`` for ``probe``.

    Invalid and blocked pairs are dropped before the master tables are joined. Placeholder keys accumulate both attempts
    and master variants, so their join fan-out grows faster than the tables.
    """
    attempts = filter_without_pushdown(
        inputs.attempts.drop("n_copies"), is_valid(rules)
    )
    blocked = get_blocked_pairs(inputs.blacklist).selectExpr(
        *PAIR_KEY, "true AS is_blocked"
    )
    lookup_tables = (
        blocked,
        inputs.line_status.drop("n_copies"),
        inputs.activations.drop("n_copies"),
    )
    eligible = lookup_join(
        attempts, *lookup_tables, on=PAIR_KEY, how="left", probe=probe
    ).filter("is_blocked IS NULL")
    return with_line_features(eligible, rules).selectExpr(
        *ATTEMPT_COLUMNS,
        "activo",
        "fecha_act",
        *LINE_FEATURES,
        f"int({outcome_kind_conditions(rules)['direct']}) AS label",
    )


def with_point_in_time_features(
    rows: DataFrame, rules: Rules = DEFAULT_RULES, is_stored: bool = False
) -> DataFrame:
    """Add the 16 features to each training row, using only earlier rows for the same pair.

    A row's own outcome is excluded to prevent label leakage. Recency is relative to the row's own timestamp.
    """
    passthrough_columns = ("attempt_id", *PAIR_KEY, "attempt_ts", *LINE_FEATURES)
    flagged = with_outcome_flags(rows, rules).selectExpr(
        *passthrough_columns, "label", *(f"is_{kind}" for kind in COUNT_KINDS)
    )
    totals = with_prior_aggregates(
        flagged,
        PAIR_KEY,
        _HISTORY_ORDER,
        sums={
            "n_attempts": "1L",
            **{f"n_{kind}": f"bigint(is_{kind})" for kind in COUNT_KINDS},
        },
        maxima={
            f"last_{kind}_ts": f"if(is_{kind}, attempt_ts, NULL)"
            for kind in COUNT_KINDS
        },
        is_stored=is_stored,
    )
    return totals.selectExpr(
        *passthrough_columns,
        *history_feature_exprs("attempt_ts", rules.never_days, rules),
        "label",
    )


def build_training_set(
    inputs: TrainingInputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the labelled training rows and add their point-in-time features."""
    return with_point_in_time_features(build_training_rows(inputs, rules), rules)
