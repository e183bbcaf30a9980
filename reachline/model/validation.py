"""Walk-forward backtesting and cross-validated hyperparameter tuning for the random forest."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reachline.functions.sql import literal
from reachline.model.forest import DEFAULT_FOREST, ForestSettings, fit_forest_grid
from reachline.model.metrics import auc
from reachline.operators.joins import union_by_name
from reachline.scratch import materialize
from reachline.session import run_concurrently, create_small_df

_TUNING_FOREST = replace(DEFAULT_FOREST, n_trees=50)


class _Trial(NamedTuple):
    """A trial's forest settings and the SQL predicates that select its train and test sets."""

    fit_on: str
    test_on: str
    settings: ForestSettings


class _TrialResult(NamedTuple):
    """A trial's train and test row counts and its AUC, which is ``None`` if either set is missing a label."""

    n_train: int
    n_train_positive: int
    n_test: int
    n_test_positive: int
    auc: float | None = None


def _run_trials(
    training: DataFrame, trials: Sequence[_Trial], at_once: int
) -> list[_TrialResult]:
    """Run the trials. Those sharing a train/test split are fitted together and may differ only in depth and leaf size."""

    def build_counts_expr(trial: _Trial) -> str:
        count_exprs = (
            f"count_if({cond}), count_if(({cond}) AND label = 1)"
            for cond in (trial.fit_on, trial.test_on)
        )
        return f"struct({', '.join(count_exprs)})"

    def fit_and_score(trial_ids: Sequence[int]) -> DataFrame:
        train_cond, test_cond, settings = trials[trial_ids[0]]
        depths = sorted({trials[trial_id].settings.max_depth for trial_id in trial_ids})
        leaf_sizes = sorted(
            {trials[trial_id].settings.min_leaf_rows for trial_id in trial_ids}
        )
        forests = fit_forest_grid(
            training.filter(train_cond), settings, depths, leaf_sizes
        )
        test = training.filter(test_cond)
        scored = (
            (trial_id, forests[trials[trial_id].settings](test))
            for trial_id in trial_ids
        )
        return materialize(
            union_by_name(
                *(
                    df.selectExpr(f"{i} AS trial", "label", "probability")
                    for i, df in scored
                )
            )
        )

    if not trials:
        return []
    results = [
        _TrialResult(*counts)
        for counts in training.selectExpr(*map(build_counts_expr, trials)).first()
    ]
    trials_by_split = {}
    for trial_id, (trial, counts) in enumerate(zip(trials, results)):
        if (
            0 < counts.n_train_positive < counts.n_train
            and 0 < counts.n_test_positive < counts.n_test
        ):
            trials_by_split.setdefault((trial.fit_on, trial.test_on), []).append(
                trial_id
            )
    jobs = [partial(fit_and_score, trial_ids) for trial_ids in trials_by_split.values()]
    if not jobs:
        return results
    aucs = dict(
        auc(
            union_by_name(
                *run_concurrently(training.sparkSession, *jobs, at_once=at_once)
            ),
            ["trial"],
        ).collect()
    )
    return [
        result._replace(auc=aucs.get(trial_id))
        for trial_id, result in enumerate(results)
    ]


def monthly_retrain_backtest(
    training: DataFrame, n_months: int = 3, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compute the AUC for each of the latest ``n_months`` months, using a forest trained on all earlier data."""
    dated = materialize(
        training.filter("attempt_ts IS NOT NULL").selectExpr(
            "*", "trunc(attempt_ts, 'month') AS month"
        )
    )
    months = [
        row.month
        for row in dated.select("month")
        .distinct()
        .orderBy(desc("month"))
        .take(n_months)
    ]
    trials = [
        _Trial(f"month < {literal(month)}", f"month = {literal(month)}", settings)
        for month in months
    ]
    rows = [
        (month, result.n_train, result.n_test, result.n_test_positive, result.auc)
        for month, result in zip(months, _run_trials(dated, trials, at_once=2))
    ]
    schema = "test_month date, n_train bigint, n_test bigint, n_test_positive bigint, auc double"
    return create_small_df(training.sparkSession, schema, rows)


def tune_forest(
    training: DataFrame,
    depths: Sequence[int] = (6, 12),
    leaf_sizes: Sequence[int] = (3, 30),
    n_folds: int = 3,
    settings: ForestSettings = _TUNING_FOREST,
) -> DataFrame:
    """Grid-search depth and leaf size with cross-validation, grouping folds by customer to prevent leakage.

    ``is_best`` marks the settings with the highest mean AUC. Ties go to the simpler forest.
    """
    with_folds = materialize(
        training.selectExpr("*", f"pmod(customer_id, {n_folds}) AS fold")
    )
    candidates_by_complexity = [
        replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth, leaf_size in product(
            sorted(depths), sorted(leaf_sizes, reverse=True)
        )
    ]
    grid = list(product(candidates_by_complexity, range(n_folds)))
    trials = [
        _Trial(f"fold != {fold}", f"fold = {fold}", params) for params, fold in grid
    ]
    results = dict(zip(grid, _run_trials(with_folds, trials, at_once=6)))

    def mean_auc(params: ForestSettings) -> float | None:
        aucs = [
            fold_auc
            for fold in range(n_folds)
            if (fold_auc := results[params, fold].auc) is not None
        ]
        return fmean(aucs) if aucs else None

    best = max(
        candidates_by_complexity,
        key=lambda params: (mean_auc(params) is not None, mean_auc(params) or 0),
    )
    rows = [
        (
            params.max_depth,
            params.min_leaf_rows,
            fold,
            res.n_train,
            res.n_test,
            res.auc,
            mean_auc(params),
            params == best,
        )
        for (params, fold), res in results.items()
    ]
    schema = (
        "max_depth int, min_leaf int, fold int, n_train bigint, n_test bigint,"
        " auc double, mean_auc double, is_best boolean"
    )
    return create_small_df(training.sparkSession, schema, rows)
