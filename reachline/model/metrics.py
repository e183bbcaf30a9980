"""Exact evaluation metrics for DataFrames with ``label`` and ``probability`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reachline.columns import TRAINING_KEY
from reachline.functions.features import safe_ratio
from reachline.functions.sql import exprs
from reachline.operators.running import with_prior_aggregates

_METRICS = ("precision_score", "recall_score", "f1_score")

# The probability that a positive row scores higher than a negative row, with ties counted as 0.5.
_AUC_EXPR = "try_divide(sum(negatives * (positives_above + positives / 2D)), double(sum(positives)) * sum(negatives))"


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add the more probable label as ``prediction``. A probability of exactly 0.5 predicts 0."""
    return scored.selectExpr("*", "int(probability > 0.5) AS prediction")


def classification_report(
    predictions: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Compute precision, recall, F1 and support per label, plus accuracy and the macro and weighted averages."""
    counts = predictions.selectExpr(
        "count(*) AS n",
        *(f"count_if(label = {label}) AS actual_{label}" for label in (0, 1)),
        *(f"count_if(prediction = {label}) AS predicted_{label}" for label in (0, 1)),
        *(
            f"count_if(label = {label} AND prediction = {label}) AS correct_{label}"
            for label in (0, 1)
        ),
    )

    def build_metric_exprs(label: int) -> list[str]:
        correct = f"correct_{label}"
        actual = f"actual_{label}"
        predicted = f"predicted_{label}"
        f1 = safe_ratio(f"2 * {correct}", f"{actual} + {predicted}")
        return [safe_ratio(correct, predicted), safe_ratio(correct, actual), f1]

    metric_pairs = list(zip(build_metric_exprs(0), build_metric_exprs(1)))
    report_rows = [
        ["'0'", *build_metric_exprs(0), "actual_0"],
        ["'1'", *build_metric_exprs(1), "actual_1"],
        [
            "'accuracy'",
            *(safe_ratio("correct_0 + correct_1", "n") for _ in _METRICS),
            "n",
        ],
        ["'macro avg'", *(f"({neg} + {pos}) / 2" for neg, pos in metric_pairs), "n"],
        [
            "'weighted avg'",
            *(
                safe_ratio(f"{neg} * actual_0 + {pos} * actual_1", "n")
                for neg, pos in metric_pairs
            ),
            "n",
        ],
    ]
    stack_args = ", ".join(value for row in report_rows for value in row)
    report = counts.selectExpr(
        f"stack({len(report_rows)}, {stack_args}) AS (item, {', '.join(_METRICS)}, support)"
    )
    if decimals is None:
        return report
    return report.selectExpr(
        "item",
        *(f"round({name}, {decimals}) AS {name}" for name in _METRICS),
        "support",
    )


def _label_counts_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the positive and negative rows at, and strictly above, each distinct probability."""
    score_counts = scored.groupBy(*keys, "probability").agg(
        *exprs("count_if(label = 1) AS positives", "count_if(label = 0) AS negatives")
    )
    running_sums = {"positives_above": "positives", "negatives_above": "negatives"}
    return with_prior_aggregates(
        score_counts, keys, ["-probability"], sums=running_sums
    )


def auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact (unbinned) ROC AUC grouped by ``keys``. The result is null for groups missing a label."""
    return (
        _label_counts_by_score(scored, keys)
        .groupBy(*keys)
        .agg(*exprs(f"{_AUC_EXPR} AS auc"))
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC point and contact rate for the rows at or above each distinct probability (``cutoff``)."""
    score_counts = _label_counts_by_score(scored, [])
    totals = score_counts.selectExpr(
        f"struct(sum(positives) AS positives, sum(negatives) AS negatives, {_AUC_EXPR} AS auc)"
    )
    cumulative_counts = score_counts.withColumn("overall", totals.scalar()).selectExpr(
        "probability",
        "overall",
        "positives_above + positives AS n_positive",
        "negatives_above + negatives AS n_negative",
    )
    return cumulative_counts.selectExpr(
        "probability AS cutoff",
        "n_positive + n_negative AS n_selected",
        "n_positive",
        "n_positive / (n_positive + n_negative) AS contact_rate",
        f"{safe_ratio('n_positive', 'overall.positives')} AS true_positive_rate",
        f"{safe_ratio('n_negative', 'overall.negatives')} AS false_positive_rate",
        "overall.auc",
    )


def contact_rates_by_decile(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual contact rates by score decile. Decile 1 holds the highest probabilities."""
    rows = scored.selectExpr(*TRAINING_KEY, "label", "probability")
    ranked = with_prior_aggregates(
        rows,
        [],
        ["-probability", *TRAINING_KEY],
        sums={"i": "1L", "found_before": "label"},
    )
    n_rows, n_positive = ranked.selectExpr("count(*)", "count_if(label = 1)").first()
    size, remainder = divmod(n_rows, 10)
    decile_expr = f"if(i < {remainder * (size + 1)}, i DIV {size + 1}, (i - {remainder}) DIV {max(size, 1)})"
    return ranked.groupBy(*exprs(f"int({decile_expr} + 1) AS decile")).agg(
        *exprs(
            "count(*) AS n_rows",
            "count_if(label = 1) AS n_positive",
            # Clamp the mean so that floating-point error cannot break monotonicity when all probabilities are equal.
            "least(greatest(avg(probability), min(probability)), max(probability)) AS mean_probability",
            "avg(label) AS contact_rate",
            f"{safe_ratio('max(found_before + label)', str(n_positive))} AS captured_share",
        )
    )
