"""An interpretable logistic regression scorer over the 16 features."""

from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reachline.columns import FEATURES
from reachline.functions.sql import literal
from reachline.model.split import count_labels, require_both_labels
from reachline.session import create_small_df

TERMS_SCHEMA = "term string, center double, spread double, coefficient double"


@dataclass(frozen=True)
class Term:
    """One feature's term in the linear predictor: ``coefficient * (value - center) / spread``."""

    feature: str
    center: float
    spread: float
    coefficient: float


def _standardize_expr(feature: str, mean: float, stddev: float) -> str:
    return f"({feature} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"


@dataclass(frozen=True)
class LinearScorer:
    """A fitted logistic regression that implements the scorer interface as a single SQL expression in the JVM."""

    intercept: float
    terms: tuple[Term, ...]

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of a direct contact."""
        terms = (
            f"{literal(t.coefficient)} * {_standardize_expr(t.feature, t.center, t.spread)}"
            for t in self.terms
        )
        return rows.selectExpr(
            "*",
            f"1 / (1 + exp(-({literal(self.intercept)} + {' + '.join(terms)}))) AS probability",
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table, with one row per feature and one for the intercept."""
        return create_small_df(
            spark,
            TERMS_SCHEMA,
            [*map(astuple, self.terms), ("intercept", None, None, self.intercept)],
        )


def fit_linear_scorer(training: DataFrame, penalty: float = 0.005) -> LinearScorer:
    """Fit an L2-regularized logistic regression on standardized features.

    The objective is the mean log loss plus ``penalty`` times the sum of squared coefficients.
    """
    require_both_labels(count_labels(training))
    stat_exprs = (
        f"struct(avg({name}), if(min({name}) = max({name}), 0D, stddev_pop({name})))"
        for name in FEATURES
    )
    feature_stats = [
        (name, *stats)
        for name, stats in zip(FEATURES, training.selectExpr(*stat_exprs).first())
    ]
    features = expr(
        f"array({', '.join(_standardize_expr(*stats) for stats in feature_stats)})"
    )
    # MLlib scales the L2 term by 1/2, so double the penalty to compensate.
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, maxIter=200, tol=1e-7
    )
    model = estimator.fit(
        training.select(array_to_vector(features).alias("features"), "label")
    )
    terms = (
        Term(*stats, coef)
        for stats, coef in zip(feature_stats, model.coefficients.toArray().tolist())
    )
    return LinearScorer(model.intercept, tuple(terms))
