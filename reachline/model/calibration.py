"""Calibration of direct-contact probabilities, correcting the inflation caused by class weighting."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from reachline.errors import NotTrainableError
from reachline.functions.sql import exprs
from reachline.operators.ranking import Scorer


@dataclass(frozen=True)
class CalibratedScorer:
    """A scorer followed by a non-decreasing calibration ``curve``, which never reverses the ranking of two phones."""

    base: Scorer
    curve: IsotonicRegressionModel

    def __call__(self, rows: DataFrame) -> DataFrame:
        return (
            self.with_calibrated(self.base(rows))
            .drop("probability")
            .withColumnRenamed("calibrated", "probability")
        )

    def with_calibrated(self, scored_df: DataFrame) -> DataFrame:
        """Add a ``calibrated`` column to rows that have the base scorer's ``probability``."""
        clamp_expr = "least(greatest(prediction, 0D), 1D) AS calibrated"
        return self.curve.transform(scored_df.drop("prediction")).selectExpr(
            "* EXCEPT (prediction)", clamp_expr
        )


def calibrate(base_scorer: Scorer, holdout_df: DataFrame) -> CalibratedScorer:
    """Fit an isotonic regression of ``label`` on ``probability``, using all holdout rows without binning."""
    if holdout_df.isEmpty():
        raise NotTrainableError("no rows were held out to calibrate on")
    # Pre-aggregate to avoid skew: MLlib sends all rows with the same probability to one task, and first attempts
    # have only a few distinct probabilities.
    points_df = holdout_df.groupBy("probability").agg(
        *exprs("avg(label) AS label", "double(count(*)) AS n_rows")
    )
    return CalibratedScorer(
        base_scorer,
        IsotonicRegression(featuresCol="probability", weightCol="n_rows").fit(
            points_df
        ),
    )
