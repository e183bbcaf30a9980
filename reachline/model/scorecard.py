"""A rule-based scorer that needs no training and serves as the baseline for fitted models."""

from pyspark.sql import DataFrame


def scorecard(rows: DataFrame) -> DataFrame:
    """Add ``probability`` as a score out of 8 points.

    An active line earns 4 points, a line age of at most 24 months earns 2, and a past direct contact earns 1.
    """
    return rows.selectExpr(
        "*",
        "(4 * line_active + 2 * int(line_age_months <= 24) + int(n_direct > 0)) / 8D AS probability",
    )
