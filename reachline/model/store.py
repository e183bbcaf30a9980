"""Model persistence: save a fitted scorer and load it in later runs."""

from dataclasses import asdict

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from reachline.columns import FEATURES
from reachline.errors import IncompatibleModelError
from reachline.model.calibration import CalibratedScorer
from reachline.model.forest import Forest
from reachline.model.linear import LinearScorer, Term
from reachline.storage.versions import Version, VersionedFolder

SavedScorer = Forest | LinearScorer | CalibratedScorer


def save_scorer(scorer: SavedScorer, version: Version) -> None:
    """Save a scorer and its feature order to the version being published."""
    version.info["features"] = list(FEATURES)
    if isinstance(scorer, CalibratedScorer):
        version.info["is_calibrated"] = True
        scorer.curve.save(f"{version.path}/calibration")
        scorer = scorer.base
    if isinstance(scorer, Forest):
        version.info["kind"] = "forest"
        scorer.nodes.write.parquet(f"{version.path}/nodes")
    else:
        version.info.update(kind="linear", **asdict(scorer))


def load_scorer(
    spark: SparkSession, model_folder: str, version_number: int | None = None
) -> SavedScorer:
    """Load the scorer from the given version, defaulting to the current one.

    Raises ``IncompatibleModelError`` if it was fitted with different features or a different feature order.
    """
    folder = VersionedFolder(spark, model_folder)
    version = (
        folder.current() if version_number is None else folder.version(version_number)
    )
    metadata = version.info
    if metadata.get("features") != list(FEATURES):
        raise IncompatibleModelError(
            f"{version.path} expects the features {metadata.get('features')}, not {FEATURES}"
        )
    if metadata["kind"] == "forest":
        scorer = Forest(spark.read.parquet(f"{version.path}/nodes"))
    else:
        scorer = LinearScorer(
            metadata["intercept"], tuple(Term(**term) for term in metadata["terms"])
        )
    if metadata.get("is_calibrated"):
        return CalibratedScorer(
            scorer, IsotonicRegressionModel.load(f"{version.path}/calibration")
        )
    return scorer
