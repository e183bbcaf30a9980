"""Queries for IVR (automated call) campaigns."""

from pyspark.sql import DataFrame, SparkSession

from reachline.model.scorecard import scorecard
from reachline.model.store import load_scorer
from reachline.operators import ivr
from reachline.operators.ranking import Scorer, with_padded_id
from reachline.plans.ivr import run_ivr_campaign
from reachline.queries.folder import DataFolder
from reachline.scratch import new_scratch_path


def _run_campaign(
    data: DataFolder, scorer: Scorer, apply_blacklist: bool = False
) -> DataFrame:
    run = run_ivr_campaign(
        data.spark,
        data.paths(),
        scorer,
        new_scratch_path(data.spark, "ivr"),
        apply_blacklist,
    )
    return with_padded_id(run.selection)


def repeat_failure_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones suppressed from IVR because the same critical failure recurs."""
    return ivr.suppressed_phones(DataFolder(spark, data_dir).attempts())


def ivr_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid master rows whose phone is not suppressed."""
    portfolio = DataFolder(spark, data_dir).portfolio(blacklist=False)
    return ivr.filter_ivr_candidates(
        ivr.build_ivr_universe(portfolio, ivr.suppressed_phones(portfolio.attempts))
    )


def ivr_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the IVR job with the saved forest, and return each customer's top two phones from the master data."""
    data = DataFolder(spark, data_dir)
    return _run_campaign(data, load_scorer(spark, data.trained_model()))


def ivr_campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the IVR job with the scorecard in place of the forest."""
    return _run_campaign(DataFolder(spark, data_dir), scorecard)


def ivr_campaign_unblocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the IVR job with the scorecard, excluding blacklisted phones."""
    return _run_campaign(DataFolder(spark, data_dir), scorecard, apply_blacklist=True)
