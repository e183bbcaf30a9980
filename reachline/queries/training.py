"""Queries that build the training set, fit scorers and evaluate them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import TRAINING_KEY
from reachline.errors import NotTrainableError
from reachline.model import insight, linear, metrics, split, validation
from reachline.model.scorecard import scorecard
from reachline.model.store import load_scorer
from reachline.operators import funnels, quality, training
from reachline.plans import release, train
from reachline.queries.folder import FEED_CLOCK, RELEASE_TEST_START, DataFolder
from reachline.queries.ranking import scoring_features
from reachline.scratch import new_scratch_path
from reachline.session import run_concurrently, create_small_df, small_tasks


def _build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.build_training_set(DataFolder(spark, data_dir).training_inputs())


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the sample with line data, drop duplicates and ineligible phones, and label each attempt."""
    return training.build_training_rows(DataFolder(spark, data_dir).training_inputs())


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training attempt with its label and 16 point-in-time features, as of just before the attempt."""
    return _build_training_set(spark, data_dir).drop("attempt_ts")


def training_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and direct contacts remaining after each training data preparation step."""
    return funnels.training_funnel(DataFolder(spark, data_dir).training_inputs())


def top_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent outcomes in the training rows, to check the label's source column before fitting."""
    return quality.most_frequent_values(
        training_rows(spark, data_dir), "outcome", train.N_TOP_OUTCOMES
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the training set, stratified by label."""
    return split.stratified_split(
        training_set(spark, data_dir).selectExpr(*TRAINING_KEY, "label")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution and the class weights that balance it."""
    return split.class_weights(training_rows(spark, data_dir))


def scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's precision, recall and F1 as a baseline for trained models."""
    return metrics.classification_report(
        metrics.with_prediction(scorecard(training_set(spark, data_dir)))
    )


def scorecard_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's ROC curve, with direct contact as the positive class."""
    return metrics.roc_curve(scorecard(training_set(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between training and scoring."""
    return insight.feature_drift(
        training_set(spark, data_dir), scoring_features(spark, data_dir)
    )


def train_contact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest used by the other queries, and return its holdout report."""
    data = DataFolder(spark, data_dir)
    model_path = data.model_folder()
    train.train_contact_model(spark, data.paths(), model_path)
    return train.read_report(spark, model_path, "holdout_report")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved random forest's prediction for each holdout attempt, for error analysis."""
    holdout_df = train.read_report(
        spark, DataFolder(spark, data_dir).trained_model(), "holdout"
    )
    return holdout_df.selectExpr(*TRAINING_KEY, "label", "probability", "prediction")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved random forest's feature importances."""
    return train.read_report(
        spark, DataFolder(spark, data_dir).trained_model(), "feature_importances"
    )


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the saved random forest's holdout AUC when each feature is permuted."""
    model_path = DataFolder(spark, data_dir).trained_model()
    return insight.permutation_importances(
        train.read_report(spark, model_path, "holdout"), load_scorer(spark, model_path)
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual contact rates by decile to assess the random forest's lift and calibration."""
    return metrics.contact_rates_by_decile(holdout_predictions(spark, data_dir))


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining to evaluate the random forest without the optimistic bias of a random split."""
    return validation.monthly_retrain_backtest(_build_training_set(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth and leaf size with cross-validation grouped by customer."""
    inputs = DataFolder(spark, data_dir).training_inputs()
    with small_tasks(*inputs.tables):
        return validation.tune_forest(
            training.build_training_set(inputs).drop("attempt_ts")
        )


def fit_linear_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an interpretable linear scorer; return its terms, or an empty DataFrame if it cannot be trained."""
    paths = DataFolder(spark, data_dir).paths()
    try:
        return train.train_linear_scorer(
            spark, paths, new_scratch_path(spark, "linear")
        ).table(spark)
    except NotTrainableError:
        return create_small_df(spark, linear.TERMS_SCHEMA)


def calibrate_contact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a calibrated copy of the random forest and return calibrated direct contact probabilities for the holdout."""
    model_path = DataFolder(spark, data_dir).trained_model()
    holdout_df = release.calibrate_contact_model(
        spark, model_path, new_scratch_path(spark, "calibrated")
    )
    return holdout_df.selectExpr(*TRAINING_KEY, "label", "probability", "calibrated")


def promote_contact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the updated history and promote the new model if it outperforms the current one on the latest attempts."""
    data = DataFolder(spark, data_dir)
    history_path = new_scratch_path(spark, "history")
    current_model_path, _ = run_concurrently(
        spark,
        data.trained_model,
        lambda: data.extracted_history(history_path).merge(data.feed(), FEED_CLOCK),
    )
    paths = replace(data.paths(), history=history_path)
    serving_path = new_scratch_path(spark, "in-service")
    return release.promote_contact_model(
        spark, paths, serving_path, RELEASE_TEST_START, current_model_path
    )
