"""Tests for the trained scorers, using holdout data and reference implementations."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import expr

from reachline.columns import FEATURES, TRAINING_KEY
from reachline.errors import IncompatibleModelError, NotTrainableError
from reachline.functions.features import FEATURE_ARRAY_EXPR
from reachline.model import insight, metrics, validation
from reachline.model.forest import Forest, ForestSettings, fit_forest, build_node_table
from reachline.model.linear import LinearScorer, Term
from reachline.model.scorecard import scorecard
from reachline.model.store import load_scorer, save_scorer
from reachline.operators.ranking import (
    dialer_list,
    score_portfolio,
    diff_dialer_lists,
    with_padded_id,
)
from reachline.operators.training import build_training_set
from reachline.plans import release, train
from reachline.plans.ivr import run_ivr_campaign
from reachline.plans.rank import rank_contacts
from reachline.queries import ivr, ranking, training
from reachline.queries.folder import DataFolder
from reachline.rules import DEFAULT_RULES
from reachline.scratch import materialize
from reachline.session import create_small_df
from reachline.storage.versions import VersionedFolder
from tests.samples import WORKED_EXAMPLE
from tests.support import Stopped, stop, collect_sorted_tuples, write_folder

SMALL_FOREST = ForestSettings(n_trees=10, max_depth=5)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def examples(spark, folder):
    return materialize(build_training_set(DataFolder(spark, folder).training_inputs()))


@pytest.fixture(scope="module")
def report(spark, folder):
    return training.train_contact_model(spark, folder).toPandas().set_index("item")


@pytest.fixture(scope="module")
def holdout(spark, folder, report):
    return training.holdout_predictions(spark, folder).toPandas()


def compute_pairwise_auc(scored_pdf) -> float:
    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_forest_beats_chance_and_report_matches_holdout(spark, folder, report, holdout):
    holdout_keys = collect_sorted_tuples(
        training.stratified_split(spark, folder).where("side = 'holdout'"),
        *TRAINING_KEY,
    )
    assert sorted(zip(holdout.attempt_id, holdout.n_attempts)) == holdout_keys
    assert holdout.probability.between(0, 1).all()
    assert (holdout.prediction == (holdout.probability > 0.5)).all()
    assert compute_pairwise_auc(holdout) > 0.7
    assert report.recall_score["macro avg"] > 0.55
    assert report.recall_score["1"] == pytest.approx(
        holdout.prediction[holdout.label == 1].mean(), abs=5e-5
    )
    assert report.precision_score["1"] == pytest.approx(
        holdout.label[holdout.prediction == 1].mean(), abs=5e-5
    )
    assert report.support["accuracy"] == len(holdout)


def test_saved_forest_has_300_distinct_trees_and_all_reports(spark, folder, report):
    model_path = DataFolder(spark, folder).model_folder()
    tree_gini_df = (
        load_scorer(spark, model_path).nodes.groupBy("tree").sum("gini_decrease")
    )
    assert (
        len({gini_decrease for _, gini_decrease in collect_sorted_tuples(tree_gini_df)})
        == 300
    )
    assert [
        train.read_report(spark, model_path, name).count() for name in train.REPORTS
    ] == [6, 20, 2, 5, 15]


def test_node_table_matches_mllib_scores_and_importances(spark, examples, tmp_path):
    vectors_df = examples.withColumns(
        {
            "features": array_to_vector(expr(FEATURE_ARRAY_EXPR)),
            "w": expr("1 + 7 * label"),
        }
    )
    model_path = str(tmp_path / "forest")
    RandomForestClassifier(
        numTrees=8, maxDepth=12, weightCol="w", probabilityCol="shares"
    ).fit(vectors_df).save(model_path)
    mllib_model = RandomForestClassificationModel.load(model_path)
    forest = Forest(build_node_table(spark.read.parquet(f"{model_path}/data")))

    paired_scores = (
        forest(mllib_model.transform(vectors_df))
        .select("probability", vector_to_array("shares")[1])
        .toPandas()
        .to_numpy()
    )
    np.testing.assert_allclose(paired_scores[:, 0], paired_scores[:, 1], atol=1e-12)
    importances = dict(
        collect_sorted_tuples(forest.importances(), "feature", "importance")
    )
    np.testing.assert_allclose(
        [importances[name] for name in FEATURES],
        mllib_model.featureImportances.toArray(),
    )


def test_forest_scores_are_unchanged_by_repartitioning_and_reloading(
    spark, examples, tmp_path
):
    with VersionedFolder(spark, str(tmp_path)).publish() as version:
        save_scorer(fit_forest(examples.repartition(5), SMALL_FOREST), version)
    reloaded = load_scorer(spark, str(tmp_path))
    compare_cols = (*TRAINING_KEY, "probability")
    assert collect_sorted_tuples(
        reloaded(examples), *compare_cols
    ) == collect_sorted_tuples(
        fit_forest(examples, SMALL_FOREST)(examples), *compare_cols
    )


def test_forest_without_splits_predicts_one_half_and_has_zero_importances(spark):
    df = spark.range(400).selectExpr(
        "id AS attempt_id", "int(id < 99) AS label", *(f"1 AS {f}" for f in FEATURES)
    )
    forest = fit_forest(df, SMALL_FOREST)
    assert collect_sorted_tuples(forest(df).select("probability").distinct()) == [
        (pytest.approx(0.5, abs=0.05),)
    ]
    assert collect_sorted_tuples(forest.importances(), "importance") == [(0.0,)] * 16


def test_load_scorer_rejects_mismatched_feature_order(spark, tmp_path):
    with VersionedFolder(spark, str(tmp_path)).publish(
        kind="forest", features=sorted(FEATURES)
    ):
        pass
    with pytest.raises(IncompatibleModelError):
        load_scorer(spark, str(tmp_path))


@pytest.mark.parametrize(
    "sample", [[], WORKED_EXAMPLE["attempts"][3:]], ids=["empty", "one label"]
)
def test_untrainable_sample_raises_and_saves_no_model(spark, tmp_path, sample):
    paths = DataFolder(spark, write_folder(tmp_path, attempt_sample=sample)).paths()
    with pytest.raises(NotTrainableError):
        train.train_contact_model(spark, paths, str(tmp_path / "model"))
    assert VersionedFolder(spark, str(tmp_path / "model")).latest() is None


def test_interrupted_training_keeps_previous_model_version(
    spark, folder, report, monkeypatch
):
    data_folder = DataFolder(spark, folder)
    previous_version = VersionedFolder(spark, data_folder.model_folder()).current()
    monkeypatch.setattr(metrics, "classification_report", stop)
    with pytest.raises(Stopped):
        train.train_contact_model(
            spark, data_folder.paths(), data_folder.model_folder(), SMALL_FOREST
        )
    assert (
        VersionedFolder(spark, data_folder.model_folder()).current() == previous_version
    )
    assert (
        load_scorer(spark, data_folder.model_folder()).nodes.where("node = 0").count()
        == 300
    )


def test_changed_training_tables_invalidate_cached_model(spark, tmp_path):
    original_model_path = DataFolder(spark, write_folder(tmp_path)).model_folder()
    assert DataFolder(spark, tmp_path).model_folder() == original_model_path
    assert (
        DataFolder(spark, write_folder(tmp_path, **WORKED_EXAMPLE)).model_folder()
        != original_model_path
    )


def test_feature_importances(spark, folder, report):
    ranks, features, importances = zip(
        *collect_sorted_tuples(training.feature_importances(spark, folder))
    )
    assert ranks == tuple(range(1, 16))
    assert len(set(features) & set(FEATURES)) == 15
    assert list(importances) == sorted(importances, reverse=True)
    assert -1e-12 <= 1 - sum(importances) <= importances[-1]


def test_deciles_match_reference_implementation(spark, folder, holdout, tiny_slices):
    sorted_pdf = holdout.sort_values(
        ["probability", *TRAINING_KEY], ascending=[False, True, True]
    )
    groups = [
        sorted_pdf.iloc[indices]
        for indices in np.array_split(np.arange(len(sorted_pdf)), 10)
    ]
    cumulative_gains = (
        np.cumsum([group.label.sum() for group in groups]) / holdout.label.sum()
    )
    expected = [
        (
            decile,
            len(group),
            group.label.sum(),
            group.probability.mean(),
            group.label.mean(),
            gain,
        )
        for decile, (group, gain) in enumerate(zip(groups, cumulative_gains), 1)
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(training.score_deciles(spark, folder)), expected
    )
    assert cumulative_gains[4] > 0.6


def test_fewer_rows_than_deciles(spark):
    schema = "attempt_id bigint, n_attempts bigint, label int, probability double"
    deciles_df = metrics.contact_rates_by_decile(
        create_small_df(spark, schema, [(1, 0, 0, 0.25), (2, 0, 0, 0.5)])
    )
    assert collect_sorted_tuples(deciles_df) == [
        (1, 1, 0, 0.5, 0.0, 0.0),
        (2, 1, 0, 0.25, 0.0, 0.0),
    ]


def test_forest_permutation_importances(spark, folder, holdout):
    importances_pdf = training.permutation_importances(spark, folder).toPandas()
    assert sorted(importances_pdf.feature) == sorted(FEATURES)
    assert (importances_pdf.n_holdout == len(holdout)).all()
    np.testing.assert_allclose(
        importances_pdf.baseline_auc, compute_pairwise_auc(holdout)
    )
    assert importances_pdf.auc_drop.max() > 0


def test_permutation_preserves_distribution_and_changes_auc_only_for_used_features(
    examples, tiny_slices
):
    scorer_inputs = []

    def spy_scorecard(df):
        scorer_inputs.append(df.toPandas())
        return scorecard(df)

    auc_drops = dict(
        collect_sorted_tuples(
            insight.permutation_importances(examples, spy_scorecard),
            "feature",
            "auc_drop",
        )
    )
    assert {feature for feature, drop in auc_drops.items() if drop} == {
        "line_active",
        "line_age_months",
        "n_direct",
    }
    age_counts = Counter(
        age for (age,) in collect_sorted_tuples(examples, "line_age_months")
    )
    assert Counter(scorer_inputs[0].line_age_months) == {
        age: 17 * count for age, count in age_counts.items()
    }


def test_auc_is_null_for_single_class_holdout(examples):
    importances_df = insight.permutation_importances(
        examples.where("label = 1"), scorecard
    )
    assert (
        collect_sorted_tuples(
            importances_df, "baseline_auc", "shuffled_auc", "auc_drop"
        )
        == [(None, None, None)] * 16
    )


def test_monthly_backtest_trains_only_on_prior_months(examples):
    results = collect_sorted_tuples(
        validation.monthly_retrain_backtest(examples, settings=SMALL_FOREST)
    )
    assert [month for month, *_ in results] == [
        date(2025, 12, 1),
        date(2026, 1, 1),
        date(2026, 2, 1),
    ]

    train_df = examples.where("date(attempt_ts) < '2026-01-01'")
    january_df = examples.where(
        "date(attempt_ts) BETWEEN '2026-01-01' AND '2026-01-31'"
    )
    scored_pdf = fit_forest(train_df, SMALL_FOREST)(january_df).toPandas()
    assert results[1][1:] == (
        train_df.count(),
        len(scored_pdf),
        scored_pdf.label.sum(),
        pytest.approx(compute_pairwise_auc(scored_pdf)),
    )
    assert min(auc for *_, auc in results) > 0.6


def test_auc_is_null_for_month_without_training_data(examples):
    july_df = examples.where("date(attempt_ts) < '2025-08-01'")
    assert collect_sorted_tuples(
        validation.monthly_retrain_backtest(july_df), "n_train", "auc"
    ) == [(0, None)]
    assert (
        collect_sorted_tuples(validation.monthly_retrain_backtest(july_df.limit(0)))
        == []
    )


def test_tuning_flags_best_hyperparameters(examples):
    cv_pdf = validation.tune_forest(examples, settings=SMALL_FOREST).toPandas()
    fold_sizes = Counter(
        customer_id % 3
        for (customer_id,) in collect_sorted_tuples(examples, "customer_id")
    )
    assert len(cv_pdf) == 12
    assert list(cv_pdf.n_test) == [fold_sizes[fold] for fold in cv_pdf.fold]
    assert (cv_pdf.n_train + cv_pdf.n_test == fold_sizes.total()).all()
    np.testing.assert_allclose(
        cv_pdf.mean_auc, cv_pdf.groupby(["max_depth", "min_leaf"]).auc.transform("mean")
    )
    assert list(cv_pdf.mean_auc[cv_pdf.is_best]) == [cv_pdf.mean_auc.max()] * 3
    assert cv_pdf.mean_auc.max() > 0.65


def test_tuning_selects_simplest_forest_when_all_aucs_are_null(examples):
    cv_df = validation.tune_forest(examples.where("label = 0"))
    assert (
        collect_sorted_tuples(
            cv_df.where("is_best"), "max_depth", "min_leaf", "mean_auc"
        )
        == [(6, 30, None)] * 3
    )


def test_linear_scorer_converges_and_scores_both_campaigns(
    spark, folder, examples, tmp_path
):
    examples_pdf = examples.toPandas()
    feature_matrix = examples_pdf[list(FEATURES)].to_numpy(float)
    design_matrix = np.column_stack(
        [
            (feature_matrix - feature_matrix.mean(axis=0)) / feature_matrix.std(axis=0),
            np.ones(len(examples_pdf)),
        ]
    )
    l2_penalty = np.diag([0.01] * 16 + [0])
    weights = np.zeros(17)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T
            * (probabilities * (1 - probabilities))
            @ design_matrix
            / len(examples_pdf)
            + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probabilities - examples_pdf.label) / len(examples_pdf)
            + l2_penalty @ weights,
        )

    paths = DataFolder(spark, folder).paths()
    train.train_linear_scorer(spark, paths, str(tmp_path / "model"))
    scorer = load_scorer(spark, str(tmp_path / "model"))

    terms_pdf = scorer.table(spark).toPandas()
    np.testing.assert_allclose(terms_pdf.coefficient, weights, atol=1e-3)
    np.testing.assert_allclose(terms_pdf.spread[:16], feature_matrix.std(axis=0))
    np.testing.assert_allclose(
        scorer(examples).toPandas().probability, probabilities, atol=1e-3
    )
    paths = replace(paths, history=None)
    assert (
        rank_contacts(spark, paths, scorer, str(tmp_path / "ranking")).n_rows[
            "dialer_list"
        ]
        > 2000
    )
    assert (
        run_ivr_campaign(spark, paths, scorer, str(tmp_path / "ivr")).counts[
            "written_lines"
        ]
        > 2000
    )


def test_contributions_are_attributed_only_to_predictive_feature(spark):
    constant_exprs = (f"0 AS {name}" for name in FEATURES if name != "n_sms")
    df = spark.range(200).selectExpr(
        "id AS attempt_id", "int(id % 2) AS label", "id % 2 AS n_sms", *constant_exprs
    )
    contributions_df = fit_forest(
        df, replace(SMALL_FOREST, features_per_split=16)
    ).with_contributions(df)
    for label, contributions in collect_sorted_tuples(
        contributions_df.select("label", "contributions").distinct()
    ):
        assert contributions == pytest.approx(
            [(label - 0.5) * (name == "n_sms") for name in FEATURES], abs=0.05
        )


def test_ivr_scores_use_only_line_features(spark, folder, report):
    forest = load_scorer(spark, DataFolder(spark, folder).model_folder())
    zero_history_exprs = (f"0 AS {name}" for name in FEATURES[2:])
    scored_pdf = forest(
        ivr.ivr_candidates(spark, folder).selectExpr("*", *zero_history_exprs)
    ).toPandas()
    top_phones_pdf = (
        scored_pdf.sort_values(["probability", "phone"], ascending=[False, True])
        .groupby("customer_id")
        .head(2)
    )
    expected = sorted(
        (f"{row.customer_id:08d}", row.phone, row.probability)
        for row in top_phones_pdf.itertuples()
    )
    assert (
        collect_sorted_tuples(
            ivr.ivr_campaign(spark, folder), "dni", "phone", "probability"
        )
        == expected
    )


def test_cold_start_changes_match_dialer_list_diff_between_rules(spark, folder, report):
    data_folder = DataFolder(spark, folder)
    forest = load_scorer(spark, data_folder.model_folder())
    rule_variants = (DEFAULT_RULES, replace(DEFAULT_RULES, cold_start_recency=9999))
    dialer_lists = (
        dialer_list(score_portfolio(data_folder.portfolio(), forest, rules))
        for rules in rule_variants
    )
    expected = collect_sorted_tuples(with_padded_id(diff_dialer_lists(*dialer_lists)))
    assert expected
    assert collect_sorted_tuples(ranking.cold_start_changes(spark, folder)) == expected


def test_large_fit_is_independent_of_parallelism(spark, examples, monkeypatch):
    explode_ids_expr = (
        "explode(sequence(attempt_id * 20, attempt_id * 20 + 19)) AS attempt_id"
    )
    large_df = materialize(
        examples.selectExpr("* EXCEPT (attempt_id)", explode_ids_expr)
    )
    scores = []
    assert large_df.count() > 60_000
    for n_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        forest = fit_forest(large_df, replace(SMALL_FOREST, n_trees=2))
        scores.append(
            collect_sorted_tuples(forest(examples), *TRAINING_KEY, "probability")
        )
    assert scores[0] == scores[1]


def test_tuning_query_exceeds_auc_threshold(spark, folder):
    cv_pdf = training.tune_forest(spark, folder).toPandas()
    assert len(cv_pdf) == 12 and (cv_pdf.n_train + cv_pdf.n_test >= 2500).all()
    assert cv_pdf.is_best.sum() == 3 and (cv_pdf.mean_auc[cv_pdf.is_best] > 0.65).all()


def test_backtest_query_exceeds_auc_threshold_given_sufficient_data(spark, folder):
    backtest_pdf = training.monthly_retrain_backtest(spark, folder).toPandas()
    eligible_months_pdf = backtest_pdf[
        (backtest_pdf.n_train >= 4 * backtest_pdf.n_test) & (backtest_pdf.n_test >= 400)
    ]
    assert (
        len(backtest_pdf) == 3
        and len(eligible_months_pdf) > 0
        and (eligible_months_pdf.auc > 0.55).all()
    )


def test_model_metadata_records_label_column_and_training_row_count(
    spark, folder, report, holdout, examples, tmp_path
):
    data_folder = DataFolder(spark, folder)
    metadata = VersionedFolder(spark, data_folder.trained_model()).current().info
    assert (metadata["label_column"], metadata["n_train"]) == (
        "resultado",
        examples.count() - len(holdout),
    )
    sample_df = (
        data_folder.table("attempt_sample")
        .drop("resultado_gestion")
        .withColumnRenamed("resultado", "resultado_gestion")
    )
    sample_df.write.parquet(str(tmp_path / "sample"))
    train.train_linear_scorer(
        spark,
        replace(data_folder.paths(), sample=str(tmp_path / "sample")),
        str(tmp_path / "model"),
    )
    assert (
        VersionedFolder(spark, str(tmp_path / "model")).current().info["label_column"]
        == "resultado_gestion"
    )


def test_calibration_matches_pool_adjacent_violators_and_is_saved_as_scorer(
    spark, folder, holdout, tmp_path
):
    model_path = DataFolder(spark, folder).trained_model()
    blocks = []
    for probability, labels in holdout.groupby("probability").label:
        blocks.append(([probability], list(labels)))
        while len(blocks) > 1 and np.mean(blocks[-2][1]) >= np.mean(blocks[-1][1]):
            blocks[-2:] = [
                (blocks[-2][0] + blocks[-1][0], blocks[-2][1] + blocks[-1][1])
            ]
    expected = {
        probability: np.mean(labels)
        for probabilities, labels in blocks
        for probability in probabilities
    }

    calibrated_df = release.calibrate_contact_model(spark, model_path, str(tmp_path))
    calibrated_pdf = calibrated_df.toPandas()
    np.testing.assert_allclose(
        calibrated_pdf.calibrated, calibrated_pdf.probability.map(expected), atol=1e-9
    )
    rescored_df = load_scorer(spark, str(tmp_path))(
        calibrated_df.select(*FEATURES, "attempt_id")
    )
    calibrated_scores = collect_sorted_tuples(
        calibrated_df, *TRAINING_KEY, "round(calibrated, 9)"
    )
    assert (
        collect_sorted_tuples(rescored_df, *TRAINING_KEY, "round(probability, 9)")
        == calibrated_scores
    )


def test_candidate_is_promoted_only_if_strictly_better(
    spark, folder, tmp_path, monkeypatch
):
    paths = DataFolder(spark, folder).paths()
    serving_path = str(tmp_path / "serving")
    with VersionedFolder(spark, str(tmp_path / "guess")).publish(
        label_column="resultado", n_train=0
    ) as baseline_version:
        save_scorer(
            LinearScorer(0.0, (Term("line_active", 0.0, 1.0, 0.0),)), baseline_version
        )

    def promote(test_from=datetime(2026, 3, 1)):
        baseline_path = str(tmp_path / "guess")
        comparison_df = release.promote_contact_model(
            spark, paths, serving_path, test_from, baseline_path, SMALL_FOREST
        )
        return collect_sorted_tuples(comparison_df, "model_name", "auc", "in_service")

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(release, "save_scorer", stop)
        promote(datetime(2000, 1, 1))
    assert VersionedFolder(spark, serving_path).latest() is None
    assert promote(datetime(2000, 1, 1)) == [
        ("candidate", None, False),
        ("current", 0.5, True),
    ]
    (_, auc, is_promoted), _ = promote()
    assert (
        is_promoted
        and auc > 0.65
        and isinstance(load_scorer(spark, serving_path), Forest)
    )
    assert promote() == [("candidate", auc, False), ("current", auc, True)]


def test_call_queue_matches_dialer_list_with_plausible_probabilities(
    spark, folder, report
):
    queue_df = ranking.plan_call_queue(spark, folder)
    dialer_list_df = ranking.rank_contacts(spark, folder)
    assert collect_sorted_tuples(
        queue_df, *dialer_list_df.columns
    ) == collect_sorted_tuples(dialer_list_df)
    stack_args = ", ".join(f"telefono_{slot}, chance_{slot}" for slot in (1, 2, 3))
    pairs = queue_df.selectExpr(
        "bigint(dni) AS customer_id", f"stack(3, {stack_args}) AS (phone, chance)"
    )
    pairs = pairs.join(
        ranking.history_features(spark, folder), ["customer_id", "phone"]
    ).toPandas()
    assert (
        pairs.chance[pairs.n_direct == 0].mean() + 0.05
        <= pairs.chance[pairs.n_direct >= 2].mean()
        < 0.4
    )
