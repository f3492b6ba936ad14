"""Compare decision tree queries with a single-machine greedy reference implementation."""

import numpy as np
import pytest
from pytest import approx

from salesmart.plans.mining.features import TREE_FEATURES
from salesmart.vocabulary import COFFEE_CLASSES
from tests.support import brute_force


def feature_matrix(lines):
    return lines[list(TREE_FEATURES)].to_numpy(float)


def fit_reference_tree(lines, max_depth=4):
    return brute_force.fit_greedy_tree(
        feature_matrix(lines), lines.coffee_enc.to_numpy(int), max_depth
    )


def correct_predictions(tree, lines):
    return brute_force.classify(
        tree, feature_matrix(lines)
    ) == lines.coffee_enc.to_numpy(int)


def cross_validate(lines, max_depth=4):
    return [
        correct_predictions(
            fit_reference_tree(lines[lines.fold != fold], max_depth),
            lines[lines.fold == fold],
        )
        for fold in range(5)
    ]


@pytest.fixture(scope="module")
def lines(ask, result):
    """Return the decision tree feature rows with their fold and train/test split assignments."""
    features = ask(
        "SELECT f.*, fold FROM $model_features f JOIN $stratified_folds USING (sale_id)"
    )
    features_with_split = features.merge(
        result("split_stratified"), how="outer", validate="1:1"
    )
    assert len(features_with_split) == len(features)
    return features_with_split.sort_values("sale_id")


@pytest.fixture(scope="module")
def full_tree(lines):
    return fit_reference_tree(lines)


@pytest.fixture(scope="module")
def held_out_tree(lines):
    return fit_reference_tree(lines[lines.split_name == "train"])


def test_stratified_split_holds_out_20_percent_per_class(lines):
    test_rows = lines[lines.split_name == "test"]
    assert len(test_rows) == -(-len(lines) // 5)
    expected_counts = lines.coffee_enc.value_counts() * len(test_rows) / len(lines)
    assert ((test_rows.coffee_enc.value_counts() - expected_counts).abs() < 1).all()


def test_tree_matches_greedy_reference(result, full_tree):
    nodes = result("fit_tree").set_index("node_id")
    assert sorted(nodes.index) == sorted(full_tree)
    for node_id, (class_counts, feature, threshold) in full_tree.items():
        node = nodes.loc[node_id]
        assert (list(node.class_counts), node.node_rows) == (
            class_counts,
            sum(class_counts),
        )
        assert node.predicted == np.argmax(class_counts)
        if feature is None:
            assert node.feature is None
        else:
            assert (node.feature, node.threshold) == (
                TREE_FEATURES[feature],
                approx(threshold),
            )


def test_feature_importances_are_normalized_gini_gains(result, full_tree):
    def weighted_gini(node_id):
        class_counts = np.array(full_tree[node_id][0])
        return class_counts.sum() - (class_counts**2).sum() / class_counts.sum()

    gains, split_counts = np.zeros(7), np.zeros(7)
    for node_id, (_, feature, _) in full_tree.items():
        if feature is not None:
            gains[feature] += (
                weighted_gini(node_id)
                - weighted_gini(2 * node_id)
                - weighted_gini(2 * node_id + 1)
            )
            split_counts[feature] += 1
    importances = result("tree_feature_importances").sort_values("rank_no")
    expected_order = np.argsort(-gains, kind="stable")
    assert list(importances.feature) == [
        TREE_FEATURES[feature] for feature in expected_order
    ]
    assert list(importances.split_count) == list(split_counts[expected_order])
    assert importances.importance.to_numpy() == approx(
        gains[expected_order] / gains.sum(), abs=0.000051
    )


def test_predictions_use_tree_fitted_on_training_split_only(
    result, lines, held_out_tree
):
    predictions = result("tree_predictions").sort_values("sale_id")
    assert list(predictions.split_name) == list(lines.split_name)
    assert list(predictions.leaf_id) == list(
        brute_force.predict_leaves(held_out_tree, feature_matrix(lines))
    )
    assert list(predictions.predicted) == list(
        brute_force.classify(held_out_tree, feature_matrix(lines))
    )


def test_class_report_is_computed_on_test_split(result, lines, held_out_tree):
    test_rows = lines[lines.split_name == "test"]
    predicted = brute_force.classify(held_out_tree, feature_matrix(test_rows))
    flat_indices = 4 * test_rows.coffee_enc.to_numpy(int) + predicted
    confusion_matrix = np.bincount(flat_indices, minlength=16).reshape(4, 4)
    report = result("tree_class_report").sort_values("coffee_enc")
    assert tuple(report.coffee_type) == COFFEE_CLASSES
    assert (
        report[["as_rob", "as_exc", "as_lib", "as_ara"]].values.tolist()
        == confusion_matrix.tolist()
    )
    assert report.recall_score.to_numpy() == approx(
        confusion_matrix.diagonal() / confusion_matrix.sum(1), abs=0.00051
    )


def test_cross_validation_refits_for_every_fold(result, lines):
    folds = result("tree_cross_validation").sort_values("fold")
    expected = cross_validate(lines)
    assert list(folds.correct) == [is_correct.sum() for is_correct in expected]
    assert list(folds.test_rows) == [len(is_correct) for is_correct in expected]
    assert set(folds.train_rows + folds.test_rows) == {len(lines)}
    assert set(folds.cv_std) == {
        round(np.std([is_correct.mean() for is_correct in expected]), 4)
    }


def test_depth_search_selects_smallest_depth_with_best_accuracy(result, lines):
    trials = result("tree_depth_search").set_index("max_depth").sort_index()
    assert trials.tree_rows.to_dict() == dict.fromkeys(range(2, 9), len(lines))
    assert list(trials.index[trials.is_best]) == [trials.cv_mean.idxmax()]
    for depth in (2, 5, 8):
        accuracy = np.mean(
            [is_correct.mean() for is_correct in cross_validate(lines, depth)]
        )
        assert trials.cv_mean[depth] == approx(accuracy, abs=0.000051)


def test_summary_combines_holdout_and_cross_validation_metrics(
    result, lines, held_out_tree
):
    (summary,) = result("coffee_type_classification").itertuples()
    is_correct = correct_predictions(held_out_tree, lines[lines.split_name == "test"])
    assert (summary.correct, summary.test_samples) == (
        is_correct.sum(),
        len(is_correct),
    )
    assert summary.train_samples == len(lines) - len(is_correct)
    assert (summary.accuracy, summary.baseline) == (round(is_correct.mean(), 4), 0.25)
    assert summary.vs_baseline == round(4 * is_correct.mean(), 2)
    assert summary.cv_mean == round(
        np.mean([fold.mean() for fold in cross_validate(lines)]), 4
    )


def test_unlabeled_rows_are_assigned_leaf_majority_class(result, ask, full_tree):
    unlabeled = ask(
        "SELECT * FROM $model_features WHERE coffee_enc IS NULL"
    ).sort_values("sale_id")
    predictions = result("classify_untyped_lines").sort_values("sale_id")
    has_all_features = unlabeled[list(TREE_FEATURES)].notna().all(axis=1)
    assert list(predictions.sale_id) == list(unlabeled.sale_id)
    assert (
        list(predictions.is_scored)
        == list(has_all_features)
        != [True] * len(predictions)
    )
    scored = predictions[predictions.is_scored]
    unscored = predictions[~predictions.is_scored]
    assert unscored[["leaf_id", "predicted_type", "leaf_share"]].isna().all(axis=None)

    leaf_ids = brute_force.predict_leaves(
        full_tree, feature_matrix(unlabeled[has_all_features])
    )
    class_counts = np.array([full_tree[leaf_id][0] for leaf_id in leaf_ids])
    assert list(scored.leaf_id) == list(leaf_ids)
    assert list(scored.predicted_type) == [
        COFFEE_CLASSES[code] for code in class_counts.argmax(1)
    ]
    assert scored.leaf_share.to_numpy() == approx(
        class_counts.max(1) / class_counts.sum(1)
    )
