"""Brute-force reference implementations of the library's distributed or approximate algorithms."""

from __future__ import annotations

import csv
import io
from fractions import Fraction

import numpy as np

from salesmart.functions.text import MISSING_TOKENS
from salesmart.schemas import ORDERS


def fit_greedy_tree(
    x, y, max_depth=4, min_split=10, num_classes=4, node=1
) -> dict[int, tuple]:
    """Fit a tree by exhaustive split search; map nodes to (class counts, feature index, threshold)."""
    counts = np.bincount(y, minlength=num_classes).tolist()
    splits = []
    if max_depth and len(y) >= min_split and max(counts) < len(y):
        for feature, column in enumerate(x.T):
            distinct_values = np.unique(column)
            for threshold in (distinct_values[:-1] + distinct_values[1:]) / 2:
                is_left = column <= threshold
                splits.append(
                    (_impurity(y[is_left]) + _impurity(y[~is_left]), feature, threshold)
                )
    if not splits:
        return {node: (counts, None, None)}
    _, feature, threshold = min(splits)
    is_left = x[:, feature] <= threshold
    child_params = (max_depth - 1, min_split, num_classes)
    return {
        node: (counts, feature, threshold),
        **fit_greedy_tree(x[is_left], y[is_left], *child_params, 2 * node),
        **fit_greedy_tree(x[~is_left], y[~is_left], *child_params, 2 * node + 1),
    }


def predict_leaves(tree: dict[int, tuple], x) -> np.ndarray:
    def find_leaf(row, node=1):
        _, feature, threshold = tree[node]
        return (
            node
            if feature is None
            else find_leaf(row, 2 * node + int(row[feature] > threshold))
        )

    return np.array([find_leaf(row) for row in x])


def classify(tree: dict[int, tuple], x) -> np.ndarray:
    return np.array([np.argmax(tree[leaf][0]) for leaf in predict_leaves(tree, x)])


def least_squares(x, y) -> tuple[float, np.ndarray]:
    """Return the intercept and the minimum-norm least-squares coefficients."""
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return y.mean() - x.mean(axis=0) @ coefficients, coefficients


def r2_rmse_mae(actual, predicted) -> tuple[float, float, float]:
    errors = actual - predicted
    return (
        1 - (errors**2).mean() / actual.var(),
        np.sqrt((errors**2).mean()),
        np.abs(errors).mean(),
    )


def distances(points, other_points) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def cluster_means(points, labels) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels) -> float:
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def median_inertia(points, k: int, num_runs: int = 15) -> float:
    """Return the median inertia of k-means fits, each run to convergence from a k-means++ init."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (cost := distances(points, centroids).min(axis=1) ** 2).any()
        ):
            centroids = np.vstack([centroids, rng.choice(points, p=cost / cost.sum())])
        labels = distances(points, centroids).argmin(axis=1)
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            prev_labels = labels
            labels = distances(points, cluster_means(points, labels)).argmin(1)
        inertias.append(inertia(points, labels))
    return float(np.median(inertias))


def silhouettes(points, labels) -> np.ndarray:
    scores = []
    for point, label in zip(points, labels):
        dists, in_cluster = np.linalg.norm(points - point, axis=1), labels == label
        intra_dist = dists[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(
            dists[labels == other].mean() for other in np.unique(labels[~in_cluster])
        )
        is_defined = in_cluster.sum() > 1 and max(intra_dist, inter_dist) > 0
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if is_defined
            else 0.0
        )
    return np.array(scores)


def z_scores(x, x_train=None) -> np.ndarray:
    x_train = x if x_train is None else x_train
    has_variance = np.ptp(x_train, axis=0) > 0
    return (x - x_train.mean(axis=0)) / np.where(
        has_variance, x_train.std(axis=0), np.inf
    )


def parse_csv_records(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into trimmed header names and data records."""
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    return [name.strip(" \t\r\n") for name in header], records


def parse_order_records(text: str) -> list[dict]:
    """Parse the twelve order columns, skipping records with more fields than the header."""
    header, records = parse_csv_records(text)
    row_dicts = [
        dict(reversed(list(zip(header, r)))) for r in records if len(r) <= len(header)
    ]
    return [
        {
            column: None if fields.get(name) in MISSING_TOKENS else fields.get(name)
            for column, name in ORDERS.headers.items()
        }
        for fields in row_dicts
    ]


def _impurity(y) -> Fraction:
    return len(y) - Fraction(int((np.bincount(y) ** 2).sum()), len(y))
