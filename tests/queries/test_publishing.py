"""Tests that published mining results match the individual analysis queries."""

import json

import pyarrow.parquet as pq
import pytest

from salesmart.plans.loading.star import dim_location
from salesmart.queries import publishing


def parse_metrics(metrics):
    return {
        row.metric_key: (row.metric_value, json.loads(row.detail)) for row in metrics
    }


@pytest.fixture(scope="module")
def metrics(result):
    return parse_metrics(result("run_mining").itertuples())


@pytest.fixture(scope="module")
def document(metrics):
    return metrics["full_results"][1]


def test_metric_rows_match_results_document(metrics, document):
    clustering, association, classification, regression = document.values()
    rmse_detail = {name: regression[name] for name in ("mae", "intercept")}
    expected = {
        "silhouette_score": (clustering["silhouette_score"], clustering["elbow"]),
        "rules_found": (association["rules_found"], association["top_rules"]),
        "multi_item_orders": (
            association["multi_item_orders"],
            association["top_cooccurrence"],
        ),
        "accuracy": (classification["accuracy"], classification["feature_importances"]),
        "class_report": (classification["cv_mean"], classification["class_report"]),
        "r2_score": (regression["r2_score"], regression["coefficients"]),
        "rmse": (regression["rmse"], rmse_detail),
    }
    assert len(metrics) == 11
    assert {
        key: (float(metrics[key][0]), metrics[key][1]) for key in expected
    } == expected
    for cluster_id, segment in enumerate(clustering["segments"]):
        assert metrics[f"cluster_{cluster_id}_label"] == (segment["label"], segment)


def test_clustering_section(document, result):
    section = document["clustering"]
    segments = result("customer_segmentation").rename(columns={"cluster_id": "cluster"})
    expected = segments[
        ["cluster", "customer_count", "avg_spent", "avg_orders", "label"]
    ]
    assert section["segments"] == expected.sort_values("cluster").to_dict("records")
    assert (section["n_clusters"], section["silhouette_score"]) == (
        3,
        segments.silhouette_score[0],
    )
    curve = result("elbow_curve")
    assert section["elbow"] == dict(zip(map(str, curve.k), curve.inertia))


def test_association_section(document, ask):
    section = document["association"]
    report = ask("SELECT * FROM $market_basket_analysis")
    counts, pairs, rules = (
        group for _, group in report.sort_values("rank_no").groupby("kind")
    )
    assert [section[name] for name in counts.subject] == list(counts.total)
    assert [tuple(pair.values()) for pair in section["top_cooccurrence"]] == list(
        zip(pairs.subject, pairs.total)
    )
    assert [tuple(rule.values()) for rule in section["top_rules"]] == list(
        zip(
            rules.subject, rules.consequent, rules.support, rules.confidence, rules.lift
        )
    )


@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("classification", "coffee_type_classification"),
        ("regression", "sales_regression"),
    ],
)
def test_model_sections(document, result, name, query):
    summary = {
        key: value
        for key, value in document[name].items()
        if not isinstance(value, list)
    }
    assert summary == result(query)[list(summary)].iloc[0].to_dict()


def test_json_file_matches_results_document(arrow_result, document):
    assert arrow_result("results_document").to_pylist(maps_as_pydicts="strict") == [
        document
    ]


def test_empty_warehouse_returns_null_model_metrics(spark, empty_dir):
    metrics = parse_metrics(publishing.run_mining(spark, empty_dir).collect())
    assert {key: value for key, (value, _) in metrics.items()} == {
        **dict.fromkeys(
            ["silhouette_score", "accuracy", "class_report", "r2_score", "rmse"]
        ),
        "rules_found": "0",
        "multi_item_orders": "0",
        "full_results": "ok",
    }
