"""Tests that auxiliary tables saved by queries can be read back."""

import pytest
from pytest import approx

from salesmart.queries import models
from tests.support.frames import rows, values


@pytest.fixture
def saving(monkeypatch, store):
    monkeypatch.setattr(models, "new_store", lambda *_: store)
    return store


def test_model_features_saves_category_codes(spark, sample_dir, saving):
    features_df = models.model_features(spark, sample_dir)
    country_codes = [
        row
        for row in rows(saving.snapshot().read("category_codes"))
        if "country" in row
    ]
    assert len(country_codes) == len(set(values(features_df, "country_enc")))


def test_classification_saves_detail_reports(spark, sample_dir, saving):
    summary = models.coffee_type_classification(spark, sample_dir).first()
    snapshot = saving.snapshot()
    assert sum(values(snapshot.read("importances"), "importance")) == approx(
        1, abs=1e-3
    )
    assert sum(values(snapshot.read("class_report"), "support")) == summary.test_samples
