"""Tests for the sales regression queries, using NumPy least squares as the reference."""

import numpy as np
import pytest
from pytest import approx

from salesmart.plans.mining.features import SALES_FEATURES
from tests.support.brute_force import least_squares, r2_rmse_mae


def feature_matrix(lines):
    return lines[list(SALES_FEATURES)].to_numpy(float, na_value=np.nan)


def fit(lines):
    return least_squares(feature_matrix(lines), lines.sales_amount.to_numpy())


def predict(model, lines):
    intercept, coefficients = model
    return intercept + feature_matrix(lines) @ coefficients


def evaluate_model(model, lines):
    return r2_rmse_mae(lines.sales_amount.to_numpy(), predict(model, lines))


@pytest.fixture(scope="module")
def lines(ask, result):
    """Return the regression rows with their country, year and train/test assignment."""
    features_df = ask("""
        SELECT f.*, ship_country, cal_year
        FROM $model_features f JOIN $joined_lines USING (sale_id) WHERE regression_row
    """)
    split_df = features_df.merge(
        result("split_train_test"), how="outer", validate="1:1"
    )
    assert len(split_df) == len(features_df)
    return split_df.sort_values("sale_id")


def test_split_holds_out_20_percent_uniformly(lines):
    is_test = (lines.split_name == "test").to_numpy()
    assert is_test.sum() == -(-len(lines) // 5)
    for chunk in np.array_split(is_test, 10):
        assert abs(chunk.sum() - len(chunk) / 5) <= 1 + 2 * np.sqrt(len(chunk))


def test_coefficients_match_least_squares_fit(result, lines):
    intercept, coefficients = fit(lines)
    terms = result("fit_linear").set_index("term").loc[[*SALES_FEATURES, "intercept"]]
    assert terms.coefficient.to_numpy() == approx([*coefficients, intercept], rel=1e-8)
    assert list(terms.rank_no[:7]) == list(
        np.argsort(np.argsort(-np.abs(coefficients))) + 1
    )
    assert list(terms.direction) == [
        *np.where(coefficients > 0, "positive", "negative"),
        None,
    ]
    assert set(terms.fitted_rows) == {len(lines)}


def test_predictions_use_model_fitted_on_training_set_only(result, lines):
    actual = result("regression_predictions").sort_values("sale_id")
    expected = predict(fit(lines[lines.split_name == "train"]), lines)
    assert list(actual.split_name) == list(lines.split_name)
    assert actual.predicted.to_numpy() == approx(expected)
    assert actual.residual.to_numpy() == approx(
        lines.sales_amount.to_numpy() - expected
    )


def test_model_is_evaluated_on_test_set(result, lines):
    train_df = lines[lines.split_name == "train"]
    test_df = lines[lines.split_name == "test"]
    model = fit(train_df)
    report = result("sales_regression").set_index("feature").loc[list(SALES_FEATURES)]
    assert report.coefficient.to_numpy() == approx(model[1], abs=0.000051)
    metric_columns = [
        "train_samples",
        "test_samples",
        "intercept",
        "r2_score",
        "rmse",
        "mae",
    ]
    (metrics,) = report[metric_columns].drop_duplicates().to_numpy()
    expected = [len(train_df), len(test_df), model[0], *evaluate_model(model, test_df)]
    assert metrics == approx(expected, abs=1e-4)


def test_fits_one_model_per_country_and_year(result, lines):
    models_df = result("regression_by_location_year").set_index(["country", "cal_year"])
    groups = lines.groupby(["ship_country", "cal_year"])
    assert len(models_df) == len(groups)
    for group_key, group in groups:
        model = fit(group)
        expected = [len(group), model[0], *model[1], evaluate_model(model, group)[0]]
        assert models_df.loc[group_key].to_numpy() == approx(expected, abs=1e-7)


def test_backtest_trains_on_earlier_years_only(result, lines):
    backtest_df = result("regression_backtest").set_index("cal_year")
    assert sorted(backtest_df.index) == sorted(set(lines.cal_year))[1:]
    for year, metrics in backtest_df.iterrows():
        train_df = lines[lines.cal_year < year]
        test_df = lines[lines.cal_year == year]
        assert metrics.to_numpy() == approx(
            [len(train_df), len(test_df), *evaluate_model(fit(train_df), test_df)]
        )


def test_streaming_scoring_uses_saved_model(result, ask, lines):
    incoming_df = ask("""
        WITH coded AS (SELECT * FROM $model_features JOIN $joined_lines USING (sale_id))
        SELECT line_no, o.sales_amount, o.quantity, month(order_date) AS cal_month, p.size_kg,
               p.price_per_100g,
               list_position(['Rob', 'Exc', 'Lib', 'Ara'], p.coffee_type) - 1 AS coffee_enc,
               (SELECT min(roast_enc) FROM coded
                WHERE roast_type IS NOT DISTINCT FROM p.roast_type) AS roast_enc,
               (SELECT min(loyalty_enc) FROM coded
                WHERE coalesce(loyalty_card, 'No') = coalesce(c.loyalty_card, 'No')) AS loyalty_enc
        FROM $conform_order_lines o JOIN $stream_fact_load USING (line_no)
        LEFT JOIN dim_product p USING (product_sk) LEFT JOIN dim_customer c USING (customer_sk)
    """).sort_values("line_no")
    actual = result("stream_sales_scoring").sort_values("line_no")
    expected = predict(fit(lines), incoming_df)
    assert list(actual.line_no) == list(incoming_df.line_no)
    assert actual.predicted.to_numpy() == approx(expected, nan_ok=True)
    assert actual.residual.values == approx(
        incoming_df.sales_amount.values - expected, nan_ok=True
    )
