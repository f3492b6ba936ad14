"""Check that approximate queries stay within their documented error bounds."""

import numpy as np


def test_approx_distinct_buyers_are_within_five_percent(result, ask):
    exact = ask("""
        SELECT coalesce(printf('%d-%02d', cal_year, cal_month), cal_year::VARCHAR, 'all') AS period,
               count(*) AS total_rows,
               count(DISTINCT customer_sk) AS customers, count(DISTINCT order_id) AS orders
        FROM fact_sales JOIN dim_date USING (date_id)
        GROUP BY ROLLUP (cal_year, cal_month)
    """).set_index("period")
    estimates = result("approx_distinct_buyers").set_index("period_name")
    assert estimates.total_rows.to_dict() == exact.total_rows.to_dict()
    for metric in ("customers", "orders"):
        error = (estimates[f"approx_{metric}"].loc[exact.index] - exact[metric]).abs()
        assert (error <= np.maximum(0.05 * exact[metric], 2)).all()


def test_approx_spend_quantiles_are_observed_values_within_rank_error(result, ask):
    exact = ask("""
        SELECT coalesce(loyalty_card, 'No') AS card, coalesce(sum(sales_amount), 0) AS spent
        FROM $joined_lines WHERE customer_id IS NOT NULL GROUP BY card, customer_id
    """)
    estimates = result("approx_spend_quantiles")
    assert len(estimates) == 6 * exact.card.nunique()
    for card, percentile, n_customers, spend in estimates.itertuples(index=False):
        sorted_spend = np.sort(exact.spent[exact.card == card])
        ranks = np.flatnonzero(np.isclose(sorted_spend, float(spend), rtol=0)) + 1
        assert n_customers == len(sorted_spend)
        assert (
            np.abs(ranks - n_customers * percentile / 100).min()
            <= 0.002 * n_customers + 1
        )


def test_approx_hot_keys_include_all_values_with_at_least_one_percent_frequency(
    result, ask
):
    exact = ask("""
        SELECT column_name, cell, count(*) AS held_by
        FROM $raw_cells JOIN raw_orders USING (line_no)
        WHERE source_name = 'orders' AND cell IS NOT NULL
          AND column_name IN ('customer_id', 'product_id', 'country')
        GROUP BY ALL
    """).set_index(["column_name", "cell"])["held_by"]
    total_rows = ask("SELECT count(*) AS n FROM raw_orders").n[0]
    hot_keys = result("approx_hot_keys").set_index(["column_name", "key_value"])
    assert set(hot_keys.total_rows) == {total_rows}
    assert set(exact[exact >= 0.01 * total_rows].index) <= set(hot_keys.index)
    assert set(hot_keys.index) <= set(exact[exact >= 0.005 * total_rows].index)
    assert (
        np.abs(hot_keys.approx_rows.values - exact.loc[hot_keys.index].values).max()
        <= 0.005 * total_rows
    )
