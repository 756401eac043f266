"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows, copy_store, sql_rows
from tillscope.operators.sampling import draw_samples
from tillscope.plans.outliers import approx_outlier_cutoffs, sample_normal_transactions
from tillscope.plans.outliers_sql import OUTLIERS_WITH_TOTALS_SQL
from tillscope.plans.sales import approx_monthly_reach, approx_product_median_price
from tillscope.sources.store import open_store


@pytest.fixture(params=["medium", "awkward", "empty"])
def source(request, stores):
    return stores[request.param]


def test_monthly_reach(spark, source):
    exact_rows = sql_rows(
        source,
        """
        SELECT coalesce(strftime(month, '%Y-%m'), 'all') AS period, count(*),
               count(DISTINCT customer_id), count(DISTINCT product_id), count(DISTINCT transaction_id)
        FROM transaction_items
        JOIN (SELECT *, date_trunc('month', invoice_date) AS month FROM transaction_headers) USING (transaction_id)
        GROUP BY ROLLUP (month) ORDER BY period
        """,
    )
    for estimate, exact in zip(
        sorted(approx_monthly_reach(spark, source).collect()), exact_rows, strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_median_prices(spark, source):
    prices_by_product = dict(
        sql_rows(
            source,
            "SELECT product_id, list(unit_price) FROM transaction_items GROUP BY product_id",
        )
    )
    result = approx_product_median_price(spark, source).collect()
    assert {row.product_id: row.n_lines for row in result} == {
        product: len(prices) for product, prices in prices_by_product.items()
    }
    for product, _, median in result:
        prices = np.array(prices_by_product[product])
        assert (
            median in prices
            and max(np.mean(prices < median), np.mean(prices > median)) <= 0.51
        )


def test_outlier_cutoffs(spark, source):
    run_scores = dict(
        sql_rows(
            source,
            "SELECT run_id, list(anomaly_score) FROM past_outliers GROUP BY run_id",
        )
    )
    result = approx_outlier_cutoffs(spark, source).collect()
    assert_rows(
        [row[:3] for row in result],
        [(run, pct, len(run_scores[run])) for run in run_scores for pct in (1, 5, 10)],
    )
    for run, pct, n, cutoff in result:
        assert np.sum(np.array(run_scores[run]) < cutoff) <= (pct / 100 + 0.001) * n + 1
        assert (
            np.sum(np.array(run_scores[run]) <= cutoff) >= (pct / 100 - 0.001) * n - 1
        )


def test_normal_transaction_sample_matches_population_distribution(spark, source):
    inliers_sql = f"SELECT * EXCLUDE (is_outlier, customer_id) FROM ({OUTLIERS_WITH_TOTALS_SQL}) WHERE is_outlier = 0"
    population = {row[0]: row for row in sql_rows(source, inliers_sql)}
    sample = sample_normal_transactions(spark, source).collect()
    assert (
        len({row.transaction_id for row in sample})
        == len(sample)
        == min(2000, len(population))
    )
    assert_rows(sample, [population[row.transaction_id] for row in sample])
    for column in (1, 2):
        all_values, sample_values = (
            sorted(row[column] for row in rows)
            for rows in (population.values(), sample)
        )
        ecdfs = (
            np.searchsorted(values, all_values, "right") / max(len(values), 1)
            for values in (all_values, sample_values)
        )
        assert np.allclose(*ecdfs, atol=0.05)


def test_sample_depends_on_seed_but_not_partitioning(spark, stores):
    store = open_store(spark, stores["small"])
    repartitioned_store = copy_store(spark, stores["small"])
    repartitioned_store.publish(
        {"past_outliers": store.table("past_outliers").repartition(7)}
    )

    def sample_ids(input_store, seed):
        return {
            row.transaction_id
            for row in sample_normal_transactions(
                spark, input_store, size=50, seed=seed
            ).collect()
        }

    assert (
        sample_ids(store, 42)
        == sample_ids(repartitioned_store, 42)
        != sample_ids(store, 43)
    )


@pytest.mark.parametrize("n_rows", [30, 700, 50_000])
def test_samples_are_full_size_duplicate_free_and_unbiased(spark, n_rows):
    sampled_rows = draw_samples(
        spark.range(n_rows), "id", n_rows, n_samples=40, size=64, seed=1
    ).collect()
    assert Counter(row.sample for row in sampled_rows) == dict.fromkeys(
        range(40), min(64, n_rows)
    )
    assert len({(row.sample, row.id) for row in sampled_rows}) == len(sampled_rows)
    assert np.mean([row.id for row in sampled_rows]) == pytest.approx(
        n_rows / 2, rel=0.05
    )
