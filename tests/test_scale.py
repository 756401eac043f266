"""Tests that code paths for large or skewed data preserve results and that query plans have the expected structure."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows, sql_statements
from tillscope.catalog import find_queries
from tillscope.concurrency import run_concurrently
from tillscope.operators import joins
from tillscope.operators.containment import SetIndex
from tillscope.operators.joins import lookup
from tillscope.operators.quantiles import exact_quantiles
from tillscope.operators.ranking import top_after_join, with_global_row_number
from tillscope.plans import outliers, raw_exports, sales
from tillscope.sources.scratch import create_local_dataframe, materialize

QUERIES_WITH_HOT_KEYS = (
    "clean_invoice_lines",
    "cleaning_report",
    "quarantine_invoice_lines",
    "load_csv_export",
    "overview_kpis",
    "newest_line_items",
    "export_worst_outliers",
    "outlier_review_lines",
    "segment_product_affinity",
    "customer_segment_history",
    "rule_changes_between_runs",
    "latest_itemsets_labelled",
    "cross_sell_suggestions",
    "segment_bundle_uptake",
    "product_pair_affinity",
    "reflag_past_outliers",
    "outlier_score_histogram",
    "product_bundle_groups",
    "rescore_past_rules",
    "intake_csv_files",
    "stream_clean_invoice_lines",
    "stream_daily_revenue",
    "stream_rule_confidence",
)


@pytest.fixture
def no_broadcasts(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_results_match_sql_with_hot_keys_and_broadcasts_disabled(
    spark, stores, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_ROWS", 3)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.02)
    queries = find_queries()
    statements = sql_statements()
    source = stores["awkward"]

    def check_query(name):
        try:
            assert_matches_sql(queries[name](spark, source), source, statements[name])
        except Exception as error:
            raise AssertionError(f"{name}: {error}") from error

    run_concurrently(
        spark, [lambda name=name: check_query(name) for name in QUERIES_WITH_HOT_KEYS]
    )


def test_lookup_distributes_hot_key_across_partitions(spark, setting, no_broadcasts):
    setting("spark.sql.shuffle.partitions", "16")
    facts_df = spark.range(1_500_000).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id % 5000)")
    )
    joined_df = lookup(facts_df, spark.range(5000).toDF("key"), "key", spread_by="id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_500_000 and max(partition_sizes) < 0.15 * sum(
        partition_sizes
    )


def test_uniformly_distributed_keys_are_not_salted(
    spark, no_broadcasts, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "HOT_ROWS", 1000)
    facts_df = spark.range(1_000_000).withColumn("key", F.col("id") % 100)
    assert "_salt" not in get_query_plan(
        lookup(facts_df, spark.range(100).toDF("key"), "key", spread_by="id"), capsys
    )


def test_shuffled_set_index_does_not_explode_baskets(spark, no_broadcasts, capsys):
    index = SetIndex(
        create_local_dataframe(
            spark, [[["1", "7"]], [["1", "x"]]], "items array<string>"
        )
    )
    matches_df = index.matches(
        spark.range(2).selectExpr(
            "CAST(sequence(1, 50000 + id) AS array<string>) AS product_ids"
        )
    )
    assert "Generate" not in get_query_plan(matches_df, capsys)
    assert_rows(matches_df.select("items"), [[["1", "7"]]] * 2)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(
            spark.range(3),
            spark.range(3).selectExpr("int(id) AS id"),
            "id",
            spread_by="id",
        )


def test_global_row_numbers_are_consecutive_across_partitions(spark, no_broadcasts):
    df = spark.range(5000).withColumn("value", F.col("id") * 7919 % 5000)
    assert (
        with_global_row_number(df, [F.desc("value")])
        .filter("place != 5000 - value")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "step", [2, 50], ids=["the best rows suffice", "too few of them match"]
)
def test_top_n_after_join_is_exact(spark, no_broadcasts, step):
    top_df = top_after_join(
        spark.range(1000),
        ["id"],
        5,
        lambda df: df.join(spark.range(0, 1000, step), "id"),
    )
    assert_rows(top_df, [(step * i, i + 1) for i in range(5)])


def test_quantiles_of_large_groups_are_exact(spark):
    rng = np.random.default_rng(6)
    groups = {
        "smooth": rng.normal(size=60_000),
        "narrow": 1 + rng.random(20_001) * 1e-12,
        "few values": rng.integers(3, size=20_000).astype(float),
        "two halves": np.repeat([-1e300, 1e300], 5_000),
        "spike": np.append(np.zeros(15_000), rng.standard_cauchy(15_000)),
        "constant": np.full(1000, 0.1),
        "just large": rng.random(101),
        "small": np.array([1.0, 4.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ] + [("none", None)]
    df = materialize(
        create_local_dataframe(spark, rows, "name string, x double").repartition(5)
    )
    probabilities = [0.0, 0.05, 0.25, 0.5, 1.0]
    actual = dict(
        exact_quantiles(df, "name", "x", probabilities, max_values=100).collect()
    )
    assert actual == dict(
        df.groupBy("name").agg(F.percentile("x", probabilities)).collect()
    )
    assert actual["smooth"] == pytest.approx(
        np.quantile(groups["smooth"], probabilities), rel=1e-12
    )


def test_filters_are_pushed_down_to_scans(spark, stores, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_query_plan(sales.filtered_line_items(spark, stores["small"]), capsys)
    pushed_filters = " ".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    for expected_filter in (
        "EqualTo(category,Kitchen)",
        "EqualTo(country,Averland)",
        "LessThan(invoice_date,2024-01-01",
    ):
        assert expected_filter in pushed_filters
    plan = get_query_plan(
        outliers.outliers_with_totals(spark, stores["awkward"]), capsys
    )
    assert "EqualTo(run_id,o2)" in plan and "reason_json" not in plan


def test_cleaning_shuffles_once(spark, stores, capsys):
    assert (
        get_query_plan(
            raw_exports.clean_invoice_lines(spark, stores["small"]), capsys
        ).count("+- Exchange")
        == 1
    )


def test_per_group_limit_is_applied_before_shuffle(spark, stores, capsys):
    assert "row_number(), 100, Partial" in get_query_plan(
        sales.product_recent_history(spark, stores["small"]), capsys
    )


def test_assert_rows_detects_mismatches():
    for mismatched_rows in (
        [("a", 1.0)],
        [("a", 1.0), ("b", 2.001)],
        [("a", 1), ("b", 2)],
        [("a", 1.0), ("b", None)],
    ):
        with pytest.raises(AssertionError):
            assert_rows(mismatched_rows, [("b", 2.0), ("a", 1.0)])
