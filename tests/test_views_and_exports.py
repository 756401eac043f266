"""Tests for view parameters, exported files and the CLI."""

import json

import pytest

from tests.support import assert_matches_sql, assert_rows, copy_store, sql_rows
from tillscope.cli import main
from tillscope.jobs import exports
from tillscope.jobs.evaluation import SUMMARY_FILE, run_evaluation
from tillscope.jobs.segmentation import SCAN_FILE
from tillscope.plans import (
    outliers,
    sales,
    sales_sql,
    segments,
    segments_sql,
    stored_rules,
)
from tillscope.plans.shared_sql import SOLD_LINES
from tillscope.sources.store import Store


@pytest.fixture
def source(stores):
    return stores["awkward"]


def read_records(store_path, name):
    """Read a document's JSON records via the latest manifest, as a non-Spark consumer would."""
    manifest = json.loads(max((store_path / "manifests").glob("*.json")).read_text())
    files = [
        store_path / part["path"] / file
        for part in manifest[name]["parts"]
        for file in part["files"]
    ]
    return [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")
        if line
    ]


def test_none_disables_filters(spark, source):
    unfiltered_sql = f"WITH {SOLD_LINES} SELECT * FROM sold"
    assert_matches_sql(
        sales.filtered_line_items(spark, source, None, None, None, None),
        source,
        unfiltered_sql,
    )
    assert sales.search_line_items(spark, source, None, None).count() == len(
        sql_rows(source, unfiltered_sql)
    )


def test_search_text_is_literal(spark, source):
    assert {
        row.product_id
        for row in sales.search_line_items(spark, source, "[Z", None).collect()
    } == {"[z]"}
    assert sales.search_line_items(spark, source, "%", None).isEmpty()


def test_overview_metrics_are_consistent_for_same_filters(spark, source):
    date_range = {"first_day": "2023-10-01", "last_day": "2023-12-31"}
    lines = sales.filtered_line_items(
        spark, source, "Kitchen", "Averland", **date_range
    ).collect()
    revenue = sum(line.line_total for line in lines)
    n_transactions = len({line.transaction_id for line in lines})
    kpis = (
        sales.overview_kpis(spark, source, **date_range)
        .filter("category = 'Kitchen' AND country = 'Averland'")
        .first()
    )
    mix = (
        sales.category_mix(spark, source, "Averland", **date_range)
        .filter("category = 'Kitchen'")
        .first()
    )
    share = (
        sales.country_share(spark, source, "Kitchen", **date_range)
        .filter("country = 'Averland'")
        .first()
    )
    daily = sales.daily_revenue(
        spark, source, "Kitchen", "Averland", **date_range
    ).collect()
    assert [
        kpis.revenue,
        mix.revenue,
        sum(day.revenue for day in daily),
    ] == pytest.approx([revenue] * 3)
    assert (
        kpis.n_transactions
        == share.n_transactions
        == sum(day.n_transactions for day in daily)
        == n_transactions
        > 0
    )


def test_transactions_can_be_filtered_and_limited(spark, source):
    sql = f"{sales_sql.TRANSACTION_TOTALS_SQL} WHERE n_items > 2 ORDER BY invoice_date DESC, transaction_id LIMIT 5"
    assert_matches_sql(
        sales.transaction_totals(spark, source, "n_items > 2", 5), source, sql
    )


def test_drill_downs_filter_by_product_transaction_customer_or_run(spark, source):
    for result_df, sql, predicate in (
        (
            sales.product_recent_history(spark, source, 100, "01"),
            sales_sql.PRODUCT_RECENT_HISTORY_SQL,
            "#1 = '01'",
        ),
        (
            sales.transaction_lines(spark, source, "t70"),
            sales_sql.TRANSACTION_LINES_SQL,
            "#1 = 't70'",
        ),
        (
            segments.customer_segment_history(spark, source, "7"),
            segments_sql.CUSTOMER_SEGMENT_HISTORY_SQL,
            "#1 = '7'",
        ),
    ):
        assert not result_df.isEmpty()
        assert_matches_sql(
            result_df, source, f"SELECT * FROM ({sql}) WHERE {predicate}"
        )
    earlier_run_df = stored_rules.latest_rules_labelled(
        spark, source, run_id="a1"
    ).select("lift")
    assert_rows(
        earlier_run_df,
        sql_rows(source, "SELECT lift FROM past_rules WHERE run_id = 'a1'"),
    )


def test_histogram_can_share_bins_between_inliers_and_outliers(spark, stores):
    shared_bins = outliers.outlier_score_histogram(
        spark, stores["small"], bins=30, by_flag=False
    ).collect()
    class_bins = outliers.outlier_score_histogram(spark, stores["small"]).collect()
    assert {(row.lo, row.hi) for row in shared_bins} == {
        (min(row.lo for row in class_bins), max(row.hi for row in class_bins))
    }
    assert len(shared_bins) == 60 and sum(row.n for row in shared_bins) == sum(
        row.n for row in class_bins
    )


def test_dashboard_snapshot_includes_evaluation_and_is_replaced_atomically(
    spark, source, tmp_path, monkeypatch
):
    store = copy_store(spark, source)
    store.publish({SCAN_FILE: {"best_k": 2}})
    summary = run_evaluation(store)
    assert summary == store.reopened().document(SUMMARY_FILE)
    assert summary["best_k"] == 2 and summary["association"]["run_id"] == "a4"

    exports.export_dashboard_data(spark, store, str(tmp_path))
    assert (
        Store(spark, tmp_path).document("evals.json")["evaluation_summary"] == summary
    )
    (counts,) = read_records(tmp_path, "counts.json")
    assert [
        counts[f"{run_type}_run"]
        for run_type in ("association", "clustering", "outlier")
    ] == ["a4", "k2", "o2"]
    rules = read_records(tmp_path, "rules.json")
    assert [rule["lift"] for rule in rules] == sorted(
        (rule["lift"] for rule in rules), reverse=True
    )
    assert all(
        rule["rule_label"].startswith(", ".join(rule["antecedent"]) + " → ")
        for rule in rules
    )
    assert {
        row["cluster_label"]: row["centroid"]
        for row in read_records(tmp_path, "clusters.json")
    }[5] == [0.5, -1, 0]
    assert {row["pca_x"] is None for row in read_records(tmp_path, "assigns.json")} == {
        True,
        False,
    }
    assert {"hour": -2.5} in [
        row["reasons"] for row in read_records(tmp_path, "outliers.json")
    ]

    monkeypatch.setattr(sales, "daily_revenue", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        exports.export_dashboard_data(spark, store, str(tmp_path))
    assert (
        Store(spark, tmp_path).version == 1
        and read_records(tmp_path, "rules.json") == rules
    )


def test_segment_products_are_ordered_and_overwrite_previous_export(
    spark, stores, source, tmp_path
):
    for source_path in (stores["small"], source):
        exports.export_segment_products(spark, source_path, str(tmp_path))
    products_by_label = Store(spark, tmp_path).document("cluster_products.json")
    ranks = {
        label: [product["place"] for product in products]
        for label, products in products_by_label.items()
    }
    assert ranks == dict.fromkeys(["-1", "5", str(2**40)], list(range(1, 9)))
    lookup = [
        tuple(row.values()) for row in read_records(tmp_path, "customer_cluster.json")
    ]
    assert_rows(
        lookup,
        sql_rows(
            source,
            "SELECT customer_id, cluster_label FROM past_assignments WHERE run_id = 'k2'",
        ),
    )


def test_cli_loads_mines_and_queries(spark, tmp_path, capsys):
    csv_dir = tmp_path / "export"
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "saved")
    csv_dir.mkdir()
    lines = [
        f"{invoice},{code},MUG,1,2024-3-{invoice},2.5,7,Averland"
        for invoice in (1, 2)
        for code in ("007", "7")
    ]
    (csv_dir / "march.csv").write_text("\n".join(lines))

    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    assert (
        json.loads(run_cli("load", store_path, str(csv_dir)))["counts"]["clean_rows"]
        == 4
    )
    run_id = json.loads(
        run_cli("rules", store_path, "--metric", "lift", "--threshold", "1")
    )["run_id"]
    assert (
        json.loads(run_cli("evaluate", store_path))["association"]["run_id"] == run_id
    )
    assert "007 → 7" in run_cli("query", store_path, "latest_rules_labelled")
    run_cli(
        "query",
        store_path,
        "product_recent_history",
        "product_id=007",
        "count=1",
        "--save",
        output_path,
    )
    assert_rows(
        spark.read.parquet(output_path).select("product_id", "transaction_id"),
        [("007", "2")],
    )
    assert "daily_revenue: Revenue" in run_cli("list")
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        run_cli("query", store_path, "daily_revenue", "colour=red")
