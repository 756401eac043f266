"""Tests that full loads, merges and the bootstrap can be safely interrupted and rerun."""

from functools import partial
from pathlib import Path

import pytest

from tests import awkward_store
from tests.support import assert_rows, sql_rows
from tillscope.jobs import bootstrap as bootstrapping
from tillscope.jobs.bootstrap import bootstrap, bootstrap_store
from tillscope.jobs.cleaning import REPORT_FILE
from tillscope.jobs.evaluation import SUMMARY_FILE
from tillscope.jobs.intake import intake_csv_files, intake_folder
from tillscope.jobs.load import (
    InvalidLoad,
    load_csv_export,
    load_csv_folder,
    load_rows,
    validate_sales,
)
from tillscope.jobs.load_sql import ITEMS
from tillscope.jobs.merge import merge_rows, with_origin
from tillscope.operators import normalising
from tillscope.operators.constraints import SALES_KEYS
from tillscope.plans.shared_sql import CLEANING, mining_ctes
from tillscope.sources.csv_export import read_export
from tillscope.sources.store import Store, open_store

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
# Synthetic export files that intentionally include a malformed line and a free-form date.
MARCH = f"""{HEADER}
1,10,"MUG, LARGE",2,3/1/2024 9:00,2.5,7,Averland
1,11,TOTE,1,3/1/2024 9:00,4.0,7,Averland
2,12,DOLL,1,3/2/2024 9:00,,8,
3,10,"MUG,1,3/2/2024 9:00,2.5,8,Averland
4,10,MUG,1,3 Mar 2024 9:00,3.5,8,Averland
"""
APRIL = f"""{HEADER}
1,10,MUG,9,3/1/2024 9:00,2.0,7,Norvessa
5,13,CARD,1,4/1/2024 9:00,1.0,9,Norvessa
"""


@pytest.fixture
def folder_of(tmp_path_factory):
    def write_export(csv_text):
        folder = tmp_path_factory.mktemp("export")
        (folder / "sales.csv").write_text(csv_text)
        return str(folder)

    return write_export


@pytest.fixture
def loaded(spark, folder_of, tmp_path):
    store = Store(spark, tmp_path)
    load_csv_folder(folder_of(MARCH), store)
    return store


def sales(store):
    return {table: set(store.reopened().table(table).collect()) for table in SALES_KEYS}


def test_load_populates_store_retains_rejected_lines_and_is_idempotent(
    loaded, folder_of
):
    assert_rows(
        loaded.table("transaction_items"),
        [("1", "10", 2, 2.5, 5.0), ("1", "11", 1, 4.0, 4.0)],
    )
    assert_rows(
        loaded.table("products").select("category"), [["Kitchen"], ["Bags"], ["Toys"]]
    )
    assert_rows(
        loaded.table("unpriced_lines").select("invoice_no", "stock_code"), [("2", "12")]
    )
    unreadable_df = loaded.table("unreadable_lines").select(
        "file_name", "line_in_file", "status"
    )
    assert_rows(
        unreadable_df, [("sales.csv", 1, "header"), ("sales.csv", 5, "bad_quotes")]
    )
    assert loaded.document(REPORT_FILE)["counts"]["bad_dates_removed"] == 1

    sales_before = sales(loaded)
    load_csv_folder(folder_of(MARCH), loaded)
    assert sales(loaded) == sales_before


def test_load_parses_free_form_dates_when_enabled(spark, folder_of, tmp_path):
    store = Store(spark, tmp_path)
    load_csv_folder(folder_of(MARCH), store, free_form_dates=True)
    assert ("4", "10", 1, 3.5, 3.5) in store.table("transaction_items").collect()


def test_load_validation_failure_preserves_existing_tables(
    loaded, folder_of, monkeypatch
):
    sales_before = sales(loaded)
    original_items_of = normalising.items_of
    original_customers_of = normalising.customers_of
    monkeypatch.setattr(
        normalising, "items_of", lambda df: original_items_of(df.union(df))
    )
    monkeypatch.setattr(
        normalising,
        "customers_of",
        lambda df: original_customers_of(df.filter("customer_id = '7'")),
    )
    with pytest.raises(
        InvalidLoad,
        match="dangling transaction_headers.customer_id: 1.*transaction_items: 2",
    ):
        load_csv_folder(folder_of(APRIL), loaded)
    assert sales(loaded) == sales_before


def test_merge_upserts_rows_preserves_referential_integrity_and_is_idempotent(
    spark, loaded, folder_of
):
    april_df, unreadable_df = read_export(spark, folder_of(APRIL))
    assert merge_rows(april_df, loaded, unreadable=unreadable_df)
    assert_rows(
        loaded.table("unreadable_lines").select("status"),
        [["header"], ["bad_quotes"], ["header"]],
    )
    assert_rows(
        loaded.table("unpriced_lines").select("invoice_no", "stock_code"), [("2", "12")]
    )
    expected = [
        ("1", "10", 9, 2.0, 18.0, "corrected"),
        ("5", "13", 1, 1.0, 1.0, "added"),
    ]
    assert_rows(with_origin(loaded, "transaction_items"), expected)
    validate_sales({table: loaded.table(table) for table in SALES_KEYS})

    merged_sales = sales(loaded)
    assert not merge_rows(april_df.repartition(3), loaded)
    assert sales(loaded) == merged_sales

    assert merge_rows(read_export(spark, folder_of(MARCH))[0], loaded)
    origins_df = with_origin(loaded, "transaction_items").select(
        "transaction_id", "product_id", "origin"
    )
    assert_rows(
        origins_df,
        [("1", "10", "corrected"), ("1", "11", "corrected"), ("5", "13", "kept")],
    )
    assert not merge_rows(april_df, loaded)


def test_interrupted_bootstrap_resumes_without_duplicates(
    spark, stores, tmp_path, monkeypatch
):
    load = partial(load_rows, open_store(spark, stores["small"]).table("invoice_lines"))

    def interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("run_segmentation", "run_evaluation"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(bootstrapping, step, interrupt)
            bootstrap(spark, str(tmp_path), load)
    (status,) = bootstrap_store(spark, stores["small"], str(tmp_path)).collect()

    ((*expected, n_baskets),) = sql_rows(
        stores["small"],
        f"""
        WITH RECURSIVE {CLEANING}, {ITEMS}, {mining_ctes("SELECT 0, transaction_id, product_id FROM items", "0.015")}
        SELECT count(DISTINCT invoice_no), count(DISTINCT customer_id), count(DISTINCT stock_code), count(unit_price),
               (SELECT count(*) FROM rules WHERE 4 * n >= n_left), (SELECT count(DISTINCT transaction_id) FROM items)
        FROM clean
        """,
    )
    assert list(status[:5]) == expected
    assert (status.n_segments, status.n_runs, status.ready) == (4, 3, True)
    assert 0.045 <= status.n_flagged / n_baskets <= 0.055
    assert (
        Store(spark, tmp_path).document(SUMMARY_FILE)["outliers"]["total"] == n_baskets
    )

    files_before = sorted(tmp_path.rglob("*"))
    assert not bootstrap(spark, str(tmp_path), load)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_bootstrap_rebuilds_corrupt_store_without_deleting_files(
    spark, stores, make_store
):
    location = make_store()
    # A deliberately corrupted table.
    corrupt_file = Path(location, "transaction_headers.parquet")
    corrupt_file.write_text("not a Parquet file")
    assert bootstrap(
        spark,
        location,
        partial(load_rows, open_store(spark, stores["awkward"]).table("invoice_lines")),
    )
    assert Store(spark, location).table("mining_runs").count() == 3
    assert corrupt_file.read_text() == "not a Parquet file"


def test_corrupt_store_retains_runs_and_is_unchanged_by_failed_reload(
    spark, stores, make_store, monkeypatch
):
    location = make_store(**awkward_store.tables())
    results_before = {
        name: set(Store(spark, location).table(name).collect())
        for name in ("mining_runs", "past_rules")
    }
    # Two deliberately corrupted tables and a corrupted manifest.
    Path(location, "manifests").mkdir()
    for name in (
        "customers.parquet",
        "past_outliers.parquet",
        "manifests/0000000001.json",
    ):
        Path(location, name).write_text("not what it should be")
    load = partial(
        load_rows, open_store(spark, stores["awkward"]).table("invoice_lines")
    )
    with monkeypatch.context() as patch, pytest.raises(InvalidLoad):
        patch.setattr(normalising, "customers_of", lambda df: df.select("customer_id"))
        bootstrap(spark, location, load)
    assert Store(spark, location, skip_damaged=True).version == 1

    for step in ("run_association", "run_segmentation", "run_outlier_detection"):
        monkeypatch.setattr(bootstrapping, step, lambda *args, **kwargs: None)
    assert bootstrap(spark, location, load)
    store = Store(spark, location)
    assert {
        name: set(store.table(name).collect()) for name in results_before
    } == results_before
    assert store.table("customers").count() > 0 == store.table("past_outliers").count()


def test_resolves_columns_by_name_and_rejects_files_with_missing_columns(
    spark, tmp_path_factory
):
    folder = tmp_path_factory.mktemp("export")
    store = Store(spark, tmp_path_factory.mktemp("store"))
    reordered_header = 'Note,"Country",CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo,Country'
    lines = [
        'x,Averland,7,2.5,2024-3-1,2,"MUG, ""XL""",10,1,ignored',
        "",
        ",,8",
        ",,9,1,,many",
        '",',
        ",,,,,,,,,,",
    ]
    (folder / "north branch.csv").write_text(
        "\n".join(["", "\ufeff" + reordered_header, *lines])
    )
    (folder / "south.csv").write_text(
        "InvoiceNo,Quantity,StockCode,InvoiceDate,UnitPrice,CustomerID\n2,1,10,,2.5,7"
    )
    expected_totals = [
        ("north branch.csv", "", 2, 3, 2, 5.0, 2),
        ("south.csv", "Description, Country", 0, 1, 0, 0.0, 0),
    ]
    assert_rows(intake_folder(str(folder), store), expected_totals)
    first_row = store.table("invoice_lines").orderBy("line_no").first()
    assert first_row[1:] == (
        "1",
        "10",
        'MUG, "XL"',
        2,
        "2024-3-1",
        2.5,
        "7",
        "Averland",
    )
    rejected_df = (
        store.table("unreadable_lines")
        .filter("line_in_file = 2")
        .select("file_name", "status")
    )
    assert_rows(
        rejected_df, [("north branch.csv", "header"), ("south.csv", "missing_columns")]
    )

    load_csv_folder(str(folder), store)
    assert_rows(
        store.table("transaction_headers").drop("invoice_date"),
        [("1", "7", "Averland")],
    )


def test_archived_lines_preserve_source_file_and_order(spark, make_store, tmp_path):
    lines = [
        (1, "a.csv", HEADER),
        (2, "2024", HEADER),
        (3, "2024", "1,10,MUG,1,2024-3-1,2.0,7,"),
        (4, "2024", '"broken'),
        (9, "a.csv", "1,10,MUG,2,2024-3-1,5.0,7,"),
    ]
    source = make_store(csv_lines=lines)
    assert_rows(
        load_csv_export(spark, source, str(tmp_path)), [("1", "10", 3, 2.0, 6.0)]
    )
    unreadable_df = (
        Store(spark, tmp_path).table("unreadable_lines").filter("status != 'header'")
    )
    assert_rows(unreadable_df, [("2024", 3, 4, "bad_quotes", '"broken')])
    assert_rows(
        intake_csv_files(spark, source),
        [("a.csv", "", 1, 0, 2, 10.0, 1), ("2024", "", 1, 1, 1, 2.0, 1)],
    )
