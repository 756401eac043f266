"""Upserts, releases and refreshes on literal rows, and jobs that run again after their source has changed."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    copy_store,
    sql_rows,
    write_tables,
)
from tillscope.concurrency import run_concurrently
from tillscope.jobs import refresh as refreshing
from tillscope.jobs.association import append_mining_runs, mine_association_rules
from tillscope.jobs.cleaning import REPORT_FILE
from tillscope.jobs.cleaning_sql import (
    CLEANING_REPORT_SQL,
    QUARANTINE_INVOICE_LINES_SQL,
)
from tillscope.jobs.evaluation import SUMMARY_FILE, evaluation_summary
from tillscope.jobs.exports import export_dashboard_data
from tillscope.jobs.load import QUARANTINE, InvalidLoad, load_rows, validate_sales
from tillscope.jobs.merge import (
    BATCH_BUILDERS,
    merge_rows,
    upsert_customers,
    upsert_products,
    upsert_transaction_headers,
    upsert_transaction_items,
    with_origin,
)
from tillscope.jobs.merge_sql import (
    UPSERT_TRANSACTION_HEADERS_SQL,
    UPSERT_TRANSACTION_ITEMS_SQL,
)
from tillscope.jobs.outliers import detect_outlier_transactions
from tillscope.jobs.refresh import refresh, refresh_store
from tillscope.jobs.release import release_quarantined_lines, release_rows
from tillscope.jobs.segmentation import choose_segment_count, segment_customers
from tillscope.operators import cleaning
from tillscope.operators.constraints import RESULT_KEYS, SALES_KEYS
from tillscope.plans.shared_sql import mining_ctes
from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Store, open_store

OLD = datetime(2023, 5, 1)
NEW = datetime(2024, 3, 1)
STORED = {
    "customers": [("7", None, OLD, OLD), ("8", "Averland", OLD, OLD)],
    "products": [("10", "MUG", "Home", None), ("11", "", None, 1.0)],
    "transaction_headers": [(invoice, "8", OLD, "Averland") for invoice in "123"],
    "transaction_items": [
        ("1", "10", 1, 1.0),
        ("1", "11", 1, 1.0),
        ("2", "10", 2, 1.0),
        ("3", "10", 3, 1.0),
    ],
}
# A correction, a resent invoice without a price, and a new invoice of a product without a description.
EXPORT = [
    (1, "1", "10", "CUP", 5, "2024-3-1", 2.0, "7", "Norvessa"),
    (2, "2", "11", "DOLL", 1, "2024-3-1", None, "7", "Norvessa"),
    (3, "4", "12", None, 1, "2024-3-1", 3.0, "9", None),
]
MERGED = {
    "customers": [
        ("7", "Norvessa", OLD, NEW, "updated"),
        ("8", "Averland", OLD, OLD, "kept"),
        ("9", None, NEW, NEW, "added"),
    ],
    "products": [
        ("10", "MUG", "Home", 2.0, "updated"),
        ("11", "DOLL", "Toys", 1.0, "updated"),
        ("12", "", "Misc", 3.0, "added"),
    ],
    "transaction_headers": [
        ("1", "7", NEW, "Norvessa", "corrected"),
        ("2", "8", OLD, "Averland", "kept"),
        ("3", "8", OLD, "Averland", "kept"),
        ("4", "9", NEW, None, "added"),
    ],
    "transaction_items": [
        ("1", "10", 5, 2.0, 10.0, "corrected"),
        ("2", "10", 2, 1.0, 2.0, "kept"),
        ("3", "10", 3, 1.0, 3.0, "kept"),
        ("4", "12", 1, 3.0, 3.0, "added"),
    ],
}


def create_export_df(spark, rows):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["invoice_lines"])


def test_upserts_table_by_table_and_then_all_at_once_apply_the_export_once(
    spark, make_store, tmp_path
):
    source = make_store(**STORED, invoice_lines=EXPORT)
    upserts = (
        upsert_customers,
        upsert_products,
        upsert_transaction_headers,
        upsert_transaction_items,
    )
    for upsert, expected in zip(upserts, MERGED.values(), strict=True):
        assert_rows(upsert(spark, source, str(tmp_path)), expected)
    assert_rows(
        upsert_transaction_items(spark, source, str(tmp_path)),
        MERGED["transaction_items"],
    )
    store = Store(spark, tmp_path)
    merge_rows(create_export_df(spark, EXPORT), store)
    for table, expected in MERGED.items():
        assert_rows(with_origin(store, table), expected)


def test_a_merge_is_validated_and_leaves_untouched_files_unwritten(
    spark, make_store, monkeypatch
):
    store = open_store(spark, make_store(**STORED))
    store.publish(
        {
            "transaction_items": store.table("transaction_items").repartitionByRange(
                3, "transaction_id"
            )
        }
    )

    def files():
        items = store.reopened().table("transaction_items")
        return dict(items.select("transaction_id", "_metadata.file_name").collect())

    before = files()
    with monkeypatch.context() as patch, pytest.raises(
        InvalidLoad, match="incomplete rows in products: 1"
    ):
        patch.setitem(
            BATCH_BUILDERS,
            "products",
            lambda lines: lines.selectExpr("stock_code AS product_id", "description"),
        )
        merge_rows(create_export_df(spark, EXPORT), store)
    assert files() == before
    assert merge_rows(create_export_df(spark, EXPORT), store)
    assert {
        invoice for invoice, file in files().items() if file == before.get(invoice)
    } == {"2", "3"}
    for table, expected in MERGED.items():
        assert_rows(with_origin(store, table), expected)


def test_a_merge_regroups_only_the_rows_that_share_a_line(spark, make_store, reaching):
    store = open_store(spark, make_store(**STORED))
    regrouped = reaching(cleaning, "outcome_of", "line_no")
    further = [
        (4, "1", " 10", "CUP", 5, "2024-3-1", 2.0, "7", "Norvessa"),
        (5, "1", "10", "MUG", 2, "2024-3-2", 9.0, "7", None),
        (6, "1", "12", None, None, "2024-3-1", 3.0, "7", None),
        (7, "C5", "12", None, 1, "2024-3-1", 3.0, "7", None),
    ]
    merge_rows(create_export_df(spark, EXPORT + further), store)
    assert sorted(regrouped) == [1, 4, 5]
    items = store.table("transaction_items").filter("transaction_id = '1'")
    assert_rows(
        items.select("product_id", "quantity", "unit_price"),
        [("10", 7, 2.0), ("12", 0, 3.0)],
    )
    rejected = store.table(QUARANTINE).select("line_no", "reason", "duplicate_of")
    assert_rows(rejected, [(4, "duplicate", 1), (7, "cancelled", None)])


def test_a_full_filter_of_shared_lines_changes_no_result(spark, stores, monkeypatch):
    monkeypatch.setattr(cleaning, "FILTER_WORDS", 1)
    raw = open_store(spark, stores["small"]).table("invoice_lines")
    lone, others = cleaning.split_unique_key_rows(raw)
    outcome = cleaning.build_cleaning_result(others).unionByName(
        cleaning.unique_key_cleaning_result(lone)
    )
    assert_rows(outcome, cleaning.build_cleaning_result(raw))


def test_published_category_revenue_counts_an_item_once_per_header(
    spark, make_store, tmp_path
):
    source = make_store(
        **{**STORED, "transaction_headers": [(invoice, "8", OLD) for invoice in "1224"]}
    )
    export_dashboard_data(spark, source, str(tmp_path))
    assert_rows(Store(spark, tmp_path).table("categories.json"), [("Home", 5.0)])


def test_released_rows_join_their_invoice_and_leave_the_quarantine_once(
    spark, make_store, tmp_path
):
    rows = [
        (1, "1", "10", "MUG", 2, "MAY  3, 2024 12:05 am", 1.5, "7", None),
        (2, "1", "10", "MUG", 3, "2024-5-4", 9.0, "7", None),
        (3, "1", "11", "CUP", 1, "2024-5-4", 1.0, "7", None),
        (4, "1", "10", "MUG", 2, "MAY  3, 2024 12:05 am", 1.5, "7", None),
        (5, "2", "12", "DOLL", 1, "25.06.2024T4:10:30PM", 4.0, "8", None),
        (6, "3", "12", "DOLL", 1, "30 Feb 2024", 4.0, "8", None),
        (7, "3", "12", "DOLL", 1, "3/5-2024", 4.0, "8", None),
        (8, "C4", "12", "DOLL", 1, "3 May 2024", 4.0, "8", None),
    ]
    may = datetime(2024, 5, 3, 0, 5)
    june = datetime(2024, 6, 25, 16, 10, 30)
    expected = [
        ("1", "10", 5, 1.5, may),
        ("1", "11", 1, 1.0, may),
        ("2", "12", 1, 4.0, june),
    ]
    for _ in range(2):
        assert_rows(
            release_quarantined_lines(
                spark, make_store(manual_invoice_lines=rows), str(tmp_path)
            ),
            expected,
        )
    store = Store(spark, tmp_path)
    assert store.version == 2
    left = [(4, "duplicate"), (6, "bad_date"), (7, "bad_date"), (8, "cancelled")]
    assert_rows(store.table(QUARANTINE).select("line_no", "reason"), left)
    assert list(
        validate_sales({table: store.table(table) for table in SALES_KEYS}).values()
    ) == [2, 3, 2, 3]


def test_a_release_does_not_undo_a_later_correction(spark, tmp_path):
    store = Store(spark, tmp_path)
    load_rows(
        create_export_df(
            spark, [(1, "1", "10", "MUG", 2, "3 May 2024", 1.0, "7", None)]
        ),
        store,
        quarantine=True,
    )
    merge_rows(
        create_export_df(
            spark, [(1, "1", "11", "CUP", 1, "4 May 2024", 1.0, "7", None)]
        ),
        store,
        free_form_dates=True,
    )
    assert release_rows(store) == 0
    assert_rows(store.table("transaction_items").select("product_id"), [["11"]])


def test_a_refresh_that_keeps_being_stopped_applies_its_export_once(
    spark, stores, monkeypatch
):
    source, store = stores["small"], copy_store(spark, stores["small"])
    raw = store.table("invoice_lines")
    n_runs = store.table("mining_runs").count()

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for step in ("run_segmentation", "export_dashboard_data"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(refreshing, step, stop)
            refresh(raw, store.reopened())
    (status,) = refresh_store(spark, source, str(store.location)).collect()

    (expected,) = sql_rows(
        source,
        f"""
        WITH RECURSIVE merged AS ({UPSERT_TRANSACTION_ITEMS_SQL}), headers AS ({UPSERT_TRANSACTION_HEADERS_SQL}),
        {mining_ctes("SELECT 0, transaction_id, product_id FROM merged", "0.015")}
        SELECT (SELECT count(*) FROM headers), count(*), sum(line_total),
               (SELECT count(*) FROM rules WHERE 4 * n >= n_left),
               (SELECT count(customer_id) FROM headers SEMI JOIN merged USING (transaction_id))
        FROM merged
        """,
    )
    assert_rows(
        [(status.n_transactions, status.n_items, status.revenue, status.n_rules)],
        [expected[:4]],
    )
    assert (
        0.045 <= status.n_flagged / expected[4] <= 0.055 and status.n_runs == n_runs + 3
    )

    store = store.reopened()
    listed = store.table(QUARANTINE).select(
        "line_no", "reason", "duplicate_of", "invoice_no", "stock_code"
    )
    assert_matches_sql(listed, source, QUARANTINE_INVOICE_LINES_SQL)
    counts = {
        name: count
        for name, count in store.document(REPORT_FILE)["counts"].items()
        if isinstance(count, int)
    }
    assert [tuple(counts.values())] == sql_rows(
        source, f"SELECT {', '.join(counts)} FROM ({CLEANING_REPORT_SQL})"
    )
    published = Store(spark, store.location / "dashboard").table("counts.json").first()
    assert (
        published.association_run
        == store.document(SUMMARY_FILE)["association"]["run_id"]
    )
    assert published.n_rules == status.n_rules
    assert (
        not refresh(raw, store.reopened()) and store.reopened().version == store.version
    )


def test_jobs_that_run_again_into_one_output_read_the_source_as_it_is_now(
    spark, make_store, tmp_path
):
    def tables(products, customers):
        return {
            "transaction_headers": [
                (name, name, datetime(2024, 1, day))
                for day, name in enumerate(customers, 1)
            ],
            "transaction_items": [
                (name, product, 1, 1.0) for name in customers for product in products
            ],
            "mining_runs": [(products, "association", OLD, "{}")],
        }

    # Each job, a column of its result, and the values that only the changed source can give.
    jobs = [
        (mine_association_rules, "antecedent", {"X", "Y", "Z", "X, Y", "X, Z", "Y, Z"}),
        (append_mining_runs, "if(is_latest, n_rules, 12)", {12}),
        (segment_customers, "customer_id", set("uvwxy")),
        (choose_segment_count, "n_customers", {5}),
        (detect_outlier_transactions, "transaction_id", set("uvwxy")),
        (evaluation_summary, "association_run", {"XYZ"}),
    ]

    def check(job, column, expected, source):
        output = tmp_path / job.__name__
        job(spark, source, str(output))
        earlier = {
            name: set(Store(spark, output).table(name).collect())
            for name in RESULT_KEYS
        }
        write_tables(Path(source), tables("XYZ", "uvwxy"))
        assert {
            value
            for (value,) in job(spark, source, str(output)).selectExpr(column).collect()
        } == expected
        assert all(
            rows <= set(Store(spark, output).table(name).collect())
            for name, rows in earlier.items()
        )

    cases = [(*job, make_store(**tables("AB", "abcd"))) for job in jobs]
    run_concurrently(spark, [lambda case=case: check(*case) for case in cases])
