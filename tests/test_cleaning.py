"""Tests for the cleaning rules, individually and combined, and for CSV parsing."""

import csv
import io
import random
from datetime import datetime

import pytest

from tests.support import assert_rows
from tillscope.jobs.cleaning import (
    REPORT_FILE,
    build_products,
    cleaning_report,
    parse_csv_export,
    quarantine_invoice_lines,
)
from tillscope.plans.raw_exports import clean_invoice_lines, recover_free_form_dates
from tillscope.sources import csv_export
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Store

DATE = "12/01/2010 09:14"
TIME = datetime(2010, 12, 1, 9, 14)
# Deliberately dirty export rows, each paired with its expected rejection reason (None if accepted).
ROWS = [
    (None, ("1", "85048", None, 2, DATE, None, "10001", "nan")),
    ("duplicate", (" 1", "85048\xa0", "", 2, DATE, None, "10001", None)),
    (None, ("1", "85048", " PINK CUP ", 3, "2010-12-02", 2.95, "10002", "Averland")),
    ("cancelled", ("C2", "21001", "MUG", 1, "junk", 1.0, None, "Averland")),
    ("duplicate", ("C2", "21001", "MUG", 1, "junk", 1.0, "None", "Averland")),
    (None, ("c3", "21001", "NONE", None, DATE, 8.5, "10001", "Averland")),
    ("no_customer", ("4", "POST", "MUG", 1, DATE, 1.0, "nan", "Averland")),
    ("non_product", ("4", "mug01", "MUG", 0, DATE, 1.0, "10001", "Averland")),
    ("bad_qty_price", ("4", "21001", "MUG", 0, "junk", 1.0, "10001", "Averland")),
    ("bad_qty_price", ("4", "21001", "MUG", None, DATE, 0.0, "10001", "Averland")),
    ("bad_date", ("4", "21001", "MUG", 1, "3 May 2024 9:05", 1.0, "10001", "Averland")),
    ("no_key", ("4", None, "MUG", 1, DATE, 1.0, "10001", "Averland")),
]


@pytest.fixture
def export(make_store):
    return make_store(
        invoice_lines=[
            (line_no, *row) for line_no, (_, row) in reversed(list(enumerate(ROWS, 1)))
        ]
    )


def test_merges_rows_by_line_number_regardless_of_input_order(spark, export):
    assert_rows(
        clean_invoice_lines(spark, export),
        [
            ("1", "85048", "PINK CUP", 5, TIME, 2.95, "10001", "Averland"),
            ("c3", "21001", "NONE", 0, TIME, 8.5, "10001", "Averland"),
        ],
    )


def test_quarantine_records_first_failed_rule_and_accounts_for_all_rows(
    spark, export, tmp_path
):
    quarantine_invoice_lines(spark, export, str(tmp_path))
    store = Store(spark, tmp_path)
    rejected = {row.line_no: row for row in store.table("rejected_lines").collect()}
    expected = {line_no: entry for line_no, entry in enumerate(ROWS, 1) if entry[0]}
    assert {
        line_no: (row.reason, tuple(row.original)) for line_no, row in rejected.items()
    } == expected
    assert {
        line_no: row.duplicate_of
        for line_no, row in rejected.items()
        if row.duplicate_of
    } == {2: 1, 5: 4}
    assert_rows(store.table("accepted_lines").select("line_no"), [[1], [3], [6]])


def test_cleaning_report_counts_reconcile_and_are_saved(spark, export, tmp_path):
    (counts,) = cleaning_report(spark, export, str(tmp_path)).collect()
    assert counts == (12, 2, 1, 1, 1, 2, 1, 2, 2, 1, 2, 2, TIME, TIME)
    report = Store(spark, tmp_path).document(REPORT_FILE)
    assert report["counts"]["date_min"] == "2010-12-01 09:14:00"
    assert len(report["cleaning_decisions"]) == 7 and report["cleaning_decisions"][
        0
    ].startswith("Dropped 2 rows")


def test_build_products_assigns_categories_and_overwrites_table(
    spark, stores, export, tmp_path
):
    for source in (stores["awkward"], export):
        build_products(spark, source, str(tmp_path))
    products_df = Store(spark, tmp_path).table("products")
    assert_rows(
        products_df,
        [("85048", "PINK CUP", "Home", 2.95), ("21001", "NONE", "Misc", 8.5)],
    )


def test_date_recovery_releases_only_otherwise_valid_rows_from_quarantine(
    spark, export
):
    recovered_df = recover_free_form_dates(spark, export)
    assert_rows(
        recovered_df.select(
            "line_no",
            "recovered_date",
            "layout",
            "leaves_quarantine",
            "remaining_reason",
        ),
        [
            (4, None, None, False, "cancelled"),
            (5, None, None, False, "duplicate"),
            (9, None, None, False, "bad_qty_price"),
            (11, datetime(2024, 5, 3, 9, 5), "day month-name year", True, None),
        ],
    )


def test_recovered_dates_match_strptime(spark, stores):
    def parse_date(text):
        for date_format in ("%d %b %Y %H:%M", "%Y/%m/%d %H:%M"):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                continue
        return None

    rows = recover_free_form_dates(spark, stores["medium"]).collect()
    assert [row.recovered_date for row in rows] == [
        parse_date(row.date_text) for row in rows
    ]
    assert {row.leaves_quarantine for row in rows} == {True, False}


def test_csv_fields_round_trip_across_quoting_modes(spark):
    rng = random.Random(3)

    def make_text():
        return "".join(rng.choices('a ,"\\#\t青\U0001f600', k=rng.randrange(6)))

    records = [
        (
            make_text(),
            make_text(),
            make_text(),
            5,
            make_text(),
            -0.5,
            make_text(),
            make_text(),
        )
        for _ in range(3000)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append([buffer.getvalue().removesuffix("\r\n")])
    parsed = (
        csv_export.parse_lines(create_local_dataframe(spark, lines, "line_text string"))
        .drop("line_text")
        .collect()
    )
    assert parsed == [
        ("ok", *(value or None for value in record)) for record in records
    ]


def test_parses_very_long_and_wide_lines_without_truncation(spark):
    lines = [['1,2,"' + 'x"",' * 100_000 + '",3'], ["," * 50_000]]
    long_row, wide_row = csv_export.parse_lines(
        create_local_dataframe(spark, lines, "line_text string")
    ).collect()
    assert (
        long_row.status,
        long_row.description,
        long_row.quantity,
        wide_row.status,
    ) == ("ok", 'x",' * 100_000, 3, "extra_fields")


def test_malformed_lines_retain_location_and_raw_text(spark, make_store, tmp_path):
    source = make_store(csv_lines=[(1, "a.csv", "1,2,x,two"), (2, "a.csv", "1,2,x,2")])
    parse_csv_export(spark, source, str(tmp_path))
    store = Store(spark, tmp_path)
    assert_rows(
        store.table("unreadable_lines"), [("a.csv", 1, "bad_number", "1,2,x,two")]
    )
    assert_rows(
        store.table("invoice_lines"), [(2, "1", "2", "x", 2, None, None, None, None)]
    )


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, setting, tmp_path, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    line_counts = {
        "a b.csv": 300,
        "b.csv": 0,
        "c.csv": 2,
        "d.csv": 900,
        **{f"e{n}.csv": 3 for n in range(9)},
    }
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name}:{line}\r\n" for line in range(1, n_lines + 1))
        )
    expected = [
        (line, f"{name}:{line}")
        for name, n_lines in line_counts.items()
        for line in range(1, n_lines + 1)
    ]
    lines_df = csv_export.read_lines(spark, str(tmp_path)).select(
        "line_no", "line_in_file", "invoice_no"
    )
    assert_rows(
        lines_df, [(line_no, *line) for line_no, line in enumerate(expected, 1)]
    )
