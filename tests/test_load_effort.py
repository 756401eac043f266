"""Tests that a load runs expensive operations only on the rows that need them."""

import pytest

from tests.support import assert_rows
from tillscope.jobs.cleaning import REPORT_FILE
from tillscope.jobs.load import InvalidLoad, load_rows, validate_sales
from tillscope.operators import cleaning, constraints
from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Store


def test_load_groups_only_rows_with_duplicate_keys(spark, tmp_path, reaching):
    line_items = [("10", 2), ("10 ", 2), ("10", 3), ("11", None), ("POST", 1)]
    rows = [
        (line_no, "1", code, "MUG", quantity, "5/3/2024 9:05", 2.0, "7", None)
        for line_no, (code, quantity) in enumerate(line_items)
    ]
    store = Store(spark, tmp_path)
    grouped_line_numbers = reaching(cleaning, "distinct_rows", "line_no")
    load_rows(
        create_local_dataframe(spark, rows, TABLE_SCHEMAS["invoice_lines"]), store
    )
    assert sorted(grouped_line_numbers) == [0, 1, 2]
    assert_rows(
        store.table("transaction_items").select("product_id", "quantity"),
        [("10", 5), ("11", 0)],
    )
    expected = {
        "raw_rows": 5,
        "dupes_removed": 1,
        "junk_stockcode_removed": 1,
        "deduped_pairs": 1,
        "clean_rows": 2,
    }
    assert {
        name: store.document(REPORT_FILE)["counts"][name] for name in expected
    } == expected


def test_validation_compares_full_item_keys_on_hash_collision(spark, monkeypatch):
    def validate_items(product_ids):
        items_df = create_local_dataframe(
            spark,
            [("1", product_id, 1, 1.0) for product_id in product_ids],
            TABLE_SCHEMAS["transaction_items"],
        )
        return validate_sales({"transaction_items": items_df})

    assert validate_items("ABC") == {"transaction_items": 3}
    with pytest.raises(InvalidLoad, match="repeated keys in transaction_items: 1"):
        validate_items("ABBB")
    monkeypatch.setattr(
        constraints.F, "xxhash64", lambda first, second: constraints.F.hash(first)
    )
    assert validate_items("ABC") == {"transaction_items": 3}
