"""Query tests against a small synthetic store with manually calculated expected results."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_rows
from tillscope.catalog import find_queries

# The first two sales are on the same Saturday morning. The last has no customer ID and is 47 hours after the third.
SAT = datetime(2023, 11, 4, 10)
MON = datetime(2023, 12, 4, 13)
WED = datetime(2023, 12, 6, 12)
UNSOLD = datetime(2023, 12, 20)
NOV = date(2023, 11, 1)
DEC = date(2023, 12, 1)
JAN, MAR = (
    [None, *(datetime(2024, month, day) for day in range(1, 7))] for month in (1, 3)
)
A = '["A"]'
B = '["B"]'
C = '["C"]'
AB = '["A", "B"]'
BD = '["B", "D"]'

TABLES = {
    "products": [
        ("A", "MUG", "Kitchen", 2.0),
        ("B", "DOLL", "Toys", 5.0),
        ("C", "CARD", None, 1.0),
    ],
    "customers": [("c1", "Averland"), ("c2", "Norvessa")],
    "transaction_headers": [
        ("t1", "c1", SAT, "Averland"),
        ("t2", "c1", SAT, "Averland"),
        ("t3", "c2", MON, "Norvessa"),
        ("t4", None, WED, "Averland"),
        ("t5", "c3", UNSOLD, None),
    ],
    "transaction_items": [
        ("t1", "A", 1, 2.0),
        ("t1", "B", 2, 5.0),
        ("t2", "A", 3, 2.0),
        ("t2", "B", 1, 5.0),
        ("t3", "C", 4, 1.0),
        ("t4", "A", 1, 2.0),
        ("t6", "D", 0, 3.0),
    ],
    "mining_runs": [
        ("a1", "association", JAN[1], '{"min_support": 0.1}'),
        ("a2", "association", JAN[2], '{"min_support": 0.2}'),
        ("k1", "clustering", JAN[3], "{}"),
        ("k2", "clustering", JAN[4], '{"k": 2}'),
        ("o1", "outlier", JAN[5], "{}"),
        ("o2", "outlier", JAN[5], '{"contamination": 0.5}'),
    ],
    "past_itemsets": [("a2", A, 1, 0.5), ("a2", AB, 2, 0.25)],
    "past_rules": [
        ("a1", A, B, 0.2, 0.4, 1.5),
        ("a1", C, A, 0.1, 0.3, 1.0),
        ("a2", A, B, 0.25, 0.5, 2.0, 0.125, 1.5),
        ("a2", A, BD, 0.1, 0.3, 4.0, 0.075, 1.25),
        ("a2", B, A, 0.25, 1.0, 1.25, 0.125, 0.0),
    ],
    "past_centroids": [("k2", 0, "[1, 0, 1]"), ("k2", 1, "[-1, 0, 0]")],
    "past_assignments": [
        ("k1", "c1", 0, 0.5, 10.0, 20.0, 1500.0),
        ("k1", "c2", 0, 0.5, 30.0, 20.0, 1500.0),
        ("k2", "c1", 0, 0.125, 90.0, 2.0, 1500.0),
        ("k2", "c2", 1, 2.675, 2.5, 5.0, 500.0),
        ("k2", "c9", 1, None, 17.5, 7.0, None),
    ],
    "past_outliers": [
        ("o1", "t1", 0.1, 0),
        ("o1", "t2", -0.1, 1),
        ("o2", "t1", -0.2, 1, '{"hour": -2.5, "total_value": 3.0}'),
        ("o2", "t2", 0.1, 0, '{"hour": -3.5}'),
        ("o2", "t5", -0.1, 1, "{}"),
        ("o2", "t6", 0.3, 0, None),
    ],
    "invoice_lines": [
        (1, "t1", "A", "MUG", 4, "2024-3-1", 2.0, "c1", "Averland"),
        (2, "t1", "A", "BIG MUG", 6, "2024-3-1", 2.0, "c1", "Averland"),
        (3, "9", "B", None, 1, "2024-3-5", None, "c1", "Norvessa"),
        (4, "C1", "A", "MUG", -2, "2024-3-6", 2.0, "c2", None),
        (5, "C1", "B", "DOLL", -1, "2024-3-6", 5.0, "c2", None),
    ],
}

DAYS = [(SAT.date(), 23.0, 2, 4), (MON.date(), 4.0, 1, 1), (WED.date(), 2.0, 1, 1)]
# When two of three values are equal, this is their absolute z-score; the third value's is twice as large.
PAIR = math.sqrt(0.5)
# The first three baskets total 12, 11 and 4, averaging 6, 5.5 and 4 per line.
VALUE, PER_LINE = math.sqrt(38 / 3), math.sqrt(26)

ARGUMENTS = {
    "mine_frequent_itemsets": {"min_support": 0.4},
    "sweep_rule_thresholds": {
        "supports_permille": (400, 500),
        "confidences_pct": (60, 70),
    },
    "mine_rules_per_segment": {"min_baskets": 2},
    "mine_rules_per_month": {"min_baskets": 2},
    "mine_return_rules": {"min_baskets": 1},
    "product_bundle_groups": {"min_baskets": 2},
    "rule_graph_filtered": {"count": 1},
    "newest_line_items": {"count": 3},
    "outlier_score_histogram": {"bins": 2},
    "reflag_past_outliers": {"contamination": 0.25},
    "search_line_items": {"text": "aRd", "category": None},
}


def test_reports_duplicate_result_keys_even_when_values_differ(spark, make_store):
    rules = [("a", A, B, 0.1), ("a", A, B, 0.2), ("a", B, A, 0.1), ("b", A, B, 0.1)]
    report_df = find_queries()["check_stored_result_keys"](
        spark, make_store(past_rules=rules)
    )
    assert_rows(
        report_df,
        [("past_rules", "a", 3, 2, 1, False), ("past_rules", "b", 1, 1, 0, True)],
    )
