"""A small synthetic retail dataset covering edge cases: nulls, ties, duplicates and unusual ids."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from itertools import combinations

# Ids that differ in case or leading zeros, need quoting, or sort differently by code point and by UTF-16 code unit.
PRODUCT_IDS = [
    "001",
    "01",
    "1",
    "1a",
    "1A",
    'q"x',
    "b\\s",
    "[z]",
    "é",
    "Ａ",
    "\U0001f600",
    "tea7",
    "gone",
]
CUSTOMER_IDS = ["7", "07", "c", "C", "", "ü", *(f"c{i}" for i in range(24))]
COUNTRIES = ["Averland", "Averland", "averland", "Norvessa", None]
DESCRIPTIONS = [
    "TEA SET",
    "steam  jam",
    ' 9" Mug, large ',
    "LUNCH  BAG",
    "CRÈME \U0001f370 " * 9,
    "a\\",
    "x" * 3000 + "toy",
]
DATE_TEXTS = [
    "3/10/2024 2:30",
    "03/10/2024 02:30:00",
    "2024-3-1",
    "2024-02-29T23:59",
    "2024-11-03 1:30:15",
    "12/31/2024 23:59:59",
]
BAD_DATE_TEXTS = [
    "2/30/2024 9:00",
    "2024-06-11 24:00",
    "3/1/2024",
    "3/1/2024T9:00",
    "3 May 2024 9:05",
    "2024",
    None,
]
# In New York, the first timestamp falls in a daylight saving gap and the second is ambiguous.
TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 10, 1),
    datetime(2024, 1, 1),
]
TIMES += [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 9, 30, 23, 59, 59),
    datetime(2023, 12, 1),
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    export_rows = _generate_export_rows(rng, 700)
    return {
        "invoice_lines": [(3 * i, *row) for i, row in enumerate(export_rows)],
        "manual_invoice_lines": [(i, *row) for i, row in enumerate(export_rows)],
        "csv_lines": _generate_csv_lines(rng),
        **_generate_sales_tables(rng),
        **_generate_association_runs(rng),
        **_generate_other_runs(rng),
    }


def _generate_export_rows(rng: random.Random, n_rows: int) -> list[tuple]:
    def add_noise(text: str | None) -> str | None:
        if text is None or rng.random() < 0.04:
            return rng.choice([None, "", " ", "nan", "\tNone"])
        return (
            rng.choice(["", "", "", " ", "\xa0", "\t "])
            + text
            + rng.choice(["", "", "", " ", "　"])
        )

    base_rows = [
        (
            rng.choice(
                [
                    "t1",
                    "t2",
                    "t3",
                    "T3",
                    "C4",
                    "c4",
                    "A5",
                    *(f"n{i}" for i in range(12)),
                ]
            ),
            rng.choice([*PRODUCT_IDS, "new", "post", "m1", "Gift_5"]),
            rng.choice([*DESCRIPTIONS, "NONE", None]),
            rng.choice([1, 1, 2, 3, 2**31 - 1, None, 0, -2, -(2**31)]),
            rng.choice(DATE_TEXTS * 5 + BAD_DATE_TEXTS),
            rng.choice([0.1, 0.2, 2.5, 7.25, 19.0, None, None, 0.0, -1.0]),
            rng.choice(["7", "07", "c1", "c2", "fresh", "NaN"]),
            rng.choice(COUNTRIES),
        )
        for _ in range(n_rows * 2 // 3)
    ]
    rows = [rng.choice(base_rows) for _ in range(n_rows)]
    return [
        tuple(
            value if col_idx in (3, 5) else add_noise(value)
            for col_idx, value in enumerate(row)
        )
        for row in rows
    ]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(_generate_export_rows(rng, 300))
    lines = buffer.getvalue().split("\n") + [
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
        'n1,1,"unclosed,1,2024-3-1,2.5,7,Averland',
        "n1,1,too,many,1,2024-3-1,2.5,7,Averland",
        "n1,1,trailing comma,1,2024-3-1,2.5,7,Averland,",
        "n1,1,few,1",
        '#9,1,"",+1,2024-3-1,.5,7',
        'n9,"1",quoted,"2",2024-3-1,"5.",7,""""',
        ",,,,,,,",
        " ",
        *(
            f"n1,1,x,{quantity},2024-3-1,2.5,7,Averland"
            for quantity in ("two", "1.0", " 1", "2147483648")
        ),
        *(
            f"n1,1,x,1,2024-3-1,{price},7,Averland"
            for price in ("free", "1e3", "NaN", '"2,5"', ".", "2d")
        ),
    ]
    rng.shuffle(lines)
    # File names sort in the opposite order to line numbers.
    return [(2 * i, f"branch{9 - i // 50}.csv", line) for i, line in enumerate(lines)]


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_timestamp() -> datetime:
        return rng.choice(TIMES) + timedelta(
            hours=rng.choice([0, 0, 0, 23, 24, 47, 500])
        )

    items = [
        (
            f"t{i}",
            product_id,
            rng.choice([0, 1, 1, 2, 5, 900, -3]),
            rng.choice([0.25, 1.5, 2.0, 80.0, 0.0]),
        )
        for i in range(3, 200)
        for product_idx, product_id in enumerate(PRODUCT_IDS)
        if rng.random() < (0.9 if i % 70 == 0 else 0.6 / (1 + product_idx % 7))
    ]
    categories = ["Kitchen", "Kitchen", "kitchen", "Home", None]
    return {
        "customers": [
            (
                c,
                rng.choice(COUNTRIES),
                rng.choice([random_timestamp(), None]),
                random_timestamp(),
            )
            for c in CUSTOMER_IDS[1:20]
        ],
        "products": [
            *(
                (p, DESCRIPTIONS[n % 7], categories[n % 5], [2.0, None][n % 2])
                for n, p in enumerate(PRODUCT_IDS[:-1])
            ),
            ("unsold", "", "Toys", 1.0),
        ],
        "transaction_headers": [
            (
                f"t{i}",
                rng.choice([*CUSTOMER_IDS, *["7"] * 12, None]),
                random_timestamp(),
                rng.choice(COUNTRIES),
            )
            for i in range(190)
        ],
        "transaction_items": items,
    }


def _generate_association_runs(rng: random.Random) -> dict[str, list[tuple]]:
    def to_json(ids: tuple[str, ...]) -> str:
        return json.dumps(sorted(ids), ensure_ascii=False)

    candidate_itemsets = [
        ids
        for size in (1, 2, 3)
        for ids in combinations([*PRODUCT_IDS[::2], "01", "never sold"], size)
    ]
    candidate_rules = [
        (lhs, rhs)
        for lhs in candidate_itemsets[:45]
        for rhs in candidate_itemsets[:45]
        if not set(lhs) & set(rhs)
    ]
    rules = [
        (
            run_id,
            to_json(lhs),
            to_json(rhs),
            0.1,
            rng.choice([0.2, 0.25, 1.0, 1.5]),
            rng.choice([0.0, 1.5, 3.0]),
            *extra_metrics,
        )
        for run_id in ("a1", "a3", "a4", "orphan", "k1")
        for lhs, rhs in rng.sample(candidate_rules[:300], 60)
        for extra_metrics in [rng.choice([(None, None), (0.01, 0.0)])]
    ]
    itemsets = [
        (run_id, to_json(ids), len(ids), rng.choice([0.02, 0.5]))
        for run_id in ("a3", "a4")
        for ids in rng.sample(candidate_itemsets[:60], 9)
    ]
    return {"past_rules": rules, "past_itemsets": itemsets}


def _generate_other_runs(rng: random.Random) -> dict[str, list[tuple]]:
    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 2, 1)
    reasons = [None, "", "{}", '{"hour": -2.5}', '{"total_value": 3, "n_items": 2.01}']
    return {
        "mining_runs": [
            ("a1", "association", earlier_ts, '{"min_support": 0.01}', None),
            ("a2", "association", earlier_ts, "{}", ""),
            ("a3", "association", later_ts, '{"min_support": 1}', "ties with a4"),
            (
                "a4",
                "association",
                later_ts,
                '{"min_support": 0.02, "metric": "lift"}',
                None,
            ),
            ("k1", "clustering", earlier_ts, '{"k": 1}', None),
            ("K2", "clustering", later_ts, '{"k": 2}', None),
            ("k2", "clustering", later_ts, '{"k": 3}', None),
            ("o1", "outlier", earlier_ts, '{"contamination": 0.1}', None),
            ("o2", "outlier", later_ts, '{"contamination": null}', None),
            ("x", "forecast", later_ts, "{}", None),
        ],
        "past_centroids": [
            ("k2", 5, "[0.5, -1, 0]"),
            ("k2", -1, "[0.5, -1, 0]"),
            ("k2", 2**40, "[-1, 1, 0.5]"),
            ("k2", 9, "[50, 50, 50]"),
            ("k2", 0, None),
            ("K2", 0, "[0, 0, 0]"),
        ],
        "past_assignments": [
            (run_id, customer_id, rng.choice(labels), rng.choice([None, 0.5, 0.5, 1.0]))
            + tuple(
                rng.choice([None, -1.0, *(rng.uniform(0, upper) for _ in range(12))])
                for upper in (90, 30, 2500)
            )
            for run_id, labels in (
                ("k1", [0]),
                ("K2", [0, 1]),
                ("k2", [-1, 5, 2**40]),
                ("orphan", [0, 1]),
            )
            for customer_id in rng.sample([*CUSTOMER_IDS, "stranger"], 26)
        ]
        + [("k2", "alone", 77, None, None, None, None)],
        "past_outliers": [
            (
                run_id,
                f"t{i}",
                rng.randrange(-9, 30) / 100,
                rng.choice([0, 0, 0, 1]),
                rng.choice(reasons),
            )
            for run_id in ("o1", "o2")
            for i in rng.sample(range(205), 161)
        ]
        + [("orphan", "t1", 0.5, 2, None)],
    }
