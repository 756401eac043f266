"""Tests for column expressions: text cleaning, dates, categories, itemset serialization and exact thresholds."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillscope.functions.dates import (
    any_format_date,
    fixed_format_date,
    parse_free_form_date,
    format_to_minute,
    full_days_between,
)
from tillscope.functions.itemsets import parse_ids, serialize_ids
from tillscope.functions.products import is_charge, product_label
from tillscope.functions.ratios import ratio_meets_threshold
from tillscope.functions.text import WHITE_SPACE, clean_text
from tillscope.operators.normalising import with_category
from tillscope.sources.scratch import create_local_dataframe

X = "x"


def evaluate_column(spark, values, column, data_type="string"):
    return [
        row[0]
        for row in create_local_dataframe(
            spark, [[value] for value in values], f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


def test_whitespace_matches_unicode_definition():
    python_whitespace = {chr(code) for code in range(0x3001) if chr(code).isspace()}
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(WHITE_SPACE + "a~!é\x00\x7f\U0001f600", max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_clean_text_strips_only_whitespace(spark, texts):
    assert evaluate_column(spark, texts, clean_text(X)) == [
        text.strip(WHITE_SPACE) or None for text in texts
    ]


def test_null_markers_are_case_sensitive(spark):
    texts = ["nan", " None\xa0", "", None, "NaN", "NONE", "nano"]
    assert evaluate_column(spark, texts, clean_text(X)) == [
        None,
        None,
        None,
        None,
        "NaN",
        "NONE",
        "nano",
    ]


def test_parses_fixed_format_dates(spark):
    expected = {
        "12/01/2010 09:14": datetime(2010, 12, 1, 9, 14),
        "12/1/2010 8:26:07": datetime(2010, 12, 1, 8, 26, 7),
        "2010-12-01 08:26": datetime(2010, 12, 1, 8, 26),
        "2010-2-1T8:26:59": datetime(2010, 2, 1, 8, 26, 59),
        "2010-2-1 8:6:5": datetime(2010, 2, 1, 8, 6, 5),
        "2024-02-29": datetime(2024, 2, 29),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid_dates = [
        "2025-02-29",
        "13/1/2024 9:00",
        "2024-1-1 24:00",
        "2024-1-1 9:60",
        "2024-1-1 9:00:60",
        "0000-01-01",
    ]
    unsupported_formats = [
        "12/1/2010",
        "2010",
        "2010-12",
        "1/1/24 9:00",
        "2010-12-01 8",
        "2010-12-01 08:26Z",
        "junk",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates + unsupported_formats)
    assert evaluate_column(spark, expected, fixed_format_date(F.col(X))) == list(
        expected.values()
    )


def test_parses_free_form_dates(spark):
    expected = {
        "3 May 2024 9:05": datetime(2024, 5, 3, 9, 5),
        "21st SEPTEMBER 2024": datetime(2024, 9, 21),
        "03-Jul-2024 15:30:10": datetime(2024, 7, 3, 15, 30, 10),
        "Friday, May 3, 2024 at 9:05 pm": datetime(2024, 5, 3, 21, 5),
        "Sept. 3 2024 12am": datetime(2024, 9, 3),
        "2024/06/03 18:30": datetime(2024, 6, 3, 18, 30),
        "2024-06-03T18:30:01.250Z": datetime(2024, 6, 3, 18, 30, 1),
        "4/5/2024": datetime(2024, 4, 5),
        "25.12.2024 12:15 PM": datetime(2024, 12, 25, 12, 15),
        "20240603": datetime(2024, 6, 3),
    }
    unparseable = [
        "30 Feb 2024",
        "02/30/2024 10:15",
        "00/00/0000 00:00",
        "2024-06-11 25:61",
        "3 Mayhem 2024",
        "pending",
    ]
    expected |= dict.fromkeys([*unparseable, "3 May 2024 13:00 pm", "########", None])
    assert evaluate_column(
        spark, expected, parse_free_form_date(F.col(X)).date
    ) == list(expected.values())


def test_parses_month_names_and_missing_times_without_failed_casts(
    spark, setting, monkeypatch
):
    # Spark creates an exception for every failed cast, even when it returns null. Let those exceptions propagate.
    setting("spark.sql.ansi.enabled", "true")
    monkeypatch.setattr(type(F.col(X)), "try_cast", type(F.col(X)).cast)
    dates = evaluate_column(
        spark,
        ["25 May 2024", "May 25, 2024 12 am", "25.5.2024"],
        parse_free_form_date(F.col(X)).date,
    )
    assert dates == [datetime(2024, 5, 25)] * 3


def test_fixed_formats_take_precedence_over_free_form_dates(spark):
    dates = evaluate_column(
        spark, ["1/2/2024 9:00", "2 Jan 2024 9:00"], any_format_date(F.col(X))
    )
    assert dates == [datetime(2024, 1, 2, 9)] * 2


def test_day_difference_and_minute_format_ignore_daylight_saving_time(spark):
    times = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 13, 1, 59),
        datetime(2023, 3, 13, 2),
    ]
    start = F.lit("2023-03-11 02:00").cast("timestamp_ntz")
    assert evaluate_column(
        spark, times, full_days_between(start, F.col(X)), "timestamp_ntz"
    ) == [1, 1, 2]
    assert (
        evaluate_column(spark, times, format_to_minute(F.col(X)), "timestamp_ntz")[0]
        == "2023-03-12 02:30"
    )


def test_assigns_first_matching_category(spark):
    expected = {
        "CAKE STAND VICTORIAN": "Home",
        "SUGAR JAM BOWL": "Home",
        "COFFEE MUG LARGE": "Kitchen",
        "JUMBO BAG WOODLAND": "Toys",
        "JUMBO  BAG": "Bags",
        "FELTCRAFT KIT": "Stationery",
        "x" * 5000 + " Biscuit": "Food",
        "TÉA": "Misc",
        None: "Misc",
    }
    df = create_local_dataframe(
        spark, [[text] for text in expected], "description string"
    )
    assert dict(with_category(df).collect()) == expected


def test_is_charge_matches_case_insensitive_prefix(spark):
    codes = ["post", "M", "MUG01", "gift_25", "85123A", "1M"]
    assert evaluate_column(spark, codes, is_charge(F.col(X))) == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_product_label_truncates_by_code_points(spark):
    labels = evaluate_column(
        spark, ["\U0001f370" * 40, None], product_label(F.lit("7"), F.col(X))
    )
    assert labels == ["7 · " + "\U0001f370" * 36, "7"]


def test_itemset_serialization_is_canonical_and_round_trips(spark):
    itemsets = [["1"], ["a", "b"], ['q"x', "b\\s", "[z]", '", "', "é", ""]]
    assert evaluate_column(spark, itemsets, serialize_ids(X), "array<string>") == [
        json.dumps(ids, ensure_ascii=False) for ids in itemsets
    ]
    assert (
        evaluate_column(spark, itemsets, parse_ids(serialize_ids(X)), "array<string>")
        == itemsets
    )


@pytest.mark.parametrize(
    ("count", "total", "threshold"), [(7, 100, 0.07), (3 * 10**17, 10**18, 0.3)]
)
def test_thresholds_are_exact_and_inclusive(spark, count, total, threshold):
    assert evaluate_column(
        spark,
        [count - 1, count],
        ratio_meets_threshold(X, str(total), threshold),
        "long",
    ) == [False, True]
