"""Tests for columns that are evaluated once per row."""

from pyspark.sql import functions as F

from tillscope.operators.layout import evaluate_once


def test_evaluate_once_preserves_special_column_names_and_replaces_matching_column(
    spark,
):
    df = (
        spark.range(1)
        .select("id", F.lit(1), F.lit(2), F.lit(3))
        .toDF("id", "page.url", "back`tick", "Total")
    )
    (row,) = evaluate_once(df, total=F.col("id") + 7).filter("total = 7").collect()
    assert row.asDict() == {"id": 0, "page.url": 1, "back`tick": 2, "total": 7}
