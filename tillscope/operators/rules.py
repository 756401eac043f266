"""Association rules from frequent itemsets. Unlike in MLlib, both sides of a rule may contain multiple items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.ratios import product, ratio_meets_threshold
from tillscope.operators.containment import SetIndex

_OBSERVED = product("n_baskets", "all_baskets")
_EXPECTED = product("n_antecedent", "n_consequent")
# Integer (numerator, denominator) expressions for each metric.
METRIC_RATIOS = {
    "support": ("n_baskets", "all_baskets"),
    "confidence": ("n_baskets", "n_antecedent"),
    "lift": (_OBSERVED, _EXPECTED),
    "leverage": (f"{_OBSERVED} - {_EXPECTED}", product("all_baskets", "all_baskets")),
    "conviction": (
        product("all_baskets - n_consequent", "n_antecedent"),
        product("n_antecedent - n_baskets", "all_baskets"),
    ),
}
METRICS = tuple(METRIC_RATIOS)


def validate_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose one of {', '.join(METRICS)}"
        )


def association_rules(
    itemsets: DataFrame, metric: str, threshold: float, by: str | None = None
) -> DataFrame:
    """Return every split of an itemset into ``antecedent`` and ``consequent`` whose ``metric`` meets ``threshold``.

    ``itemsets`` is the output of ``frequent_itemsets``. The result includes all five metrics and their underlying
    counts. A rule with 100% confidence has infinite conviction, which passes any threshold and is reported as 0.
    """
    validate_metric(metric)
    group_cols = [by] if by else []
    # Each bitmask, excluding all zeros and all ones, selects the items of one antecedent.
    bitmasks = F.explode(F.expr("sequence(1L, shiftleft(1L, size(items)) - 2)"))
    rules = itemsets.filter(F.size("items") > 1).withColumn("picks", bitmasks)
    for side, bit in (("antecedent", 1), ("consequent", 0)):
        counts = itemsets.select(
            *group_cols,
            F.col("items").alias(side),
            F.col("n_baskets").alias(f"n_{side}"),
        )
        side_items = F.expr(
            f"filter(items, (item, place) -> getbit(picks, place) = {bit})"
        )
        rules = rules.withColumn(side, side_items).join(counts, [*group_cols, side])

    metrics = {
        name: F.expr(
            f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"
        )
        for name, (numerator, denominator) in METRIC_RATIOS.items()
    }
    return (
        rules.filter(ratio_meets_threshold(*METRIC_RATIOS[metric], threshold))
        .withColumns(metrics)
        .drop("items", "picks")
    )


def evaluate_rules(
    rules: DataFrame, lines: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """Evaluate ``rules`` on the baskets in ``lines``; ``still_holds`` flags those that meet both thresholds.

    ``rules`` has sorted array columns ``left`` and ``right``. Its other columns identify a rule and are preserved.
    """
    id_cols = rules.drop("left", "right").columns
    itemset_cols = {"n_antecedent": F.col("left"), "n_consequent": F.col("right")}
    itemset_cols["n_both"] = F.sort_array(F.array_union("left", "right"))
    rule_itemsets = rules.withColumns(itemset_cols).unpivot(
        id_cols, list(itemset_cols), "role", "items"
    )
    index = SetIndex(rule_itemsets)
    counts = (
        rule_itemsets.join(index.counts(index.baskets(lines)), "items", "left")
        .groupBy(*id_cols)
        .agg(
            *(
                F.max(F.when(F.col("role") == name, F.col("n_baskets"))).alias(name)
                for name in itemset_cols
            )
        )
        .fillna(0, list(itemset_cols))
        .withColumn(
            "all_baskets", lines.agg(F.count_distinct("transaction_id")).scalar()
        )
    )
    confidence = F.try_divide("n_both", "n_antecedent")
    meets_thresholds = ratio_meets_threshold(
        "n_both", "all_baskets", min_support
    ) & ratio_meets_threshold("n_both", "n_antecedent", min_confidence)
    return counts.select(
        *id_cols,
        "n_antecedent",
        "n_both",
        F.try_divide("n_both", "all_baskets").alias("support"),
        confidence.alias("confidence"),
        F.try_divide(confidence, F.try_divide("n_consequent", "all_baskets")).alias(
            "lift"
        ),
        ((F.col("n_both") > 0) & meets_thresholds).alias("still_holds"),
    )
