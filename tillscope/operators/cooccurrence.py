"""Exact product co-occurrence counts that avoid a quadratic pair explosion on wide baskets.

Pairs in regular baskets are aggregated map-side, so only partial counts are shuffled. For wide baskets, products are
grouped by the set of wide baskets that contain them, and pairs of groups are counted instead. Two products share as
many wide baskets as their groups do, so a top-N query only needs the lowest few product ids of each group as
candidate partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.ratios import min_count_for_share
from tillscope.operators.joins import lookup, with_group_totals
from tillscope.operators.layout import fixed_partition_count
from tillscope.operators.ranking import top_per_group
from tillscope.sources.scratch import materialize

WIDE_BASKET = 1024

_PAIR_KEY = ["product_id", "partner_id"]


def pair_counts(
    lines: DataFrame,
    min_support: float = 0,
    min_baskets: int = 1,
    top: int | None = None,
    wide_basket: int = WIDE_BASKET,
) -> DataFrame:
    """Count the ordered (``product_id``, ``partner_id``) pairs that meet both ``min_support`` and ``min_baskets``.

    ``n_together``, ``n_product``, ``n_partner`` and ``all_baskets`` are basket counts. ``place`` ranks each product's
    partners by descending count, then by id, and ``top`` limits the number of partners per product.
    ``lines`` must be unique by transaction and product.
    """
    lines = lines.select("transaction_id", "product_id")
    basket_sizes = lines.groupBy("transaction_id").count()
    is_wide = F.col("count") > wide_basket
    all_baskets, n_wide = basket_sizes.agg(F.count("*"), F.count_if(is_wide)).first()
    min_count = max(min_baskets, min_count_for_share(min_support, all_baskets))
    product_counts = materialize(
        lines.groupBy("product_id").count().filter(F.col("count") >= min_count)
    )
    if min_count > 1:
        lines = lookup(
            lines, product_counts, "product_id", "left_semi", spread_by="transaction_id"
        )

    if n_wide:
        wide_ids = materialize(basket_sizes.filter(is_wide))
        regular = lookup(
            lines, wide_ids, "transaction_id", "left_anti", spread_by="product_id"
        )
        wide = lookup(
            lines, wide_ids, "transaction_id", "left_semi", spread_by="product_id"
        )
        pairs = _add_wide_basket_counts(
            materialize(_count_regular_pairs(regular)),
            materialize(wide),
            min_count,
            top,
        )
    else:
        pairs = _count_regular_pairs(lines)
    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("n_together"), "partner_id")
    )
    ranked = pairs.filter(F.col("n_together") >= min_count).withColumn("place", rank)
    ranked = materialize(
        ranked if top is None else ranked.filter(F.col("place") <= top)
    )
    for side, other in (("product", "partner"), ("partner", "product")):
        ranked = lookup(
            ranked,
            product_counts.toDF(f"{side}_id", f"n_{side}"),
            f"{side}_id",
            spread_by=f"{other}_id",
        )
    return ranked.withColumn("all_baskets", F.lit(all_baskets))


def group_by_basket_set(lines: DataFrame) -> DataFrame:
    """Group products that appear in exactly the same baskets.

    Returns each product with its ``n_baskets``, group size (``n_twins``) and the group's lowest id (``twin_id``).
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "transaction_id")).alias(f"digest_{seed}")
        for seed in (0, 1)
    )
    products = materialize(
        lines.groupBy("product_id").agg(F.count("*").alias("n_baskets"), *digests)
    )
    aggs = {"twin_id": F.min("product_id"), "n_twins": F.count("*")}
    grouped = with_group_totals(
        products, ["digest_0", "digest_1"], aggs, spread_by="product_id"
    )
    return materialize(grouped.drop("digest_0", "digest_1"))


def _count_regular_pairs(lines: DataFrame) -> DataFrame:
    """Count each pair once, with the lower product id first, then emit it in both orders."""
    grouped = lines.repartition(
        fixed_partition_count(lines.sparkSession), "transaction_id"
    ).groupBy("transaction_id")
    baskets = grouped.agg(F.sort_array(F.collect_list("product_id")).alias("ids"))
    exploded = baskets.selectExpr("ids", "posexplode(ids) AS (position, product_id)")
    pairs = exploded.selectExpr(
        "product_id", "explode(slice(ids, position + 2, size(ids))) AS partner_id"
    )
    both_orders = "stack(2, product_id, partner_id, partner_id, product_id) AS (product_id, partner_id)"
    return (
        pairs.groupBy(*_PAIR_KEY).count().selectExpr(both_orders, "count AS n_together")
    )


def _add_wide_basket_counts(
    regular_pairs: DataFrame, lines: DataFrame, min_count: int, top: int | None
) -> DataFrame:
    """Merge counts from wide-basket ``lines`` into ``regular_pairs``, adding pairs that qualify on those alone."""
    products = group_by_basket_set(lines).select("product_id", "twin_id")
    partners = products.toDF("partner_id", "other_id")
    group_lines = lookup(
        lines,
        products.filter("product_id = twin_id"),
        "product_id",
        spread_by="transaction_id",
    )
    group_pairs = materialize(
        _count_shared_baskets(
            materialize(group_lines.select("transaction_id", "twin_id"))
        )
    )

    pairs_with_groups = regular_pairs.join(products, "product_id").join(
        partners, "partner_id"
    )
    matched = lookup(
        pairs_with_groups, group_pairs, ["twin_id", "other_id"], spread_by="product_id"
    )
    frequent_pairs = group_pairs.filter(F.col("n_wide") >= min_count)
    if top is None:
        candidates = frequent_pairs.join(partners, "other_id")
    else:
        # Keep one extra candidate, since self-pairs are filtered out below.
        candidates = frequent_pairs.join(
            top_per_group(partners, "other_id", ["partner_id"], top + 1), "other_id"
        )
        candidates = top_per_group(
            candidates, "twin_id", [F.desc("n_wide"), "partner_id"], top + 1
        )
    expanded = lookup(
        products, materialize(candidates), "twin_id", spread_by="product_id"
    ).filter("product_id != partner_id")
    wide_pairs = matched.select(*_PAIR_KEY, "n_wide").union(
        expanded.select(*_PAIR_KEY, "n_wide")
    )
    total = F.expr("nvl(max(n_together), 0) + nvl(max(n_wide), 0) AS n_together")
    return (
        regular_pairs.unionByName(wide_pairs, allowMissingColumns=True)
        .groupBy(*_PAIR_KEY)
        .agg(total)
    )


def _count_shared_baskets(group_lines: DataFrame) -> DataFrame:
    """Count ``n_wide`` per pair of co-occurring groups, salting baskets with many groups to split them across tasks."""
    bucket_count = {"strips": F.ceil(F.count("*") / WIDE_BASKET)}
    sized = with_group_totals(
        group_lines, ["transaction_id"], bucket_count, spread_by="twin_id"
    )
    salted = sized.selectExpr(
        "transaction_id", "pmod(xxhash64(twin_id), strips) AS strip", "twin_id"
    )
    replicated = sized.selectExpr(
        "transaction_id",
        "explode(sequence(0, strips - 1)) AS strip",
        "twin_id AS other_id",
    )
    n_partitions = fixed_partition_count(group_lines.sparkSession)
    pairs = salted.repartition(n_partitions, "transaction_id", "strip").join(
        replicated, ["transaction_id", "strip"]
    )
    return pairs.groupBy("twin_id", "other_id").agg(F.count("*").alias("n_wide"))
