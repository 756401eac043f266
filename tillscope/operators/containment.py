"""Match baskets to the itemsets they contain without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.itemsets import contains_all
from tillscope.operators.joins import lookup
from tillscope.operators.layout import fits_broadcast
from tillscope.sources.scratch import materialize


class SetIndex:
    """Index of itemsets, each keyed by one of its products.

    A basket is only checked against itemsets keyed by its own products. Any member is a valid key, but
    the one in the fewest itemsets tends to be the rarest, so it produces the fewest candidate matches.
    """

    def __init__(self, itemsets: DataFrame) -> None:
        """Index the non-empty arrays in the ``items`` column of ``itemsets``, dropping duplicates."""
        exploded = itemsets.select("items", F.explode("items").alias("product_id"))
        product_counts = exploded.groupBy("product_id").agg(
            F.count("*").alias("n_sets")
        )
        index_key = F.min_by("product_id", F.struct("n_sets", "product_id")).alias(
            "product_id"
        )
        self._filed = materialize(
            exploded.join(product_counts, "product_id").groupBy("items").agg(index_key)
        )

    def relevant(self, lines: DataFrame) -> DataFrame:
        """Filter ``lines`` to products in any itemset, which bounds basket size by the size of the index."""
        products = self._filed.select(F.explode("items").alias("product_id"))
        return lookup(
            lines, products, "product_id", "left_semi", spread_by="transaction_id"
        )

    def baskets(self, lines: DataFrame) -> DataFrame:
        """Collect each transaction's indexed products into ``product_ids``."""
        return (
            self.relevant(lines)
            .groupBy("transaction_id")
            .agg(F.collect_list("product_id").alias("product_ids"))
        )

    def matches(self, baskets: DataFrame) -> DataFrame:
        """Join each row of ``baskets`` to every itemset (``items``) that is a subset of its ``product_ids``."""
        if not fits_broadcast(self._filed):
            return self._matches_by_counting(baskets)
        exploded = baskets.withColumn("product_id", F.explode("product_ids"))
        candidates = exploded.join(F.broadcast(self._filed), "product_id")
        size_fits = F.size("items") <= F.size("product_ids")
        return candidates.filter(
            size_fits & contains_all(F.col("product_ids"), F.col("items"))
        ).drop("product_id")

    def counts(self, baskets: DataFrame, *by: str) -> DataFrame:
        """Count ``n_baskets`` per ``by`` group and matched itemset. Identical baskets are matched only once."""
        sorted_ids = F.sort_array("product_ids").alias("product_ids")
        distinct_baskets = baskets.groupBy(*by, sorted_ids).agg(
            F.count("*").alias("n_baskets")
        )
        return (
            self.matches(distinct_baskets)
            .groupBy(*by, "items")
            .agg(F.sum("n_baskets").alias("n_baskets"))
        )

    def _matches_by_counting(self, baskets: DataFrame) -> DataFrame:
        """Match with a shuffle join when the index is too large to broadcast.

        Products are shuffled with a basket hash instead of the full array. An itemset matches if all its items join.
        """
        keyed = materialize(
            baskets.withColumn(
                "_basket", F.unhex(F.md5(F.to_json(F.sort_array("product_ids"))))
            )
        )
        basket_items = keyed.select(
            "_basket", F.explode("product_ids").alias("product_id")
        ).distinct()
        index_items = self._filed.select(
            "items", F.explode("items").alias("product_id")
        )
        hits = (
            lookup(basket_items, index_items, "product_id", spread_by="_basket")
            .groupBy("_basket", "items")
            .count()
        )
        return keyed.join(
            materialize(hits.filter("count = size(items)").drop("count")), "_basket"
        ).drop("_basket")
