"""Tests for frequent itemsets, rules, pair counts and bundles against hand-computed and brute-force results."""

import json
import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tests.support import assert_rows, sql_rows
from tillscope.jobs.association import (
    append_mining_runs,
    mine_association_rules,
    run_association,
)
from tillscope.operators import cooccurrence, itemsets
from tillscope.operators.components import connected_components
from tillscope.operators.cooccurrence import pair_counts
from tillscope.operators.itemsets import frequent_itemsets
from tillscope.operators.rules import association_rules
from tillscope.plans.baskets import (
    approx_frequent_itemsets,
    mine_rules_by_lift,
    product_bundle_groups,
    product_pair_affinity,
)
from tillscope.plans.shared_sql import mining_ctes
from tillscope.plans.stored_rules import rule_changes_between_runs
from tillscope.sources.runs import read_run_results
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Store, open_store


def items_of(baskets):
    return [
        (f"t{i}", product, 1, 1.0)
        for i, basket in enumerate(baskets)
        for product in basket
    ]


def create_basket_lines_df(spark, baskets):
    rows = [
        (i % 2, f"t{i}", product)
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    return create_local_dataframe(
        spark, rows, "segment long, transaction_id string, product_id string"
    )


def random_baskets(n_products, count=300):
    rng = random.Random(1)
    products = [f"p{i}" for i in range(n_products)]
    bundle = products[-7:]
    return [
        sorted({*rng.sample(products, rng.randrange(1, 9)), *bundle * (i % 15 == 0)})
        for i in range(count)
    ]


def test_rule_metrics_match_hand_computed_values(spark, make_store):
    source = make_store(transaction_items=items_of(["AB", "AB", "AC", "BC"]))
    assert_rows(
        mine_association_rules(spark, source, min_support=0.25, threshold=0.5),
        [
            ("A", "B", 0.5, 2 / 3, 8 / 9, -0.0625, 0.75),
            ("B", "A", 0.5, 2 / 3, 8 / 9, -0.0625, 0.75),
            ("C", "A", 0.25, 0.5, 2 / 3, -0.125, 0.5),
            ("C", "B", 0.25, 0.5, 2 / 3, -0.125, 0.5),
        ],
    )


def test_filters_by_any_metric_and_keeps_infinite_conviction_as_zero(spark):
    itemsets_df = frequent_itemsets(
        create_basket_lines_df(spark, ["AB", "AB", "A", "C"]), 0.5
    )

    def filter_rules(metric, threshold):
        return {
            rule.antecedent[0]: rule[metric]
            for rule in association_rules(itemsets_df, metric, threshold).collect()
        }

    assert filter_rules("support", 0.5) == {"A": 0.5, "B": 0.5}
    assert filter_rules("confidence", 1) == {"B": 1.0}
    assert filter_rules("lift", 1.34) == {}
    assert filter_rules("leverage", 0.125) == {"A": 0.125, "B": 0.125}
    assert filter_rules("conviction", 1.5) == {"A": 1.5, "B": 0.0}
    assert filter_rules("conviction", 1000) == {"B": 0.0}


def test_rejects_invalid_arguments_and_empty_stores(spark, stores):
    with pytest.raises(ValueError, match="unknown metric"):
        mine_rules_by_lift(spark, stores["small"], metric="charm")
    with pytest.raises(ValueError, match="min_support"):
        mine_rules_by_lift(spark, stores["small"], min_support=0)
    with pytest.raises(ValueError, match="no transaction items"):
        mine_association_rules(spark, stores["empty"])


@pytest.mark.parametrize(
    ("max_counters", "look_ahead"),
    [(10**6, 5000), (10**6, 0), (3250, 0), (10, 0)],
    ids=[
        "few passes",
        "one pass per size",
        "fp-growth after the first pass",
        "fp-growth at once",
    ],
)
def test_all_mining_strategies_match_brute_force(
    spark, monkeypatch, max_counters, look_ahead
):
    monkeypatch.setattr(itemsets, "LOOK_AHEAD", look_ahead)
    baskets = random_baskets(n_products=80)
    counts = Counter(
        (i % 2, subset)
        for i, basket in enumerate(baskets)
        for size in range(1, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    expected = [
        (segment, list(subset), count, 150)
        for (segment, subset), count in counts.items()
        if count >= 3
    ]
    assert max(len(subset) for _, subset, _, _ in expected) >= 7
    duplicated_lines_df = create_basket_lines_df(
        spark, [basket + basket[:1] for basket in baskets]
    )
    assert_rows(
        frequent_itemsets(
            duplicated_lines_df, 0.02, by="segment", max_counters=max_counters
        ),
        expected,
    )


def test_run_is_recorded_once_with_parameters_and_skipped_without_itemsets(
    spark, make_store
):
    store = open_store(
        spark, make_store(transaction_items=items_of(["AB", "AB", "A", "C"]))
    )
    assert (
        run_association(store, min_support=0.9) is None
        and store.reopened().version == 0
    )

    run_id = run_association(store, 0.5, "lift", 1.2, request="weekly")
    assert (
        run_association(store.reopened(), 0.5, "lift", 1.2, request="weekly") == run_id
    )
    (run,) = store.reopened().table("mining_runs").collect()
    assert {
        "min_support": 0.5,
        "metric": "lift",
        "min_threshold": 1.2,
    }.items() <= json.loads(run.params_json).items()
    stored_df = read_run_results(store, "past_itemsets").drop("run_id")
    assert_rows(
        stored_df, [('["A"]', 1, 0.75), ('["B"]', 1, 0.5), ('["A", "B"]', 2, 0.5)]
    )


def test_append_is_idempotent_and_preserves_existing_runs_and_rule_format(
    spark, stores, tmp_path
):
    first_result = append_mining_runs(spark, stores["small"], str(tmp_path)).collect()
    assert_rows(append_mining_runs(spark, stores["small"], str(tmp_path)), first_result)
    source = open_store(spark, stores["small"])
    output = Store(spark, tmp_path)
    assert source.table("past_rules").exceptAll(output.table("past_rules")).isEmpty()
    changes_df = rule_changes_between_runs(spark, output).join(
        source.table("mining_runs"), "run_id", "left_anti"
    )
    old_to_new_df = changes_df.join(
        source.table("mining_runs").selectExpr("run_id AS previous_run_id"),
        "previous_run_id",
    )
    assert not old_to_new_df.filter(
        "status = 'kept' AND antecedent LIKE '%,%'"
    ).isEmpty()


@pytest.mark.parametrize(
    ("store", "min_support", "error"),
    [("medium", 0.015, 0.002), ("medium", 0.09, 0.08), ("awkward", 0.015, 0.002)],
)
def test_approx_itemsets_are_within_error_bound(
    spark, stores, store, min_support, error
):
    ctes = mining_ctes(
        "SELECT 0, transaction_id, product_id FROM transaction_items", "0.01"
    )
    sql = f"WITH RECURSIVE {ctes} SELECT array_to_string(items, ', '), n / total FROM itemsets"
    exact = dict(sql_rows(stores[store], sql))
    approx = dict(
        approx_frequent_itemsets(spark, stores[store], min_support, error)
        .drop("itemset_size")
        .collect()
    )
    assert approx and {
        itemset for itemset, support in exact.items() if support >= min_support + error
    } <= set(approx)
    assert all(
        abs(support - exact[itemset]) <= error for itemset, support in approx.items()
    )


@pytest.mark.parametrize("wide_basket", [512, 4, 0])
def test_pair_counts_are_exact_for_any_wide_basket_threshold(
    spark, monkeypatch, wide_basket
):
    monkeypatch.setattr(cooccurrence, "WIDE_BASKET", 8)
    baskets = [*random_baskets(n_products=30), [f"p{i}" for i in range(40)], ["lonely"]]
    expected = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    actual = pair_counts(
        create_basket_lines_df(spark, baskets), wide_basket=wide_basket
    ).collect()
    assert {
        (row.product_id, row.partner_id): row.n_together for row in actual
    } == expected
    ranked = sorted(
        (row.place, row.partner_id) for row in actual if row.product_id == "p3"
    )
    assert [partner for _, partner in ranked] == sorted(
        dict(ranked).values(), key=lambda p: (-expected["p3", p], p)
    )


@pytest.mark.parametrize(("min_together", "top"), [(1, 3), (2, None)])
def test_wide_basket_pruning_preserves_qualifying_pairs(spark, min_together, top):
    wide_baskets = [
        [f"p{i}" for i in range(start, 400, step)]
        for start, step in ((5, 1), (0, 3), (0, 7))
    ]
    lines_df = create_basket_lines_df(
        spark, [*random_baskets(n_products=200, count=60), *wide_baskets]
    )
    expected_df = pair_counts(lines_df).filter(
        f"n_together >= {min_together} AND place <= {top or 400}"
    )
    assert_rows(
        pair_counts(lines_df, min_baskets=min_together, top=top, wide_basket=20),
        expected_df,
    )


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_connected_components_resolve_long_chains_across_partitions(
    spark, setting, broadcast_threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = [f"n{i}" for i in range(900)]
    random.Random(5).shuffle(nodes)
    chains = [nodes[:600], nodes[600:898], nodes[898:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a string, b string")
    )
    assert_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


def test_very_wide_baskets_avoid_quadratic_pair_explosion(spark, make_store):
    products = [f"p{i:05d}" for i in range(40_000)]
    source = make_store(
        transaction_items=items_of([products] * 3 + [products[-2:]] + ["X"] * 6)
    )
    affinity_df = product_pair_affinity(spark, source)
    assert affinity_df.count() == 8 * len(products)
    partners_df = affinity_df.filter("product_id = 'p39999'").select(
        "place", "partner_id", "n_together"
    )
    assert_rows(
        partners_df,
        [(1, "p39998", 4), *((rank, products[rank - 2], 3) for rank in range(2, 9))],
    )
    assert_rows(
        product_bundle_groups(spark, source),
        [(product, "p00000", 40_000, 39_999) for product in products],
    )


def test_spark_job_count_does_not_scale_with_group_count(spark):
    def count_jobs(n_groups):
        columns = (
            f"id % {n_groups} AS segment",
            "string(id) AS transaction_id",
            "explode(sequence(1, 3)) AS number",
        )
        lines_df = (
            spark.range(600)
            .selectExpr(*columns)
            .selectExpr("*", "concat(segment, '-', number) AS product_id")
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{n_groups} groups")
        assert (
            len(
                frequent_itemsets(
                    lines_df, 0.5, by="segment", max_counters=10
                ).collect()
            )
            == 7 * n_groups
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_groups} groups")
        )

    assert count_jobs(60) <= count_jobs(2) + 2
