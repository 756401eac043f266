"""Tests that streams match the batch result regardless of micro-batch boundaries and recover from failures."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward_store
from tests.support import arrow_table, assert_matches_sql, assert_rows, sql_rows
from tests.textbook_forest import rank_correlation, reference_scores
from tillscope.jobs.cleaning_sql import QUARANTINE_INVOICE_LINES_SQL
from tillscope.operators.cleaning import LINE_KEY
from tillscope.operators.features import basket_totals
from tillscope.plans.transactions_sql import TRANSACTION_FEATURES_SQL
from tillscope.sources.runs import read_run_results
from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Store, open_store
from tillscope.streaming import (
    cleaning,
    final_state_sql,
    queries,
    rules,
    sales,
    scoring,
    upserts,
)
from tillscope.streaming.replay import SourceReplacedError, replay_table
from tillscope.streaming.upserts import (
    LiveTable,
    apply_batch,
    prefilter_by_join_key,
    unchanged,
)


class FileStreamFeeder:
    """Feeds a table from the edge-case store to a file stream, in random order, as three files written on demand."""

    def __init__(self, spark, folder, table):
        self.folder = folder
        self.table = table
        self.rows = awkward_store.tables()[table]
        random.Random(11).shuffle(self.rows)
        self.stream = (
            spark.readStream.schema(TABLE_SCHEMAS[table])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def deliver(self, *file_indices):
        for index in file_indices:
            path = self.folder / f"{index}.parquet"
            pq.write_table(arrow_table(self.table, self.rows[index::3]), path)
            os.utime(path, (index + 1, index + 1))


@pytest.fixture
def origin(spark, stores):
    return open_store(spark, stores["awkward"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.fixture
def run_with_stops(spark, tmp_path_factory, monkeypatch):
    """Run a stream with two injected failures: one between a batch write and its checkpoint, and one before a write."""

    def run(table, start_query):
        feeder = FileStreamFeeder(spark, tmp_path_factory.mktemp("arrivals"), table)
        feeder.deliver(0, 1, 2)
        pending_failures = [(1, "after"), (2, "before")]

        def maybe_fail(failure_point):
            if failure_point in pending_failures:
                pending_failures.remove(failure_point)
                raise RuntimeError("power cut")

        def apply_batch_with_failures(batch_df, batch_id, *args):
            maybe_fail((batch_id, "before"))
            apply_batch(batch_df, batch_id, *args)
            maybe_fail((batch_id, "after"))

        monkeypatch.setattr(upserts, "apply_batch", apply_batch_with_failures)
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query(feeder.stream).awaitTermination()
        start_query(feeder.stream).awaitTermination()

    return run


def test_clean_lines_and_quarantine_match_batch_after_restarts(
    run_with_stops, stores, store
):
    run_with_stops(
        "invoice_lines", lambda raw_df: cleaning.maintain_clean_lines(raw_df, store)
    )
    lines_df = cleaning.read_clean_lines(store)
    assert_matches_sql(
        lines_df, stores["awkward"], final_state_sql.STREAM_CLEAN_INVOICE_LINES_SQL
    )
    quarantine_df = cleaning.read_quarantined_lines(store).select(
        "line_no", "reason", "duplicate_of", *LINE_KEY
    )
    assert_matches_sql(quarantine_df, stores["awkward"], QUARANTINE_INVOICE_LINES_SQL)


@pytest.mark.parametrize(
    ("max_keys", "expected"),
    [(100, [1, 2]), (0, [1, 2, 3, 4])],
    ids=["few copies", "too many"],
)
def test_unique_rows_skip_deduplication_join(
    spark, store, tmp_path_factory, monkeypatch, reaching, max_keys, expected
):
    monkeypatch.setattr(upserts, "MAX_BROADCAST_KEYS", max_keys)
    items = [("10", 2), ("10", 2), ("10", 3), ("11", None)]
    rows = [
        (line_no, "1", code, "MUG", quantity, "2024-5-3", 2.0, "7")
        for line_no, (code, quantity) in enumerate(items, 1)
    ]
    pq.write_table(
        arrow_table("invoice_lines", rows),
        (folder := tmp_path_factory.mktemp("arrivals")) / "0.parquet",
    )
    raw_df = spark.readStream.schema(TABLE_SCHEMAS["invoice_lines"]).parquet(
        str(folder)
    )
    joined_line_numbers = reaching(cleaning, "lookup", "line_no")
    cleaning.maintain_clean_lines(raw_df, store).awaitTermination()
    assert sorted(joined_line_numbers) == expected
    assert_rows(
        store.reopened().table("clean_lines").select("stock_code", "quantity"),
        [("10", 5), ("11", 0)],
    )
    assert_rows(
        cleaning.read_quarantined_lines(store).select("line_no", "duplicate_of"),
        [(2, 1)],
    )


def test_replay_writes_landing_files_without_shuffle(
    spark, store, make_store, tmp_path
):
    source = make_store(invoice_lines=[(line_no,) for line_no in range(30)])
    replay_table(open_store(spark, source), "invoice_lines", store)
    lines_per_file = sorted(
        pq.read_table(file)["line_no"].to_pylist()
        for file in (tmp_path / "landing").rglob("part-*")
    )
    assert lines_per_file == [list(range(start, start + 10)) for start in (0, 10, 20)]


def test_daily_revenue_matches_batch_after_restarts(
    run_with_stops, stores, origin, store
):
    static_dfs = origin.table("transaction_headers"), origin.table("products")
    run_with_stops(
        "transaction_items",
        lambda items_df: sales.maintain_daily_revenue(items_df, *static_dfs, store),
    )
    assert_matches_sql(
        sales.DAILY_REVENUE.read(store),
        stores["awkward"],
        final_state_sql.STREAM_DAILY_REVENUE_SQL,
    )


def test_customer_rfm_matches_batch_after_restarts(
    run_with_stops, stores, origin, store
):
    items_df = origin.table("transaction_items")
    run_with_stops(
        "transaction_headers",
        lambda headers_df: sales.maintain_customer_activity(
            headers_df, items_df, store
        ),
    )
    assert_matches_sql(
        sales.read_customer_rfm(store),
        stores["awkward"],
        final_state_sql.STREAM_CUSTOMER_RFM_SQL,
    )


def test_rule_confidence_with_baskets_split_across_batches(
    run_with_stops, stores, origin, store
):
    strong_rules_df = read_run_results(origin, "past_rules").filter(
        "lift >= 1.5 AND confidence >= 0.25"
    )
    headers_df = origin.table("transaction_headers")
    run_with_stops(
        "transaction_items",
        lambda items_df: rules.maintain_rule_counts(
            items_df, headers_df, strong_rules_df, store
        ),
    )
    confidence_df = rules.read_rule_confidence(store)
    assert not confidence_df.isEmpty()
    assert_matches_sql(
        confidence_df, stores["awkward"], final_state_sql.STREAM_RULE_CONFIDENCE_SQL
    )


def test_scoring_with_saved_model_is_idempotent_and_independent_of_batching(
    spark, origin, store, tmp_path_factory
):
    replay_store = Store(spark, tmp_path_factory.mktemp("replayed"))
    expected = scoring.stream_score_transactions(
        spark, origin, str(replay_store.location)
    ).collect()
    snapshot = replay_store.reopened()
    assert_rows(
        scoring.stream_score_transactions(spark, origin, str(replay_store.location)),
        expected,
    )
    assert snapshot.reopened().version == snapshot.version

    store.publish(
        {
            scoring.TREES_TABLE: snapshot.table(scoring.TREES_TABLE),
            scoring.MODEL_FILE: snapshot.document(scoring.MODEL_FILE),
        }
    )
    feeder = FileStreamFeeder(
        spark, tmp_path_factory.mktemp("arrivals"), "transaction_headers"
    )
    for file_indices in ([0], [1, 2]):
        feeder.deliver(*file_indices)
        totals_df = basket_totals(origin.table("transaction_items"))
        scoring.maintain_scores(
            feeder.stream, totals_df, store.reopened()
        ).awaitTermination()
    assert expected
    assert_rows(scoring.read_scores(store), expected)


def test_scores_after_training_cutoff_match_reference_isolation_forest(spark, stores):
    after_cutoff = "invoice_date >= '2023-12-01'"
    train_rows, test_rows = (
        sql_rows(
            stores["medium"],
            f"SELECT * FROM ({TRANSACTION_FEATURES_SQL}) WHERE {predicate} ORDER BY transaction_id",
        )
        for predicate in (f"NOT {after_cutoff}", after_cutoff)
    )
    result = sorted(
        scoring.stream_score_transactions(spark, stores["medium"]).collect()
    )
    assert_rows(
        [row[:4] for row in result],
        [(row[0], row[2], row[3], row[6]) for row in test_rows],
    )
    points = np.array([row[3:] for row in train_rows + test_rows], float)
    train_scores, expected = np.split(
        reference_scores(points[: len(train_rows)], points), [len(train_rows)]
    )
    scores = np.array([row.anomaly_score for row in result])
    assert rank_correlation(scores, expected) >= 0.95
    assert np.abs(scores - (expected - np.quantile(train_scores, 0.05))).mean() < 0.02
    assert [row.is_outlier for row in result] == (scores < 0).tolist()


def test_compaction_limits_directory_count_and_preserves_values(
    spark, store, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", 2)
    upsert_table = LiveTable("newest", ("key",))
    sum_table = LiveTable("summed", ("key",), F.sum)
    targets = {upsert_table: unchanged, sum_table: unchanged}
    for batch_id, rows in enumerate(
        [[("a", 1), (None, 2)], [("a", 3)], [("b", 4)], [(None, 5), ("b", None)]]
    ):
        batch_df = create_local_dataframe(spark, rows, "key string, value long")
        apply_batch(batch_df, batch_id, store, targets)
    assert store.labels("newest") == ["2", "3"]
    assert_rows(upsert_table.read(store), [("a", 3), ("b", None), (None, 5)])
    assert_rows(sum_table.read(store), [("a", 4), ("b", 4), (None, 7)])
    with pytest.raises(RuntimeError, match="ahead of their checkpoint"):
        apply_batch(batch_df, 0, store, targets)


def batch_sizes(source, target, **options):
    writer = replay_table(
        source, "transaction_items", target, **options
    ).writeStream.format("noop")
    query = queries.start(writer, target, "sizes", every=None)
    query.awaitTermination()
    return [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]


def test_replay_splits_into_batches_within_max_batch_bytes(spark, stores, tmp_path):
    source = open_store(spark, stores["medium"])
    default_sizes = batch_sizes(source, Store(spark, tmp_path / "few"))
    capped_sizes = batch_sizes(
        source, Store(spark, tmp_path / "many"), max_batch_bytes=60_000
    )
    landed_bytes = sum(
        file.stat().st_size for file in (tmp_path / "many" / "landing").rglob("part-*")
    )
    assert (
        len(default_sizes) == 3 < len(capped_sizes)
        and landed_bytes * max(capped_sizes) / sum(capped_sizes) <= 60_000
    )
    assert (
        sum(default_sizes)
        == sum(capped_sizes)
        == source.table("transaction_items").count()
    )


def test_replay_processes_appended_rows_once_and_rejects_replaced_source(
    spark, store, make_store
):
    items = [(f"t{i}", "A", 1, 1.0) for i in range(60)]
    source = open_store(spark, folder := make_store(transaction_items=items[:40]))
    assert sum(batch_sizes(source, store)) == 40
    pq.write_table(
        arrow_table("transaction_items", items[:50]),
        f"{folder}/transaction_items.parquet",
    )
    assert sum(batch_sizes(source, store)) == 10
    source.publish(
        append={
            "transaction_items": create_local_dataframe(
                spark, items[50:], TABLE_SCHEMAS["transaction_items"]
            )
        }
    )
    assert [sum(batch_sizes(source, store)) for _ in range(2)] == [10, 0]
    source.publish(
        {
            "transaction_items": create_local_dataframe(
                spark, items[1:], TABLE_SCHEMAS["transaction_items"]
            )
        }
    )
    with pytest.raises(SourceReplacedError):
        replay_table(source, "transaction_items", store)


def test_prefilter_by_join_key_avoids_shuffle(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    filtered_df = prefilter_by_join_key(spark.range(1000), spark.range(3), "id")
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows(filtered_df, [[0], [1], [2]])


def test_stream_parses_free_form_dates(spark, make_store):
    source = make_store(
        invoice_lines=[(1, "1", "10", "MUG", 1, "3 May 2024 9:05", 2.0, "7", None)]
    )
    lines_df = cleaning.stream_clean_invoice_lines(spark, source, free_form_dates=True)
    assert_rows(lines_df.selectExpr("string(invoice_date)"), [["2024-05-03 09:05:00"]])
