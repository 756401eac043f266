"""Tests for atomic store commits and the append-only run registry."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.sources import runs
from tillscope.sources.scratch import (
    create_local_dataframe,
    materialize,
    new_scratch_path,
    stage_scope,
)
from tillscope.sources.store import (
    ConcurrentModificationError,
    Store,
    new_output_path,
    open_store,
)


def ids(store, table_name):
    return sorted(row.id for row in store.table(table_name).collect())


def test_overwrite_preserves_snapshot_for_open_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish({"a": spark.range(2), "note.json": {"é": 1}})
    reader = store.reopened()
    store.publish({"a": spark.range(5, 7), "note.json": {"é": 2}})
    assert (ids(reader, "a"), reader.document("note.json")) == ([0, 1], {"é": 1})
    assert (ids(reader.reopened(), "a"), reader.reopened().document("note.json")) == (
        [5, 6],
        {"é": 2},
    )


def test_failed_write_publishes_nothing(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish({"a": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        store.publish(
            {
                "a": spark.range(9),
                "b": spark.range(1).select(F.raise_error("disk full").cast("int")),
            }
        )
    assert ids(store.reopened(), "a") == [0] and "b" not in store.reopened()


def test_validation_check_reads_staged_data_and_can_abort_publish(spark, tmp_path):
    def failing_check(staged_store):
        raise ValueError(f"saw {ids(staged_store, 'a')}")

    with pytest.raises(ValueError, match=r"saw \[0, 1\]"):
        Store(spark, tmp_path).publish({"a": spark.range(2)}, check=failing_check)
    assert "a" not in Store(spark, tmp_path)


def test_concurrent_appends_succeed_and_stale_overwrite_raises(spark, tmp_path):
    first_writer, second_writer, stale_writer = (
        Store(spark, tmp_path) for _ in range(3)
    )
    first_writer.publish(append={"a": spark.range(1)})
    second_writer.publish(append={"a": spark.range(1, 2)})
    with pytest.raises(ConcurrentModificationError):
        stale_writer.publish({"a": spark.range(9)})
    assert ids(first_writer.reopened(), "a") == [0, 1]


def test_reopened_store_reads_latest_manifest(spark, tmp_path):
    reader = Store(spark, tmp_path)
    writer = Store(spark, tmp_path)
    for version in range(1, 14):
        writer.publish({"note.json": {"number": version}})
        assert reader.reopened().document("note.json") == {"number": version}


def test_read_by_label_prunes_writes_with_other_labels(spark, tmp_path):
    store = Store(spark, tmp_path)
    for i, label in enumerate([None, "x", "y"]):
        store.publish(append={"a": spark.range(i, i + 1)}, label=label)
    assert sorted(row.id for row in store.table("a", "y").collect()) == [0, 2]


def test_copy_missing_skips_existing_tables_and_does_not_modify_source(
    spark, make_store, tmp_path
):
    source_path = make_store(customers=[("1", "Averland")])
    files_before = sorted(Path(source_path).rglob("*"))
    store = Store(spark, tmp_path / "a copy")
    store.copy_missing(open_store(spark, source_path), ["customers"])
    store.publish(
        append={
            "customers": store.table("customers").withColumn("customer_id", F.lit("2"))
        }
    )
    store.copy_missing(open_store(spark, source_path), ["customers"])
    assert store.reopened().table("customers").count() == 2
    assert sorted(Path(source_path).rglob("*")) == files_before


def test_stage_scope_deletes_its_scratch_tables_unless_retained(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1))
    with stage_scope():
        with stage_scope() as retain:
            (thread_df,) = run_concurrently(
                spark, [lambda: materialize(spark.range(2))]
            )
            retained_df = retain(materialize(thread_df))
        assert exists(retained_df) and not exists(thread_df)
    assert exists(unscoped_df) and not exists(retained_df)


@pytest.mark.parametrize("name", ["rows", "rows.json", "rows.csv"])
def test_rows_round_trip_in_every_format(spark, tmp_path, name):
    rows = [(' a "quoted", b\\ ', 0.1 + 0.2), ("青磁", None), (None, -1e-300)]
    store = Store(spark, tmp_path)
    store.publish(
        {name: create_local_dataframe(spark, rows, "text string, number double")}
    )
    assert set(store.reopened().table(name).collect()) == set(rows)


def test_open_store_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_store(spark, str(tmp_path / "nowhere"))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_default_output_path_uses_configured_warehouse_or_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    # The warehouse directory cannot be changed on a running session, so mock the config.
    mock_conf = {
        "spark.sql.warehouse.dir": f"{tmp_path}/tables",
        "spark.checkpoint.dir": f"{tmp_path}/shared",
    }
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: mock_conf[key]
    )
    first_path = str(new_output_path(spark))
    second_path = str(new_output_path(spark))
    assert first_path != second_path and first_path.startswith(
        f"file:{tmp_path}/tables/"
    )
    mock_conf["spark.sql.warehouse.dir"] = f"file:{tmp_path}/spark-warehouse"
    assert str(new_output_path(spark)).startswith(f"file:{tmp_path}/shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(yarn_session, "stage")


def test_latest_runs_break_timestamp_ties_by_highest_run_id(spark, make_store):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    run_rows = [
        (run_id, "association", ts, "{}")
        for run_id, ts in (("r9", early), ("r2", late), ("r3", late))
    ]
    store = open_store(spark, make_store(mining_runs=run_rows))
    assert runs.get_latest_run_ids(store, runs.ASSOCIATION, 5) == ["r3", "r2", "r9"]
    assert runs.latest_run_id(store, runs.OUTLIER) is None


def test_last_recorded_run_is_latest_despite_clock_skew(spark, make_store):
    store = open_store(
        spark, make_store(mining_runs=[("zz", "outlier", datetime(2999, 1, 1), "{}")])
    )
    for request in ("monday", "tuesday"):
        run_id = runs.record_run(store, runs.OUTLIER, {}, "", {}, request=request)
        assert (
            runs.latest_run_id(store, runs.OUTLIER)
            == runs.find_run_by_request(store, runs.OUTLIER, request)
            == run_id
        )
    assert store.table("mining_runs").count() == 3
    assert runs.find_run_by_request(store, runs.OUTLIER, "friday") is None
    assert runs.find_run_by_request(store, runs.CLUSTERING, "monday") is None
