"""Tests for the capture store's hash bucketing, reader grace period, and copying between workspaces."""

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS
from tabloop.operators.joins import LookupTable
from tabloop.plans import capture
from tabloop.sources import capture_store
from tabloop.sources.capture_store import (
    BUCKET_COLUMN,
    GRACE_PERIOD_KEY,
    MIN_BUCKETS,
    CaptureStore,
    bucket_id_expr,
)
from tabloop.sources.outputs import Workspace
from tabloop.streaming.monitoring import stream_capture_and_monitor
from tabloop.streaming.runner import TriggerPolicy
from tests.support import count_parquet_rows, setting, collect_sorted_tuples


def batches(spark, n_batches, request_no):
    metadata_exprs = (
        "'p' prob_id",
        "'v' captured_version",
        "timestamp'2025-03-01' captured_at",
        f"{request_no}L request_no",
    )
    return spark.range(0, n_batches, 1, 1).selectExpr(
        "string(id) batch_id", "explode(array(0, 1)) row_pos", *metadata_exprs
    )


def make_capture_store(spark, work_dir):
    return CaptureStore(Workspace(spark, work_dir).table("store"))


def test_large_merge_reads_and_rewrites_only_affected_buckets(spark, work_dir):
    store = make_capture_store(spark, work_dir)
    store.merge(batches(spark, 20_000, 1))
    updates_df = batches(spark, 22_000, 2).where(
        bucket_id_expr(MIN_BUCKETS).isin(3, 17)
    )
    assert updates_df.select("batch_id").distinct().count() > 1_000

    existing_files = set(Path(work_dir, "store").rglob("*.parquet"))
    unaffected_files = {
        path: path.read_bytes()
        for path in existing_files
        if path.parent.name not in (f"{BUCKET_COLUMN}=3", f"{BUCKET_COLUMN}=17")
    }
    for path, content in unaffected_files.items():
        # Corrupt the unaffected files so the merge fails if it opens any of them.
        path.write_bytes(bytes(len(content)))
    store.merge(updates_df)
    for path, content in unaffected_files.items():
        path.write_bytes(content)

    new_files = set(Path(work_dir, "store").rglob("*.parquet")) - existing_files
    assert len(unaffected_files) == MIN_BUCKETS - 2 and {
        path.parent.name for path in new_files
    } == {f"{BUCKET_COLUMN}=3", f"{BUCKET_COLUMN}=17"}
    expected_df = (
        batches(spark, 20_000, 1)
        .join(updates_df, "batch_id", "left_anti")
        .unionByName(updates_df)
    )
    assert collect_sorted_tuples(
        store.read(), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_merge_lists_only_files_in_affected_buckets(spark, work_dir):
    store = make_capture_store(spark, work_dir)
    store.merge(batches(spark, 2_000, 1))
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    store.merge(batches(spark, 1, 2))
    assert 0 < files_discovered.getCount() - count_before < MIN_BUCKETS / 4
    assert collect_sorted_tuples(store.read().groupBy("request_no").count()) == [
        (1, 3_998),
        (2, 2),
    ]


def test_unwritten_bucket_reads_as_empty(spark, work_dir):
    store = make_capture_store(spark, work_dir)
    first_df = batches(spark, 200, 1).where(bucket_id_expr(MIN_BUCKETS) == 3)
    second_df = batches(spark, 200, 2).where(bucket_id_expr(MIN_BUCKETS) == 30)
    store.merge(first_df)
    assert (
        store.rows_of(
            LookupTable.of(second_df.select(*BATCH_KEYS).distinct())
        ).collect()
        == []
    )
    store.merge(second_df)
    assert second_df.count() and collect_sorted_tuples(
        store.read(), *first_df.columns
    ) == collect_sorted_tuples(first_df.union(second_df))


def test_bucket_count_grows_with_row_count(spark, work_dir, monkeypatch):
    monkeypatch.setattr(capture_store, "MIN_BUCKETS", 2)
    monkeypatch.setattr(capture_store, "ROWS_PER_BUCKET", 50)
    store = make_capture_store(spark, work_dir)
    layouts = []
    for request_no, n_batches in enumerate([40, 150, 9]):
        store.merge(batches(spark, n_batches, request_no))
        layouts.append(
            (store.table.notes()["n_rows"], store.table.notes()["n_buckets"])
        )
    assert layouts == [(80, 2), (300, 8), (300, 8)]
    assert collect_sorted_tuples(store.read().groupBy("request_no").count()) == [
        (1, 282),
        (2, 18),
    ]


def test_snapshot_stays_readable_after_merge_until_grace_period_expires(
    spark, work_dir
):
    store = make_capture_store(spark, work_dir)
    store.merge(batches(spark, 3, 1))
    snapshot_df = store.read()
    store.merge(batches(spark, 3, 2))
    assert (
        collect_sorted_tuples(snapshot_df, "request_no"),
        collect_sorted_tuples(store.read(), "request_no"),
    ) == ([(1,)] * 6, [(2,)] * 6)
    with setting(spark, GRACE_PERIOD_KEY, "0.01"):
        make_capture_store(spark, work_dir).merge(batches(spark, 4, 2))
    assert count_parquet_rows(work_dir, "store") == 8 and store.table.expired() == []


def test_monitor_retries_on_new_revision_when_file_is_deleted(spark, work_dir):
    with setting(spark, GRACE_PERIOD_KEY, "0"):
        store = make_capture_store(spark, work_dir)
        observed = []
    store.merge(batches(spark, 3, 1))

    def read_after_concurrent_merge(change):
        store.merge(batches(spark, 3, 2))
        observed.append(collect_sorted_tuples(change.rows.select(F.max("request_no"))))

    TriggerPolicy().watch(
        store,
        Workspace(spark, work_dir).folder / "monitor",
        read_after_concurrent_merge,
    )
    assert observed == [[(2,)]]


def test_store_in_input_directory_seeds_history_of_other_workspaces(
    spark, tiny_dir, work_dir
):
    Path(work_dir).mkdir()
    for name in ("captured_rows.parquet", "requests.parquet"):
        shutil.copyfile(Path(tiny_dir, name), Path(work_dir, name))
    columns = "prob_id", "batch_id", "captured_version", "n_rows", "request_no"
    in_place_rows = collect_sorted_tuples(
        capture.upsert_captured_batches(spark, work_dir, work_dir), *columns
    )
    assert any(request_no is None for *_, request_no in in_place_rows)
    assert (
        collect_sorted_tuples(
            capture.upsert_captured_batches(spark, work_dir), *columns
        )
        == in_place_rows
    )
    monitored_df = stream_capture_and_monitor(spark, work_dir, sample_size=2)
    assert collect_sorted_tuples(monitored_df, *columns[:4]) == [
        row[:4] for row in in_place_rows
    ]
