"""Tests for streams that read from the capture store, where upserts can replace a batch. All requests are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS, FLOW_FEATURES
from tabloop.ml.batch_comparison import pair_accuracies
from tabloop.plans import capture, drift, duplicates
from tabloop.sources.inputs import InputReader
from tabloop.streaming import captures, monitoring, pair_scores, requests
from tabloop.streaming.runner import STREAM_SCHEMAS
from tests.support import (
    assert_same_rows,
    make_flow,
    frame,
    make_request_body,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(tiny_dir, tmp_path):
    for name in ("train_binary.parquet", "train_multi.parquet"):
        (tmp_path / name).symlink_to(Path(tiny_dir, name))
    return str(tmp_path)


def append_requests(spark, input_dir, day, *batches):
    received_at = datetime(2025, 4, day, tzinfo=UTC)
    rows = [
        (
            10 * day + i,
            "prob-2",
            received_at,
            version,
            make_request_body(batch_id, flows),
        )
        for i, (batch_id, version, flows) in enumerate(batches)
    ]
    frame(spark, rows, STREAM_SCHEMAS["requests"]).write.mode("append").parquet(
        f"{input_dir}/requests.parquet"
    )


def test_streams_retract_batch_replaced_by_smaller_batch(spark, folder):
    def run_streams():
        requests.stream_capture_requests(spark, folder, folder)
        jobs = (
            captures.stream_distinct_vectors,
            captures.stream_drift_l1,
            captures.stream_drift_monitor,
        )
        return [job(spark, folder, folder) for job in jobs]

    baseline_flows = [make_flow(feature1=n) for n in range(5)]
    drifted_flows = [make_flow(feature1=n, feature4="odd") for n in range(9)]
    append_requests(
        spark,
        folder,
        1,
        ("a", "old", drifted_flows),
        ("b", "old", baseline_flows),
        ("c", "new", baseline_flows),
    )
    assert [df.count() for df in run_streams()] == [14, 9, 2]
    append_requests(spark, folder, 2, ("a", "new", baseline_flows[:2]))
    vectors_df, distances_df, scores_df = run_streams()

    expected_df = duplicates.distinct_vectors(spark, folder)
    assert_same_rows(
        vectors_df.select(expected_df.columns).toArrow(), expected_df.toArrow()
    )
    assert_same_rows(distances_df.toArrow(), drift.drift_l1(spark, folder).toArrow())
    pairs_df = drift.sample_batch_pairs(spark, folder).drop("partner_no")
    assert collect_sorted_tuples(scores_df) == collect_sorted_tuples(
        pair_accuracies(
            InputReader(spark, folder).captured(),
            pairs_df,
            FLOW_FEATURES,
            drift.VERSION_KEYS,
        )
    )
    assert collect_sorted_tuples(
        scores_df, "captured_version", "batch_a", "n_rows"
    ) == [("new", "a", 7), ("new", "c", 7)]


def test_monitor_stays_consistent_with_capture_store_after_restart(
    spark, folder, odd_dir, work_dir, monkeypatch
):
    Path(folder, "captured_rows.parquet").symlink_to(
        Path(odd_dir, "captured_rows.parquet")
    )
    baseline_flows = [make_flow()] * 20
    drifted_flows = [make_flow(feature4="x")] * 20
    append_requests(
        spark,
        folder,
        1,
        ("a/b", "new", baseline_flows),
        ("other", "new", drifted_flows),
        (" ", "new", baseline_flows),
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(pair_scores, "pair_accuracies", lambda *_, **__: 1 / 0)
        monitoring.stream_capture_and_monitor(spark, folder, work_dir)
    monitored_df = monitoring.stream_capture_and_monitor(spark, folder, work_dir)

    columns = [*BATCH_KEYS, "captured_version", "n_rows"]
    assert collect_sorted_tuples(monitored_df, *columns) == collect_sorted_tuples(
        capture.upsert_captured_batches(spark, folder), *columns
    )
    new_version_df = monitored_df.where("captured_version = 'new'")
    assert collect_sorted_tuples(
        new_version_df, "batch_id", "drift", "partners", "accuracies"
    ) == [
        ("a/b", 0, ["other"], [1.0]),
        ("other", 1, ["a/b"], [1.0]),
    ]
    partners_df = monitored_df.select(*drift.VERSION_KEYS, F.explode("partners"))
    assert partners_df.subtract(
        monitored_df.select(*drift.VERSION_KEYS, "batch_id")
    ).isEmpty()
