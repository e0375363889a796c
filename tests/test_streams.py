"""Tests for streaming jobs under out-of-order input, restarts and micro-batch replay."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabloop.catalog import get_duckdb_sql
from tabloop.domain import FLOW_FEATURES
from tabloop.ml.batch_comparison import pair_accuracies
from tabloop.plans import drift
from tabloop.plans import requests as batch_requests
from tabloop.sources.outputs import VersionedTable, Workspace
from tabloop.streaming import captures, logs, requests
from tabloop.streaming.runner import TriggerPolicy
from tabloop.streaming.sinks import DeduplicatingParquetSink, IncrementalAggregateTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    collect_sorted_tuples,
)


@pytest.fixture
def in_pieces(spark, odd_dir, work_dir, tmp_path, monkeypatch):
    """Run a job on a random half of a table, then add the rest, fail after it is written, and restart the job."""

    def run(job, table_name, **options):
        input_dir = tmp_path / "arriving"
        (input_dir / f"{table_name}.parquet").mkdir(parents=True)
        for path in Path(odd_dir).iterdir():
            if path.stem != table_name:
                (input_dir / path.name).symlink_to(path)
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        first_half, second_half = np.array_split(
            np.random.default_rng(0).permutation(source_table.num_rows), 2
        )
        pq.write_table(
            source_table.take(first_half),
            input_dir / f"{table_name}.parquet" / "first.parquet",
        )
        job(spark, str(input_dir), work_dir, **options)
        pq.write_table(
            source_table.take(second_half),
            input_dir / f"{table_name}.parquet" / "second.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(
                TriggerPolicy, "run", with_injected_failure(TriggerPolicy.run)
            )
            job(spark, str(input_dir), work_dir, **options)
        return job(spark, str(input_dir), work_dir, **options)

    return run


def with_injected_failure(original_run):
    def run_and_fail(trigger_policy, stream, folder, handle, **options):
        def handle_and_fail(batch_df, epoch):
            handle(batch_df, epoch)
            raise RuntimeError("made-up crash")

        original_run(trigger_policy, stream, folder, handle_and_fail, **options)

    return run_and_fail


def test_incremental_aggregate_ignores_replayed_epochs_and_compacts_parts(
    spark, work_dir
):
    table = Workspace(spark, work_dir).table("totals")
    totals = IncrementalAggregateTable(
        table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), max_parts=3
    )
    for epoch in (0, 1, 1, 2, 2, 3):
        totals.add(spark.range(2).selectExpr("id", "1L as n"), epoch)
    assert (collect_sorted_tuples(totals.read()), len(table.parts())) == (
        [(0, 4), (1, 4)],
        2,
    )


def test_incremental_aggregate_recompacts_parts_only_when_level_is_full(
    spark, work_dir
):
    table = Workspace(spark, work_dir).table("totals")
    totals = IncrementalAggregateTable(
        table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), max_parts=2
    )
    parts_by_epoch = []
    for epoch in range(6):
        totals.add(spark.range(1).selectExpr("id", "1L as n"), epoch)
        parts_by_epoch.append(table.parts())
    assert [len(parts) for parts in parts_by_epoch] == [1, 1, 2, 1, 2, 2]
    assert parts_by_epoch[3][0] == parts_by_epoch[5][0]
    assert collect_sorted_tuples(totals.read()) == [(0, 6)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (captures.stream_distinct_vectors, "captured_rows"),
        (captures.stream_drift_l1, "captured_rows"),
        (captures.stream_drift_monitor, "captured_rows"),
        (requests.stream_capture_requests, "requests"),
    ],
)
def test_stream_with_empty_source_returns_no_rows(
    spark, tiny_dir, tmp_path, work_dir, job, table
):
    (tmp_path / f"{table}.parquet").mkdir()
    for name in ("train_binary.parquet", "train_multi.parquet"):
        (tmp_path / name).symlink_to(Path(tiny_dir, name))
    assert job(spark, str(tmp_path), work_dir).collect() == []


def test_follow_mode_processes_new_files_until_stopped(
    spark, tiny_dir, tmp_path, work_dir
):
    source_dir = tmp_path / "captured_rows.parquet"
    source_dir.mkdir()
    vectors_table = Workspace(spark, work_dir).table("streams/vectors/vectors")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            captures.stream_distinct_vectors,
            spark,
            str(tmp_path),
            work_dir,
            follow=True,
            poll_seconds=1,
        )
        deadline = time.monotonic() + 120
        for epoch in range(2):
            Path(
                shutil.copyfile(
                    f"{tiny_dir}/captured_rows.parquet", source_dir / ".draft"
                )
            ).rename(source_dir / f"{epoch}")
            while (
                vectors_table.notes().get("epoch") != epoch
                and time.monotonic() < deadline
                and not future.done()
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert future.result().agg(F.min("n_rows")).first()[0] == 2


def test_log_lines_are_deduplicated_and_partitioned_by_type_and_day(
    spark, in_pieces, odd_duck, work_dir
):
    assert_matches_sql(
        in_pieces(logs.stream_log_ingest, "log_lines"),
        odd_duck,
        get_duckdb_sql(logs.stream_log_ingest),
    )
    access_logs_df = spark.read.parquet(
        f"{work_dir}/streams/logs/lines/log_type=syslog"
    )
    assert (
        access_logs_df.where(
            "parsed and response_code is not null and log_day = date(time_local)"
        ).count()
        > 100
    )


def test_deduplication_checks_only_stored_keys_in_incoming_key_range(spark, work_dir):
    def make_lines(start, stop):
        return spark.range(start, stop).selectExpr("id", "'day' as folder")

    sink = DeduplicatingParquetSink(
        Workspace(spark, work_dir).folder, make_lines(0, 0).schema, "id", ["folder"]
    )
    for end in (100, 200, 300):
        sink.add(make_lines(end - 105, end))
        assert sink.keys_near(make_lines(end - 5, end + 100)).count() == 5
    assert sink.read().count() == 305


def test_drift_l1_micro_batches_do_not_read_stored_history(
    spark, in_pieces, monkeypatch
):
    stream_active_on_read = []
    original_read = VersionedTable.read
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda table: stream_active_on_read.append(bool(spark.streams.active))
        or original_read(table),
    )
    assert in_pieces(captures.stream_drift_l1, "captured_rows").count() > 0
    assert stream_active_on_read and not any(stream_active_on_read)


def test_drift_l1_aggregates_across_micro_batches(in_pieces, odd_duck):
    assert_matches_sql(
        in_pieces(captures.stream_drift_l1, "captured_rows"),
        odd_duck,
        get_duckdb_sql(drift.drift_l1),
    )


def test_drift_monitor_scores_match_full_table_scores(spark, in_pieces, odd_dir):
    streamed_df = in_pieces(
        captures.stream_drift_monitor, "captured_rows", sample_size=4, partners=2
    )
    captured_df = spark.read.parquet(f"{odd_dir}/captured_rows.parquet").dropna(
        subset="captured_version"
    )
    pairs_df = drift.sample_batch_pairs(spark, odd_dir, sample_size=4, partners=2).drop(
        "partner_no"
    )
    assert streamed_df.count() > 0
    assert_same_rows(
        streamed_df.toArrow(),
        pair_accuracies(
            captured_df, pairs_df, FLOW_FEATURES, drift.VERSION_KEYS
        ).toArrow(),
    )


def test_captures_only_latest_request_per_id(in_pieces, odd_duck):
    captured_pdf = to_pandas(in_pieces(requests.stream_capture_requests, "requests"))
    decoded_pdf = (
        odd_duck.sql(get_duckdb_sql(batch_requests.decode_requests))
        .order("request_no, row_pos")
        .df()
    )
    payload_by_request = {
        request_no: group[list(FLOW_FEATURES.names)].to_json(orient="values")
        for request_no, group in decoded_pdf.groupby("request_no")
    }
    decoded_pdf["batch"] = decoded_pdf.request_id.where(
        decoded_pdf.request_id.str.strip(" ") != "",
        decoded_pdf.request_no.map(payload_by_request),
    )
    decoded_pdf = decoded_pdf.merge(
        odd_duck.sql(
            "SELECT DISTINCT request_no, received_at, captured_version FROM requests"
        ).df()
    )
    latest_request_nos = (
        decoded_pdf.sort_values(["received_at", "request_no"])
        .groupby(["prob_id", "batch"])
        .request_no.last()
    )
    expected_pdf = decoded_pdf[
        decoded_pdf.request_no.isin(latest_request_nos)
    ].sort_values(["request_no", "row_pos"], ignore_index=True)
    captured_pdf = captured_pdf.sort_values(
        ["request_no", "row_pos"], ignore_index=True
    )
    metadata_columns = ["request_no", "row_pos", "prob_id", "captured_version"]
    assert captured_pdf[metadata_columns].equals(expected_pdf[metadata_columns])
    for prob_id, table_name in {
        "prob-1": "train_binary",
        "prob-2": "train_multi",
    }.items():
        categories = sorted(odd_duck.table(table_name).df().feature2.dropna().unique())
        category_codes = {value: code for code, value in enumerate(categories)}
        problem_mask = expected_pdf.prob_id == prob_id
        assert list(captured_pdf.feature2[problem_mask]) == [
            category_codes.get(value, -1)
            for value in expected_pdf.feature2[problem_mask]
        ]


def test_streaming_responses_match_batch_scores(
    spark, in_pieces, odd_dir, odd_duck, work_dir
):
    responses_df = in_pieces(requests.stream_score_requests, "requests")
    expected_flags = odd_duck.sql(
        get_duckdb_sql(batch_requests.constant_responses)
    ).select("request_no, request_id, drift")
    assert collect_sorted_tuples(
        responses_df, "request_no", "request_id", "drift"
    ) == sorted(expected_flags.fetchall())
    batch_scores = batch_requests.score_requests(spark, odd_dir, work_dir)
    batch_scores = collect_sorted_tuples(
        batch_scores, "request_no", "row_pos", "score", "predicted"
    )
    for response in responses_df.collect():
        predictions = [
            row[2] if row[3] is None else row[3]
            for row in batch_scores
            if row[0] == response.request_no
        ]
        expected = (
            (predictions, None) if response.prob_id == "prob-1" else (None, predictions)
        )
        assert (response.scores, response.classes) == expected
    assert collect_sorted_tuples(
        batch_requests.answer_requests(spark, odd_dir, work_dir)
    ) == collect_sorted_tuples(responses_df)
    n_rejected = spark.read.parquet(f"{work_dir}/streams/scoring/quarantine").count()
    assert n_rejected + responses_df.count() == len(
        odd_duck.sql("SELECT DISTINCT request_no FROM requests")
    )


def test_constant_mode_captures_requests_without_model(
    spark, odd_dir, odd_duck, work_dir
):
    responses_df = requests.stream_score_requests(
        spark, odd_dir, work_dir, constant=True, capture=True
    )
    assert_matches_sql(
        responses_df, odd_duck, get_duckdb_sql(batch_requests.constant_responses)
    )
    assert Workspace(spark, work_dir).table("captured_rows").read().count() > 0
    assert not Path(work_dir, "models").exists()
