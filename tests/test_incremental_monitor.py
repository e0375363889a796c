"""Tests that the streaming drift monitor refits only the pairs affected by new data. All rows are synthetic."""

from datetime import UTC, datetime

import pytest

from tabloop.domain import FLOW_FEATURES
from tabloop.ml.batch_comparison import pair_accuracies
from tabloop.operators.pairing import sample_batches
from tabloop.plans import drift
from tabloop.sources.capture_store import RAW_STORE, CaptureStore
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import Workspace
from tabloop.streaming import pair_scores
from tabloop.streaming.captures import stream_drift_monitor
from tabloop.streaming.runner import STREAM_SCHEMAS
from tests.support import make_flow, frame, collect_sorted_tuples


def rows_of(spark, batch_ids, row_positions, day=1):
    captured_at = datetime(2025, 4, day, tzinfo=UTC)
    rows = [
        (
            batch_id,
            "p",
            n,
            "v",
            captured_at,
            *make_flow(feature1=n % 7.0 + ord(batch_id)).values(),
        )
        for batch_id in batch_ids
        for n in row_positions
    ]
    return frame(spark, rows, STREAM_SCHEMAS["captured_rows"])


@pytest.mark.parametrize("source", ["table", "store"])
def test_refits_only_pairs_with_changed_batch(
    spark, tmp_path, work_dir, monkeypatch, source
):
    input_dir = str(tmp_path / "tables 100%")
    fitted_pairs = []

    def spy_pair_accuracies(rows, pairs, *args, **kwargs):
        fitted_pairs.extend(collect_sorted_tuples(pairs, "batch_a", "batch_b"))
        return pair_accuracies(rows, pairs, *args, **kwargs)

    def ingest_and_monitor(df):
        if source == "table":
            df.write.mode("append").parquet(f"{input_dir}/captured_rows.parquet")
        else:
            CaptureStore(Workspace(spark, input_dir).table(RAW_STORE)).import_history(
                df
            )
        fitted_pairs.clear()
        return collect_sorted_tuples(
            stream_drift_monitor(spark, input_dir, work_dir, sample_size=3, partners=2)
        )

    monkeypatch.setattr(pair_scores, "pair_accuracies", spy_pair_accuracies)
    sample_order = collect_sorted_tuples(
        sample_batches(rows_of(spark, "abcde", [0]), drift.VERSION_KEYS, 5),
        "position",
        "batch_id",
    )
    *initial_ids, unsampled_id = [batch_id for _, batch_id in sample_order]
    initial_scores = ingest_and_monitor(rows_of(spark, initial_ids, range(20)))
    assert len(fitted_pairs) == 6
    assert (
        ingest_and_monitor(rows_of(spark, unsampled_id, range(20))) == initial_scores
        and fitted_pairs == []
    )

    updated_scores = ingest_and_monitor(
        rows_of(spark, initial_ids[0], range(20, 30), day=2)
    )
    assert len(fitted_pairs) == 4 and all(
        initial_ids[0] in pair for pair in fitted_pairs
    )
    pairs_df = drift.sample_batch_pairs(
        spark, input_dir, sample_size=3, partners=2
    ).drop("partner_no")
    assert (
        initial_scores
        != updated_scores
        == collect_sorted_tuples(
            pair_accuracies(
                InputReader(spark, input_dir).captured(),
                pairs_df,
                FLOW_FEATURES,
                drift.VERSION_KEYS,
            )
        )
    )
