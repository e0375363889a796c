import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabloop.plans import capture, drift
from tabloop.sources import capture_store, outputs
from tabloop.sources.batch_folder import read_batch_folder, write_batch_folder
from tabloop.sources.capture_store import GRACE_PERIOD_KEY, CaptureStore
from tabloop.sources.files import JsonCommitLog, Location
from tabloop.sources.inputs import InputReader, read_paired_files
from tabloop.sources.outputs import Workspace
from tests.odd_tables import EDGE_CASE_IDS
from tests.support import frame, count_parquet_rows, setting, collect_sorted_tuples


@pytest.fixture
def table(spark, work_dir):
    return Workspace(spark, work_dir).table("things")


@pytest.fixture
def no_grace(spark):
    with setting(spark, GRACE_PERIOD_KEY, "0"):
        yield


def batch(spark, batch_id, size, version, day, request_no):
    captured_at = datetime(2025, 3, day, tzinfo=UTC)
    schema = """prob_id string, batch_id string, row_pos long, captured_version string, captured_at timestamp,
        request_no long"""
    return frame(
        spark,
        [("p", batch_id, n, version, captured_at, request_no) for n in range(size)],
        schema,
    )


def test_reads_table_from_csv(spark, tmp_path):
    (tmp_path / "jobs.csv").write_text('row_id,title\n1,"cook, ""head"""\n2,\n')
    assert collect_sorted_tuples(InputReader(spark, str(tmp_path)).table("jobs")) == [
        (1, 'cook, "head"'),
        (2, None),
    ]


def test_feature_and_label_files_are_joined_by_row_position(spark, tmp_path):
    (tmp_path / "x").mkdir()
    files = {
        "x/a": range(9),
        "x/a+b": range(9, 30),
        "x/é": range(30, 50),
        "y": range(0, -50, -1),
        "short": range(3),
    }
    for name, values in files.items():
        pq.write_table(pa.table({name[0]: values}), tmp_path / name, row_group_size=7)
    assert collect_sorted_tuples(
        read_paired_files(spark, f"{tmp_path}/x", f"{tmp_path}/y")
    ) == [(n, n, -n) for n in range(50)]
    with pytest.raises(ValueError, match="differ in length"):
        read_paired_files(spark, f"{tmp_path}/x", f"{tmp_path}/short")


def test_commit_log_reads_latest_entry_by_default(spark, work_dir):
    commit_log = JsonCommitLog(Location(spark, work_dir))
    with pytest.raises(FileNotFoundError):
        commit_log.read()
    assert [commit_log.add({"n": n}) for n in range(9)] == list(range(1, 10))
    assert (commit_log.read(), commit_log.read(3)) == ({"n": 8}, {"n": 2})


def test_workspace_defaults_to_checkpoint_dir(spark):
    path = Workspace(spark).folder.path
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    )


def test_table_can_be_overwritten_from_its_own_data(spark, table):
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    assert collect_sorted_tuples(
        table.store(table.read().selectExpr("id * 10 as id"))
    ) == [(0,), (10,), (20,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('halfway')) as id")
        )
    assert collect_sorted_tuples(table.read()) == [(0,)]


def test_empty_partitioned_table_preserves_schema(spark, table):
    empty_df = frame(spark, [], "part int, value string")
    assert table.store(empty_df, ["part"]).dtypes == empty_df.dtypes


def test_overwrite_deletes_only_parts_written_by_current_run(spark, table, monkeypatch):
    previous_version = table.replace(spark.range(1))
    [previous_run_part] = table.parts()
    monkeypatch.setattr(outputs, "_own_parts", set())
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert (
        table.read(previous_version).count(),
        table.read().count(),
        count_parquet_rows(table.folder.path),
    ) == (1, 3, 4)
    assert table.expired() == [(table.folder / previous_run_part).path]


def test_merge_replaces_entire_batch_regardless_of_arrival_order(
    spark, table, no_grace
):
    store = CaptureStore(table)
    store.import_history(
        batch(spark, "a", 5, "old", 2, None).union(batch(spark, "b", 1, None, 9, None))
    )
    updates_df = batch(spark, "a", 2, "new tag", 2, 7).union(
        batch(spark, "b", 3, "old", 8, 8)
    )
    store.merge(updates_df)
    store.merge(batch(spark, "a", 4, "late", 2, 6))
    store.merge(updates_df)
    expected = [("a", 0, "new tag"), ("a", 1, "new tag"), ("b", 0, None)]
    assert (
        collect_sorted_tuples(store.read(), "batch_id", "row_pos", "captured_version")
        == expected
    )
    assert (store.read("old").count(), store.read("new tag").count()) == (0, 2)
    assert count_parquet_rows(table.folder.path) == 3
    store.compact()
    assert (
        collect_sorted_tuples(table.read(), "batch_id", "row_pos", "captured_version")
        == expected
    )
    assert count_parquet_rows(table.folder.path) == 3


def test_merge_rewrites_only_affected_files_and_recovers_from_failed_commit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(capture_store, "MIN_BUCKETS", 1)
    store = CaptureStore(table)
    store.merge(
        batch(spark, "a", 3, "v 1%", 1, 1)
        .union(batch(spark, "b", 1, "v 1%", 5, 2))
        .coalesce(1)
    )
    store.merge(batch(spark, "c", 1, "v", 1, 3))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.journal, "add", lambda _: 1 / 0)
        store.merge(batch(spark, "a", 2, "v", 2, 4))
    assert collect_sorted_tuples(store.read(), "batch_id", "request_no") == [
        ("a", 1)
    ] * 3 + [("b", 2), ("c", 3)]
    [uncommitted_path] = table.expired()

    monkeypatch.setattr(outputs, "_own_parts", set())
    store.merge(batch(spark, "a", 2, "v", 2, 4))
    assert collect_sorted_tuples(table.read(), "batch_id", "request_no") == [
        ("a", 4)
    ] * 2 + [("b", 2), ("c", 3)]
    [superseded_path] = set(table.expired()) - {uncommitted_path}
    assert pq.read_metadata(superseded_path).num_rows == 4


def test_upsert_is_idempotent(spark, odd_dir, work_dir, no_grace):
    first_result = collect_sorted_tuples(
        capture.upsert_captured_batches(spark, odd_dir, work_dir)
    )
    n_live_rows = InputReader(spark, work_dir).captured().count()
    for compact in (False, True):
        assert count_parquet_rows(work_dir, "captured_rows") == n_live_rows
        assert (
            collect_sorted_tuples(
                capture.upsert_captured_batches(
                    spark, odd_dir, work_dir, compact=compact
                )
            )
            == first_result
        )
    assert count_parquet_rows(work_dir, "captured_rows") == n_live_rows


def test_jobs_read_capture_store_from_input_dir(spark, odd_dir, work_dir):
    shutil.copytree(odd_dir, work_dir)
    merged_df = capture.upsert_captured_batches(spark, work_dir, work_dir)
    assert merged_df.where("outcome = 'inserted'").count() > 0
    monitored_batches = collect_sorted_tuples(
        drift.drift_share_rule(spark, work_dir), "prob_id", "batch_id", "n_rows"
    )
    assert set(
        collect_sorted_tuples(merged_df, "prob_id", "batch_id", "n_rows")
    ) <= set(monitored_batches)
    compaction_summary = capture.compact_captures(spark, work_dir).collect()
    assert sum(row.n_rows for row in compaction_summary) == sum(
        n_rows for *_, n_rows in monitored_batches
    )


def test_sync_retains_only_requested_version(spark, data_dir, duck, work_dir):
    assert (
        capture.sync_captured_version(
            spark, data_dir, work_dir, version="11-13"
        ).count()
        > 0
    )
    synced_df = capture.sync_captured_version(
        spark, data_dir, work_dir, version="17-21"
    )
    expected = duck.sql(
        """SELECT object_name, row_pos FROM captured_rows JOIN store_objects listed
        ON object_name = format('data/captured_data/phase-3/{}/raw/{}.parquet', prob_id, batch_id)
        WHERE listed.captured_version = '17-21' ORDER BY ALL"""
    )
    assert (
        collect_sorted_tuples(synced_df, "object_name", "row_pos")
        == expected.fetchall()
    )
    assert count_parquet_rows(work_dir) == len(expected)


def test_scan_merges_batch_file_schemas_by_column_name(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    files = {
        "a b+c": {"x": [1], "y": [2]},
        "9123": {"y": [3]},
        "123": {"x": [4]},
        "raw/d": {"x": [5]},
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    scanned_df = capture.scan_captured_folder(spark, str(tmp_path))
    assert collect_sorted_tuples(scanned_df, "batch_id", "x", "y") == [
        ("9123", None, 3),
        ("a b+c", 1, 2),
    ]


def test_batch_ids_round_trip_through_file_paths(spark, work_dir):
    df = frame(
        spark,
        [(batch_id, 1) for batch_id in (*EDGE_CASE_IDS, "", "..", "a*b")],
        "batch_id string, x int",
    )
    write_batch_folder(df, work_dir)
    assert collect_sorted_tuples(
        read_batch_folder(spark, work_dir)
    ) == collect_sorted_tuples(df)
