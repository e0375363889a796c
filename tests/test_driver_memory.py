"""Tests for driver memory cleanup in multi-step jobs."""

import time

from tabloop import session
from tabloop.operators.frames import scratch_tables


def test_materialization_releases_jvm_objects_from_earlier_queries(spark, monkeypatch):
    stale_df = spark.range(3)
    weak_ref = spark._jvm.java.lang.ref.WeakReference(stale_df._jdf)
    # A full GC promotes the object to the old generation, where minor GCs will not collect it.
    spark._jvm.System.gc()
    del stale_df
    deadline = time.monotonic() + 30
    with scratch_tables(spark) as materialize:
        while not weak_ref.refersTo(None) and time.monotonic() < deadline:
            monkeypatch.setattr(session, "_next_release", 0.0)
            assert materialize(spark.range(2)).count() == 2
    assert weak_ref.refersTo(None)


def test_memory_release_is_throttled_across_consecutive_steps(spark, monkeypatch):
    trim_calls = []
    original_trim = session._trim_native_heap
    monkeypatch.setattr(
        session, "_trim_native_heap", lambda arg: trim_calls.append(original_trim(arg))
    )
    monkeypatch.setattr(session, "_next_release", 0.0)
    monkeypatch.setattr(session, "RELEASING_SHARE", 1e-6)
    with scratch_tables(spark) as materialize:
        assert materialize(materialize(spark.range(2))).count() == 2
    assert len(trim_calls) == 1
