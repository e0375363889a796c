"""Helpers for Spark session setup, the shared checkpoint directory and concurrent job submission."""

import atexit
import gc
import shutil
import tempfile
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Whole-stage codegen over forty columns can exceed the JVM's 8,000-byte JIT compilation limit, leaving
# the method to run interpreted. With this limit Spark generates several smaller methods instead.
TUNING_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
SESSION_CONF = TUNING_CONF | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# Maximum fraction of wall-clock time spent releasing driver memory.
RELEASING_SHARE = 0.05

_shared_dir_lock, _override_lock = threading.Lock(), threading.Lock()
# Stack of previous values per (session, config key), with one entry for each active override.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_next_release = 0.0


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other session."""
    builder = SparkSession.builder.appName("tabloop").config(
        map=SESSION_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_tuning_conf(spark: SparkSession) -> None:
    """Apply any ``TUNING_CONF`` entries that are not already set. They affect performance only, never results."""
    for name, value in TUNING_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. If blocks overlap, the original is restored when the last one exits."""
    with _override_lock:
        _conf_overrides.setdefault((spark, name), []).append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            if (previous_value := _conf_overrides[spark, name].pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
            if not _conf_overrides[spark, name]:
                del _conf_overrides[spark, name]


def _create_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tabloop-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, used to estimate a balanced workload per task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``. No-op on JVMs without that command."""
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Py4J cannot access methods of the JDK's private implementation class, so reflect on its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def release_driver_memory(spark: SparkSession) -> None:
    """Release driver memory left over from completed queries. Calls are throttled by ``RELEASING_SHARE``.

    Spark cleans up broadcasts only after garbage collection, and the process retains native memory freed by query
    threads and the compiler. In a job with many short queries, this adds up to hundreds of megabytes.
    """
    global _next_release
    if (start_time := time.monotonic()) >= _next_release:
        gc.collect()
        spark._jvm.System.gc()
        _trim_native_heap(spark)
        _next_release = start_time + (time.monotonic() - start_time) / RELEASING_SHARE


def map_concurrently[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map ``work`` over ``items`` in a thread pool, overlapping their Spark jobs to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
