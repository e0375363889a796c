"""Jobs that maintain and query the stores of captured requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS, FLOW_FEATURES, SERVED_PHASE
from tabloop.operators.frames import checkpoint, nullify_non_finite, union_with_tag
from tabloop.operators.requests import accepted, captured_batches, parse_requests
from tabloop.session import run_concurrently
from tabloop.sources import object_listing
from tabloop.sources.batch_folder import read_batch_folder
from tabloop.sources.capture_store import ENCODED_STORE, RAW_STORE, CaptureStore
from tabloop.sources.inputs import InputReader
from tabloop.sources.object_listing import CAPTURED_ROOT, ObjectFilter
from tabloop.sources.outputs import Workspace

SERVED_CAPTURES_PATH = f"{CAPTURED_ROOT}/{SERVED_PHASE}"
# Object store filters for the standard downloads.
DOWNLOAD_SELECTIONS = {
    "all_but_captured": ObjectFilter(lacking="captured_data"),
    "ci": ObjectFilter(containing=SERVED_PHASE, lacking="captured_data"),
    "retrain": ObjectFilter(containing=SERVED_PHASE),
    "captured": ObjectFilter(prefix=SERVED_CAPTURES_PATH, version="11-13"),
}


def select_store_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored objects that match each filter in ``DOWNLOAD_SELECTIONS``."""
    selected_df = object_listing.select_objects(
        InputReader(spark, data_dir).table("store_objects"), DOWNLOAD_SELECTIONS
    )
    return selected_df.select(
        "selection", "object_name", "captured_version", "size_bytes"
    )


def latest_captured_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each problem's most recently written capture version, which may not be its highest tag."""
    return object_listing.get_latest_versions(
        InputReader(spark, data_dir).table("store_objects")
    )


def scan_captured_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of per-batch Parquet files as one DataFrame, excluding the smoke test batch."""
    return read_batch_folder(spark, data_dir)


def sync_captured_version(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    version: str,
    prefix: str = SERVED_CAPTURES_PATH,
) -> DataFrame:
    """Overwrite the workspace's ``working_copy`` with the batches whose objects match ``prefix`` and ``version``."""
    inputs = InputReader(spark, data_dir)
    object_filter = ObjectFilter(prefix=prefix, version=version)
    captured_df = object_listing.select_captured_rows(
        inputs.captured(), inputs.table("store_objects"), SERVED_PHASE, object_filter
    )
    working_copy_df = nullify_non_finite(
        captured_df.select("object_name", *BATCH_KEYS, "row_pos", *FLOW_FEATURES.names),
        FLOW_FEATURES.numeric,
    )
    return Workspace(spark, work_dir).table("working_copy").store(working_copy_df)


def init_capture_store(inputs: InputReader, workspace: Workspace) -> CaptureStore:
    """Return the workspace's capture store, backfilling it once from the inputs unless it is itself their source."""
    store = CaptureStore(workspace.table(RAW_STORE))
    source_store = inputs.capture_store()
    is_source = (
        source_store is not None
        and source_store.table.folder.qualified() == store.table.folder.qualified()
    )
    if not store.has_history() and not is_source:
        store.import_history(inputs.captured())
    return store


def upsert_captured_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    compact: bool = False,
) -> DataFrame:
    """Upsert valid requests into the capture store and report the outcome for each non-anonymous batch.

    Previously captured rows are backfilled first, once. ``compact`` also compacts the store's small files.
    """
    inputs = InputReader(spark, data_dir)
    existing_keys_df = checkpoint(
        inputs.captured()
        .select(*BATCH_KEYS, F.lit(True).alias("was_stored"))
        .distinct()
    )
    requests_df = InputReader(spark, data_dir, spread=True).table("requests")
    store, incoming_df = run_concurrently(
        spark,
        lambda: init_capture_store(inputs, Workspace(spark, work_dir)),
        lambda: checkpoint(
            captured_batches(
                accepted(parse_requests(requests_df, FLOW_FEATURES)), FLOW_FEATURES
            )
        ),
    )
    store.merge(incoming_df)
    if compact:
        store.compact()

    batches = store.read().where("not is_anonymous").groupBy(*BATCH_KEYS)
    batches = batches.agg(
        *(F.max(name).alias(name) for name in ("captured_version", "captured_at")),
        F.count("*").alias("n_rows"),
        F.max("request_no").alias("request_no"),
    )
    outcome = F.expr(
        "case when request_no is null then 'kept' when was_stored then 'replaced' else 'inserted' end"
    )
    return (
        batches.join(existing_keys_df, list(BATCH_KEYS), "left")
        .withColumn("outcome", outcome)
        .drop("was_stored")
    )


def compact_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the capture stores in ``data_dir`` into a few large files and return their row counts.

    Run this periodically, while no capture job is writing.
    """
    workspace = Workspace(spark, data_dir)
    stores = {
        name: CaptureStore(workspace.table(name)) for name in (RAW_STORE, ENCODED_STORE)
    }
    stores = {name: store for name, store in stores.items() if store.table.exists()}
    if not stores:
        raise FileNotFoundError(f"{data_dir} holds no capture store")
    for store in stores.values():
        store.compact()
    versions_by_store = {
        name: store.table.read().select("prob_id", "captured_version")
        for name, store in stores.items()
    }
    return (
        union_with_tag(versions_by_store, "store")
        .groupBy("store", "prob_id", "captured_version")
        .agg(F.count("*").alias("n_rows"))
    )
