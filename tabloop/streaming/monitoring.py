"""End-to-end streaming job that captures requests and monitors the capture store for drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop import domain
from tabloop.domain import BATCH_KEYS, FLOW_FEATURES
from tabloop.ml.batch_comparison import with_partner_lists
from tabloop.ml.two_sample import MAX_FIT_ROWS
from tabloop.operators.frames import cached
from tabloop.operators.joins import LookupTable
from tabloop.operators.pairing import PARTNERS_PER_BATCH, SAMPLE_SIZE
from tabloop.operators.requests import (
    accepted,
    captured_batches,
    delivered_once,
    parse_requests,
)
from tabloop.operators.sampling import SEED
from tabloop.plans.capture import init_capture_store
from tabloop.sources.capture_store import ChangeSet, batch_revision_expr
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import VersionedTable, Workspace
from tabloop.streaming.pair_scores import PairScoreStore
from tabloop.streaming.runner import POLL_SECONDS, TriggerPolicy, read_stream


def _summarize_batches(df: DataFrame) -> DataFrame:
    idle_share = F.count_if(F.col(domain.STATE_FEATURE) == domain.IDLE_STATE) / F.count(
        "*"
    )
    return (
        df.where("not is_anonymous")
        .groupBy(*BATCH_KEYS)
        .agg(
            F.max("captured_version").alias("captured_version"),
            F.count("*").alias("n_rows"),
            (idle_share < domain.lookup_by_problem(domain.IDLE_MIN_THRESHOLDS))
            .cast("int")
            .alias("drift"),
            batch_revision_expr(),
        )
    )


def stream_capture_and_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sample_size: int = SAMPLE_SIZE,
    partners: int = PARTNERS_PER_BATCH,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Capture valid requests as they arrive, and keep each batch's drift flag and pair scores up to date.

    The store is initialized from the previously captured rows. The monitor is a separate streaming query that
    reads only the store and catches up after every merge. When a batch is replaced, its flag is recomputed and
    its old and new versions are resampled; only the affected pairs are fitted. Batches without an id are
    not monitored.
    """
    inputs = InputReader(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    folder = workspace.folder / "streams" / "capture_and_monitor"
    store = init_capture_store(inputs, workspace)
    batches = VersionedTable(folder / "batches")
    scores = PairScoreStore(
        VersionedTable(folder / "scores"),
        sample_size,
        partners,
        SEED,
        max_fit_rows,
        groups=["prob_id"],
    )

    def apply_change(change: ChangeSet) -> None:
        batches.swap(change.batches, _summarize_batches(change.rows))
        scores.refresh(LookupTable.of(change.versions), batches.read(), store.rows_of)

    def run_monitor() -> None:
        TriggerPolicy().watch(store, folder / "monitor", apply_change)

    def capture_requests(micro_batch_df: DataFrame, epoch_id: int) -> None:
        with cached(
            captured_batches(
                accepted(parse_requests(delivered_once(micro_batch_df), FLOW_FEATURES)),
                FLOW_FEATURES,
            )
        ) as df:
            store.merge(df)
        run_monitor()

    run_monitor()
    TriggerPolicy(follow, poll_seconds).run(
        read_stream(inputs, "requests"), folder, capture_requests
    )
    return with_partner_lists(batches.read().drop("stamp"), scores.read())
