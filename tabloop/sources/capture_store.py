"""Storage for captured request rows, with batch-level upserts: a newer batch fully replaces one with the same key."""

import math
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS
from tabloop.operators.frames import cached, collect_bounded
from tabloop.operators.joins import LookupTable
from tabloop.operators.requests import captured_batches
from tabloop.problems import Features, Problem
from tabloop.session import run_concurrently
from tabloop.sources.files import Location
from tabloop.sources.outputs import VersionedTable

RAW_STORE = "captured_rows"
ENCODED_STORE = "captured_rows_encoded"
MAX_COMMITS_PER_TRIGGER = 1_000
BUCKET_COLUMN = "id_bucket"
MIN_BUCKETS = 32
ROWS_PER_BUCKET = 2_000_000
GRACE_PERIOD_KEY = "spark.tabloop.graceSeconds"
DEFAULT_GRACE_SECONDS = 3_600
MAX_READ_ATTEMPTS = 5
_MISSING_FILE_PATTERN = "FILE_NOT_EXIST|PATH_NOT_FOUND|FileNotFoundException"
_CHANGES_SCHEMA = "prob_id string, batch_id string, versions array<string>"


@dataclass(frozen=True)
class ChangeSet:
    """The upserted ``batches``, their current ``rows``, and the ``versions`` they were added to or removed from."""

    batches: LookupTable
    rows: DataFrame
    versions: DataFrame


def bucket_id_expr(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*BATCH_KEYS), F.lit(n_buckets)).cast("int")


def _compute_bucket_count(n_rows: int) -> int:
    """Return a power-of-two bucket count that keeps the average bucket size within ``ROWS_PER_BUCKET``."""
    return 2 ** math.ceil(math.log2(max(n_rows / ROWS_PER_BUCKET, MIN_BUCKETS)))


def _get_bucket_partitions(batches_df: DataFrame, n_buckets: int) -> set[str]:
    """Return the partitions that the given batches hash to. Collects at most ``n_buckets`` rows to the driver."""
    bucket_rows = collect_bounded(
        batches_df.select(bucket_id_expr(n_buckets)).distinct(), "buckets", n_buckets
    )
    return {f"{BUCKET_COLUMN}={bucket}" for [bucket] in bucket_rows}


def _repartition_and_sort(rows: DataFrame) -> DataFrame:
    """Rebalance to one file per bucket (more for a huge batch), sorted so version and id filters can skip pages."""
    return rows.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
        BUCKET_COLUMN, "captured_version", "batch_id"
    )


def _aggregate_batch_metadata(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BATCH_KEYS).agg(
        F.max(F.struct("captured_at", "request_no")).alias("rank"),
        F.collect_set("captured_version").alias("versions"),
        F.count("*").alias("n_rows"),
    )


def batch_revision_expr() -> Column:
    """Return an aggregate hash for a stored batch that changes whenever the batch is replaced."""
    return F.xxhash64(F.max("captured_at"), F.max("request_no"), F.count("*")).alias(
        "stamp"
    )


class CaptureStore:
    """Stores rows with ``prob_id``, ``batch_id``, ``captured_version``, ``captured_at`` and ``request_no``.

    Batches are deduplicated by keeping the latest ``captured_at``, with ties broken by the highest ``request_no``.
    The table is hash-partitioned by batch key, so a merge lists and reads only the affected buckets and rewrites
    only the files that contain a replaced batch. The bucket count grows in powers of two with the store. Superseded
    files are retained for a grace period to protect concurrent readers. Each merge also writes the changed keys
    to a change log, so streams can consume updates without the store retaining replaced rows.
    """

    def __init__(self, table: VersionedTable):
        self.table = table
        self.table.grace_seconds = float(
            table.folder.spark.conf.get(GRACE_PERIOD_KEY, str(DEFAULT_GRACE_SECONDS))
        )
        self._changes = Location(table.folder.spark, f"{table.folder.path}_changes")

    def rows_of(self, batches: LookupTable) -> DataFrame:
        """Read the rows of the given batches, pruning the scan to their bucket partitions."""
        revision = self.table.journal.latest()
        rows = self.table.read(
            revision,
            _get_bucket_partitions(
                batches.frame, self.table.notes(revision)["n_buckets"]
            ),
        )
        return batches.matching(
            rows.drop(BUCKET_COLUMN), BATCH_KEYS, prune_by="batch_id"
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        incoming = _aggregate_batch_metadata(rows)
        if not self.table.exists():
            return incoming.selectExpr(
                *BATCH_KEYS, "versions", "false as replaces", "n_rows as growth"
            )
        incoming = LookupTable.of(incoming)
        existing_df = _aggregate_batch_metadata(self.rows_of(incoming)).toDF(
            *BATCH_KEYS, "rival", "left_behind", "n_lost"
        )
        upserts_df = incoming.frame.join(existing_df, list(BATCH_KEYS), "left").where(
            "rival is null or rank > rival"
        )
        versions_expr = "array_union(versions, nvl(left_behind, array())) as versions"
        return upserts_df.selectExpr(
            *BATCH_KEYS,
            versions_expr,
            "rival is not null replaces",
            "n_rows - nvl(n_lost, 0) growth",
        )

    def merge(self, rows: DataFrame, **notes) -> None:
        """Idempotently upsert batches that are new or newer. ``rows`` must hold complete batches and is read twice."""
        change_id = uuid.uuid4().hex
        upserts = self._winners(rows)
        previous_notes = self.table.notes()
        upserts.write.parquet((self._changes / change_id).path)
        upserts = LookupTable.stored(
            rows.sparkSession.read.schema(upserts.schema).parquet(
                (self._changes / change_id).path
            )
        )
        [[n_upserts, row_count_delta]] = upserts.frame.selectExpr(
            "count(*)", "nvl(sum(growth), 0)"
        ).collect()
        if self.table.exists():
            if not notes and not n_upserts:
                (self._changes / change_id).remove()
                return
            rows = upserts.join(rows, BATCH_KEYS, "left_semi")
        n_rows = previous_notes.get("n_rows", 0) + row_count_delta
        n_buckets = previous_notes.get("n_buckets", _compute_bucket_count(n_rows))
        replaced_keys = upserts.narrowed(
            lambda df: df.where("replaces").select(*BATCH_KEYS)
        )
        affected_partitions = (
            _get_bucket_partitions(replaced_keys.frame, n_buckets)
            if previous_notes
            else set()
        )
        notes = (
            previous_notes
            | notes
            | {"changes": change_id, "n_rows": n_rows, "n_buckets": n_buckets}
        )
        self.table.swap(
            replaced_keys,
            rows.withColumn(BUCKET_COLUMN, bucket_id_expr(n_buckets)),
            [BUCKET_COLUMN],
            affected_partitions,
            _repartition_and_sort,
            **notes,
        )
        if _compute_bucket_count(n_rows) > 2 * n_buckets:
            self.compact()

    def import_history(self, rows: DataFrame) -> None:
        """Backfill batches captured before the store existed. A null ``request_no`` ranks last in tie-breaks."""
        defaults = {
            "request_no": F.lit(None).cast("long"),
            "is_anonymous": F.lit(False),
        }
        missing_columns = {
            name: value for name, value in defaults.items() if name not in rows.columns
        }
        self.merge(rows.withColumns(missing_columns), has_history=True)

    def has_history(self) -> bool:
        return self.table.notes().get("has_history", False)

    def read(self, version: str | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by ``captured_version``. Later merges are not visible."""
        rows = self.table.read().drop(BUCKET_COLUMN)
        return rows.where(F.col("captured_version") == version) if version else rows

    def compact(self) -> None:
        """Compact the small files left by individual merges and rebucket for the current row count."""
        notes = self.table.notes()
        notes["n_buckets"] = _compute_bucket_count(notes["n_rows"])
        self.table.replace(
            _repartition_and_sort(
                self.read().withColumn(
                    BUCKET_COLUMN, bucket_id_expr(notes["n_buckets"])
                )
            ),
            [BUCKET_COLUMN],
            **notes,
        )

    def commits(self) -> DataFrame:
        """Stream the commit log from the beginning, with a row for every committed merge."""
        reader = self.table.folder.spark.readStream.schema(
            "notes struct<changes: string>"
        )
        return reader.option("maxFilesPerTrigger", MAX_COMMITS_PER_TRIGGER).json(
            self.table.journal.folder.path
        )

    def change(self, commits_df: DataFrame) -> ChangeSet:
        """Build the change set for a micro-batch of the ``commits`` stream."""
        change_ids = collect_bounded(commits_df.select("notes.changes"), "commits")
        changes_df = commits_df.sparkSession.read.schema(_CHANGES_SCHEMA).parquet(
            *{(self._changes / change_id).path for [change_id] in change_ids}
        )
        batches = LookupTable.of(changes_df.select(*BATCH_KEYS).distinct())
        versions_df = changes_df.selectExpr(
            "prob_id", "explode(versions) as captured_version"
        ).distinct()
        return ChangeSet(batches, self.rows_of(batches), versions_df)

    def react(
        self, commits_df: DataFrame, handler: Callable[[ChangeSet], None]
    ) -> None:
        """Call ``handler``, which must be idempotent, with the change set for a micro-batch of commits.

        If it runs past the grace period and a later merge deletes a file it needs, it is retried on the new revision.
        """
        for attempts_left in reversed(range(MAX_READ_ATTEMPTS)):
            revision = self.table.journal.latest()
            try:
                return handler(self.change(commits_df))
            except (PySparkException, Py4JJavaError) as error:
                if not (
                    attempts_left
                    and self.table.journal.latest() > revision
                    and re.search(_MISSING_FILE_PATTERN, str(error))
                ):
                    raise


def get_capture_location(folder: Location, problem: Problem) -> Location:
    """Return the workspace directory that holds the capture stores for a phase and problem."""
    return folder / "captures" / problem.phase_id / problem.prob_id


class RequestRecorder:
    """Writes accepted requests to the ``raw`` store and, after categorical encoding, to the ``encoded`` store."""

    def __init__(
        self,
        folder: Location,
        features: Features,
        encode: Callable[[DataFrame], DataFrame],
    ):
        self.raw = CaptureStore(VersionedTable(folder / RAW_STORE))
        self.encoded = CaptureStore(VersionedTable(folder / ENCODED_STORE))
        self.features = features
        self.encode = encode

    def record(self, accepted_df: DataFrame) -> None:
        with cached(captured_batches(accepted_df, self.features)) as rows:
            run_concurrently(
                rows.sparkSession,
                lambda: self.raw.merge(rows),
                lambda: self.encoded.merge(self.encode(rows)),
            )
