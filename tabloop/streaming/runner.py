"""Helpers for reading the input tables as streams and running ``foreachBatch`` queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabloop.domain import FLOW_FEATURES
from tabloop.operators.joins import LookupTable
from tabloop.sources.capture_store import CaptureStore, ChangeSet
from tabloop.sources.files import Location
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import VersionedTable

POLL_SECONDS = 60
BEFORE_FIRST_EPOCH = -1
MAX_BYTES_PER_TRIGGER = 256 * 1024**3

_FLOW_FIELDS = ", ".join(
    f"{name} {'string' if name in FLOW_FEATURES.categories else 'double'}"
    for name in FLOW_FEATURES.names
)
STREAM_SCHEMAS = {
    "requests": "request_no long, prob_id string, received_at timestamp, captured_version string, body string",
    "problem_requests": (
        "request_no long, phase_id string, prob_id string, received_at timestamp, captured_version string, body string"
    ),
    "captured_rows": (
        f"batch_id string, prob_id string, row_pos long, captured_version string, captured_at timestamp, {_FLOW_FIELDS}"
    ),
    "log_lines": "line_id long, log_type string, shipped_at timestamp, message string",
}


def read_stream(inputs: InputReader, table: str) -> DataFrame:
    return inputs.stream(table, STREAM_SCHEMAS[table], MAX_BYTES_PER_TRIGGER)


@dataclass(frozen=True)
class TriggerPolicy:
    """Runs a query until the available data is processed or, with ``follow``, polls the source until stopped."""

    follow: bool = False
    poll_seconds: int = POLL_SECONDS

    def start(
        self,
        stream_df: DataFrame,
        folder: Location,
        handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start the streaming query and return it without blocking."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.follow
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", (folder / "progress").path
        )
        return writer.trigger(**trigger).foreachBatch(handler).start()

    def run(
        self,
        stream_df: DataFrame,
        folder: Location,
        handler: Callable[[DataFrame, int], None],
        fills: VersionedTable | None = None,
    ) -> None:
        """Pass each micro-batch to ``handler``, resuming from the checkpoint under ``folder``.

        The last micro-batch is replayed after a failure, so ``handler`` must be idempotent. If the output table
        ``fills`` still does not exist afterwards, ``handler`` is called with an empty micro-batch to create it.
        """
        query = self.start(stream_df, folder, handler)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if fills and not fills.exists():
            handler(
                stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0),
                BEFORE_FIRST_EPOCH,
            )

    def watch(
        self,
        store: CaptureStore,
        folder: Location,
        handler: Callable[[ChangeSet], None],
    ) -> None:
        """Pass the change sets of a capture store to ``handler``, which must be idempotent."""
        self.run(
            store.commits(),
            folder,
            lambda commits_df, _: store.react(commits_df, handler),
        )

    def mirror(
        self,
        store: CaptureStore,
        folder: Location,
        compute_updates: Callable[[ChangeSet], tuple[LookupTable, DataFrame]],
    ) -> DataFrame:
        """Keep a derived table under ``folder`` in sync with a capture store, and return its content.

        ``compute_updates`` maps a change set to the table's stale keys and the rows that replace them.
        """
        table = VersionedTable(folder / "table")
        self.watch(store, folder, lambda change: table.swap(*compute_updates(change)))
        return table.read()
