"""Streaming ingestion of log lines."""

from pyspark.sql import DataFrame, SparkSession

from tabloop.operators import access_log
from tabloop.operators.frames import cached
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import Workspace
from tabloop.streaming.runner import POLL_SECONDS, TriggerPolicy, read_stream
from tabloop.streaming.sinks import DeduplicatingParquetSink


def _parse_and_index_lines(lines_df: DataFrame) -> DataFrame:
    return access_log.with_daily_index(access_log.parse_lines(lines_df))


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Deduplicate and store access, service and CPU log lines, partitioned by type and day. Access lines are parsed."""
    folder = Workspace(spark, work_dir).folder / "streams" / "logs"
    lines_df = access_log.filter_relevant_lines(
        read_stream(InputReader(spark, data_dir), "log_lines")
    )
    sink = DeduplicatingParquetSink(
        folder / "lines",
        _parse_and_index_lines(lines_df).schema,
        "line_id",
        ["log_type", "log_day"],
    )

    def ingest_lines(micro_batch_df: DataFrame, epoch_id: int) -> None:
        with cached(_parse_and_index_lines(micro_batch_df.distinct())) as indexed_df:
            sink.add(indexed_df)

    TriggerPolicy(follow, poll_seconds).run(lines_df, folder, ingest_lines)
    return sink.read().select(
        "line_id", "log_type", "log_day", "index_name", "parsed", "message"
    )
