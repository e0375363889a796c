"""Jobs that parse and summarise the raw proxy and scoring service logs."""

from pyspark.sql import DataFrame, SparkSession

from tabloop.operators import access_log, quantiles, service_log
from tabloop.operators.frames import checkpoint
from tabloop.sources.inputs import InputReader


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate access log lines, excluding dashboard traffic, and parse each into 14 typed fields where possible."""
    lines = access_log.filter_relevant_lines(
        InputReader(spark, data_dir).table("log_lines")
    ).where(access_log.is_access_line())
    distinct_lines = lines.select("line_id", "log_type", "message").distinct()
    return access_log.parse_lines(distinct_lines).drop("log_type", "message")


def access_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise request volume, server errors and latency percentiles per day and endpoint."""
    return access_log.latency_summary(parse_access_log(spark, data_dir))


def stage_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily latency in milliseconds for each request stage: encoding, drift check and prediction."""
    timings = service_log.parse_stage_timings(
        InputReader(spark, data_dir).table("log_lines")
    )
    return quantiles.describe(
        checkpoint(timings.drop("line_id")), ["millis"], ["log_day", "stage"]
    ).drop("column_name")
