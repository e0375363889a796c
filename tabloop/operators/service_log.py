"""Parse per-request stage timings from the scoring service's log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import to_utc_date

SERVICE_LOG_TYPE = "service"
# Line format: <timestamp> - <stage> takes <milliseconds> ms
TIMING_PATTERN = (
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - (\w+) takes (\d{1,15}(?:\.\d+)?) ms\z"
)


def parse_stage_timings(logs_df: DataFrame) -> DataFrame:
    """Parse timing lines into ``stage`` and ``millis`` and deduplicate them.

    The timestamp in the message has no time zone, so ``log_day`` is the UTC date of ``shipped_at``.
    """
    timings_df = logs_df.where(
        (F.col("log_type") == SERVICE_LOG_TYPE) & F.col("message").rlike(TIMING_PATTERN)
    )
    return timings_df.select(
        "line_id",
        to_utc_date(F.col("shipped_at")).alias("log_day"),
        F.regexp_extract("message", TIMING_PATTERN, 1).alias("stage"),
        F.regexp_extract("message", TIMING_PATTERN, 2).cast("double").alias("millis"),
    ).distinct()
