"""Parse and summarize the access log of the scoring service's reverse proxy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import to_utc_date

ACCESS_LOG_TYPE = "syslog"
# Daily index prefix for each stored log type, and the dashboards whose traffic is filtered out as noise.
INDEX_PREFIXES = {ACCESS_LOG_TYPE: "nginx", "service": "service", "cpu": "cpu"}
DASHBOARDS = ("kibana", "grafana")

# Line format: ADDR - USER [TIME] METHOD URI HTTP/VERSION CODE BYTES REFERRER AGENT, then four timings in seconds.
MONTH_PATTERN = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
TIMESTAMP_PATTERN = rf"\[\d\d/(?:{MONTH_PATTERN})/\d{{4}}:\d\d:\d\d:\d\d [+-]\d{{4}}\]"
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss xx"
ACCESS_LINE_PATTERN = rf"(?s)\A[^ ]+ - [^ ]+ {TIMESTAMP_PATTERN} [^ ]+ [^ ]+ HTTP/[^ ]+ \d{{3}} \d{{1,18}} [^ ]+ .+(?: (?:\d+(?:\.\d+)?|-)){{4}}\z"

LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
LATENCY_ACCURACY = 2_000


def is_access_line() -> Column:
    return F.col("log_type") == ACCESS_LOG_TYPE


def filter_relevant_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a known log type, excluding access log lines for dashboards."""
    is_dashboard = is_access_line() & F.col("message").rlike("|".join(DASHBOARDS))
    return lines.where(F.col("log_type").isin(*INDEX_PREFIXES) & ~is_dashboard)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``parsed`` flag and the 14 access log fields, which are null unless the line is a valid access line.

    Only the user agent can contain spaces, so one regex match and one split are enough to extract all fields.
    """
    is_well_formed = is_access_line() & F.col("message").rlike(ACCESS_LINE_PATTERN)
    # The explode generator prevents each downstream filter from re-evaluating the regex match and split.
    tokenized = lines.select(
        "*",
        F.explode(F.array(F.when(is_well_formed, F.split("message", " ")))).alias(
            "_words"
        ),
    )
    raw_timestamp = F.btrim(F.array_join(F.slice("_words", 4, 2), " "), F.lit("[]"))
    timestamped = tokenized.withColumn(
        "_time", F.try_to_timestamp(raw_timestamp, F.lit(TIMESTAMP_FORMAT))
    )
    is_parsed = F.col("_time").isNotNull()

    def token_at(position: int) -> Column:
        return F.try_element_at("_words", F.lit(position))

    def dash_to_null(text: Column) -> Column:
        return F.nullif(text, F.lit("-"))

    fields = {
        "remote_addr": token_at(1),
        "remote_user": dash_to_null(token_at(3)),
        "time_local": F.col("_time"),
        "http_method": token_at(6),
        "uri": token_at(7),
        "http_version": F.substr(token_at(8), F.lit(len("HTTP/") + 1)),
        "response_code": token_at(9).cast("int"),
        "body_bytes_sent": token_at(10).cast("long"),
        "referrer": dash_to_null(token_at(11)),
        "user_agent": dash_to_null(
            F.array_join(F.slice("_words", 12, F.size("_words") - 15), " ")
        ),
        "request_time": dash_to_null(token_at(-4)).cast("double"),
        "upstream_connect_time": dash_to_null(token_at(-3)).cast("double"),
        "upstream_header_time": dash_to_null(token_at(-2)).cast("double"),
        "upstream_response_time": dash_to_null(token_at(-1)).cast("double"),
    }
    return timestamped.select(
        *lines.columns,
        is_parsed.alias("parsed"),
        *(F.when(is_parsed, value).alias(name) for name, value in fields.items()),
    )


def with_daily_index(parsed_lines: DataFrame) -> DataFrame:
    """Add ``log_day`` (from ``time_local``, falling back to ``shipped_at``) and that day's ``index_name``."""
    log_day = to_utc_date(F.coalesce("time_local", "shipped_at"))
    prefix = F.coalesce(
        *(
            F.when(F.col("log_type") == log_type, index_prefix)
            for log_type, index_prefix in INDEX_PREFIXES.items()
        )
    )
    index_name = F.concat_ws("-", prefix, F.translate(log_day.cast("string"), "-", "."))
    return parsed_lines.withColumns({"log_day": log_day, "index_name": index_name})


def latency_summary(parsed_lines: DataFrame) -> DataFrame:
    """Aggregate request and server error counts, mean latency and approximate percentiles by day and endpoint."""
    by_endpoint = parsed_lines.where("parsed").groupBy(
        to_utc_date(F.col("time_local")).alias("log_day"),
        F.substring_index("uri", "?", 1).alias("endpoint"),
    )
    percentiles = F.percentile_approx(
        "request_time", list(LATENCY_PERCENTILES.values()), LATENCY_ACCURACY
    )
    return by_endpoint.agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("response_code") >= 500).alias("n_errors"),
        F.avg("request_time").alias("mean_seconds"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(LATENCY_PERCENTILES)
        ),
    )
