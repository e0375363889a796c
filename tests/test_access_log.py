from datetime import UTC, date, datetime

from tabloop.operators import access_log
from tests.support import frame, setting

# The IP addresses, usernames and log lines below are synthetic.
VALID_LINE = "192.0.2.7 - ann [01/Mar/2025:03:04:05 +0700] POST /p?x=1 HTTP/1.1 502 12 - Viewer 3.2 [vi] 0.5 - 2 0.25"
MALFORMED_LINES = [
    VALID_LINE[:60],
    VALID_LINE + "\n",
    VALID_LINE.replace("01/Mar", "31/Feb"),
    VALID_LINE.replace("03:04", "24:04"),
    VALID_LINE.replace("Mar", "mar"),
    VALID_LINE.replace(" 502 ", " 5020 "),
    VALID_LINE.replace(" 12 ", f" {'9' * 19} "),
    VALID_LINE.replace(" 2 0.25", " 2, 0.25"),
    VALID_LINE.replace("Viewer 3.2 [vi] ", ""),
    "",
]
SHIPPED_AT = datetime(2025, 3, 5, 23, 30, tzinfo=UTC)


def parse_and_index_lines(spark, lines):
    df = frame(
        spark,
        [(*line, SHIPPED_AT) for line in lines],
        "log_type string, message string, shipped_at timestamp",
    )
    return (
        access_log.with_daily_index(
            access_log.parse_lines(access_log.filter_relevant_lines(df))
        )
        .toArrow()
        .to_pylist()
    )


def test_parses_typed_fields_regardless_of_session_time_zone(spark):
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        [line] = parse_and_index_lines(spark, [("syslog", VALID_LINE)])
    assert list(line.values())[3:] == [
        *(
            True,
            "192.0.2.7",
            "ann",
            datetime(2025, 2, 28, 20, 4, 5, tzinfo=UTC),
            "POST",
            "/p?x=1",
            "1.1",
            502,
            12,
        ),
        *(
            None,
            "Viewer 3.2 [vi]",
            0.5,
            None,
            2.0,
            0.25,
            date(2025, 2, 28),
            "nginx-2025.02.28",
        ),
    ]


def test_unparsed_lines_are_kept_and_fall_back_to_shipped_date(spark):
    lines = parse_and_index_lines(
        spark,
        [*(("syslog", text) for text in MALFORMED_LINES), ("service", VALID_LINE)],
    )
    assert len(lines) == len(MALFORMED_LINES) + 1
    assert {(line["parsed"], line["uri"], line["log_day"]) for line in lines} == {
        (False, None, SHIPPED_AT.date())
    }


def test_dashboard_traffic_filter_applies_only_to_access_lines(spark):
    lines = [
        ("syslog", "/kibana"),
        ("syslog", "/Grafana"),
        ("cpu", "grafana"),
        ("mail", "x"),
    ]
    assert [line["message"] for line in parse_and_index_lines(spark, lines)] == [
        "/Grafana",
        "grafana",
    ]
