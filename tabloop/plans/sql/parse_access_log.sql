WITH matched AS (
    SELECT *, regexp_extract(
        if(log_type = 'syslog', message, ''),
        '(?s)^([^ ]+) - ([^ ]+) \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-][01]\d[0-5]\d)\] ([^ ]+) ([^ ]+) '
            || 'HTTP/([^ ]+) (\d{3}) (\d{1,18}) ([^ ]+) (.+)' || repeat(' (\d+\.\d+|\d+|-)', 4) || '$',
        ['addr', 'who', 'stamp', 'method', 'uri', 'version', 'code', 'bytes', 'referrer', 'agent', 'a', 'b', 'c', 'd']
    ) AS fields
    FROM (SELECT DISTINCT * FROM log_lines)
    WHERE log_type = 'syslog' AND message NOT LIKE '%kibana%' AND message NOT LIKE '%grafana%'
), lines AS (
    SELECT *, try_strptime(fields.stamp, '%d/%b/%Y:%H:%M:%S %z') AS time_local,
        if(time_local IS NOT NULL, fields, NULL) AS f
    FROM matched
)
SELECT line_id, time_local IS NOT NULL AS parsed, f.addr AS remote_addr, nullif(f.who, '-') AS remote_user, time_local,
    f.method AS http_method, f.uri, f.version AS http_version, f.code::INT AS response_code,
    f.bytes::BIGINT AS body_bytes_sent, nullif(f.referrer, '-') AS referrer, nullif(f.agent, '-') AS user_agent,
    try_cast(f.a AS DOUBLE) AS request_time, try_cast(f.b AS DOUBLE) AS upstream_connect_time,
    try_cast(f.c AS DOUBLE) AS upstream_header_time, try_cast(f.d AS DOUBLE) AS upstream_response_time
FROM lines
