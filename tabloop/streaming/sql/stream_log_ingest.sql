WITH matched AS (
    SELECT *, regexp_extract(
        if(log_type = 'syslog', message, ''),
        '(?s)^([^ ]+) - ([^ ]+) \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-][01]\d[0-5]\d)\] ([^ ]+) ([^ ]+) '
            || 'HTTP/([^ ]+) (\d{3}) (\d{1,18}) ([^ ]+) (.+)' || repeat(' (\d+\.\d+|\d+|-)', 4) || '$',
        ['addr', 'who', 'stamp', 'method', 'uri', 'version', 'code', 'bytes', 'referrer', 'agent', 'a', 'b', 'c', 'd']
    ) AS fields
    FROM (SELECT DISTINCT * FROM log_lines)
    WHERE log_type IN ('service', 'cpu')
        OR log_type = 'syslog' AND message NOT LIKE '%kibana%' AND message NOT LIKE '%grafana%'
), lines AS (
    SELECT *, try_strptime(fields.stamp, '%d/%b/%Y:%H:%M:%S %z') AS time_local,
        if(time_local IS NOT NULL, fields, NULL) AS f
    FROM matched
)
SELECT line_id, log_type, make_timestamp(epoch_us(coalesce(time_local, shipped_at)))::DATE AS log_day,
    if(log_type = 'syslog', 'nginx', log_type) || strftime(log_day, '-%Y.%m.%d') AS index_name,
    time_local IS NOT NULL AS parsed, message
FROM lines
