WITH matched AS (
    SELECT make_timestamp(epoch_us(shipped_at))::DATE AS log_day, regexp_extract(
        message, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - (\w+) takes (\d{1,15}\.\d+|\d{1,15}) ms$', ['stage', 'millis']
    ) AS fields
    FROM (SELECT DISTINCT * FROM log_lines)
    WHERE log_type = 'service'
), timings AS (
    SELECT log_day, fields.stage, try_cast(fields.millis AS DOUBLE) AS millis FROM matched WHERE fields.stage <> ''
)
SELECT log_day, stage, count(*) AS n, avg(millis) AS mean, stddev_samp(millis) AS std, min(millis) AS minimum,
    quantile_cont(millis, 0.25) AS q1, quantile_cont(millis, 0.5) AS median, quantile_cont(millis, 0.75) AS q3,
    max(millis) AS maximum
FROM timings
GROUP BY ALL
