WITH voters AS (
    SELECT *, row(*COLUMNS('^feature\d+$')) AS vector
    FROM train_binary
    WHERE label IS NOT NULL AND COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
)
SELECT * EXCLUDE (vector) FROM voters QUALIFY count(DISTINCT label) OVER (PARTITION BY vector) = 1
