WITH voters AS (
    SELECT *, row(*COLUMNS('^feature\d+$')) AS vector
    FROM train_multi
    WHERE label IS NOT NULL AND COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
), majority AS (
    SELECT vector, label FROM voters GROUP BY vector, label
    QUALIFY row_number() OVER (PARTITION BY vector ORDER BY count(*) DESC, label) = 1
)
SELECT * EXCLUDE (vector) FROM voters SEMI JOIN majority USING (vector, label)
