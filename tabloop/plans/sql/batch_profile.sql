WITH vectors AS (
    SELECT prob_id, batch_id, COLUMNS('^feature\d+$'), count(*) AS copies
    FROM captured_rows
    WHERE COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
    GROUP BY ALL
), batches AS (
    SELECT prob_id, batch_id, n_rows, count(copies) AS n_vectors, count(*) FILTER (copies > 1) AS n_repeated
    FROM (SELECT prob_id, batch_id, count(*) AS n_rows FROM captured_rows WHERE batch_id <> '123' GROUP BY ALL)
    LEFT JOIN vectors USING (prob_id, batch_id) GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY prob_id, n_rows) AS same_size,
    count(*) OVER (PARTITION BY prob_id, n_repeated) AS same_repeats, count(*) OVER (PARTITION BY prob_id) AS n_batches
FROM batches
