WITH voters AS (
    SELECT *, row(*COLUMNS('^feature\d+$')) AS vector
    FROM train_multi
    WHERE label IS NOT NULL AND COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
), known AS (
    SELECT vector, min(row_id) AS vector_id, count(*) AS n_train, count(DISTINCT label)::INT AS n_labels
    FROM voters GROUP BY vector
), traffic AS (
    SELECT row(*COLUMNS('^feature\d+$')) AS vector, count(*) AS n_captured
    FROM captured_rows WHERE prob_id = 'prob-2' AND batch_id <> '123' GROUP BY ALL
)
SELECT * EXCLUDE (vector), (sum(if(n_labels > 1, n_captured, 0)) OVER ())::BIGINT AS conflicted_total
FROM known JOIN traffic USING (vector)
