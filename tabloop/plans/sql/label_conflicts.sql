WITH voters AS (
    SELECT *, row(*COLUMNS('^feature\d+$')) AS vector
    FROM train_multi
    WHERE label IS NOT NULL AND COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
)
SELECT min(min(row_id)) OVER whole AS vector_id, label, count(*) AS n_rows, (count(*) OVER whole)::INT AS n_labels,
    (row_number() OVER ranked - 1)::INT AS label_rank, lead(count(*)) OVER ranked AS next_rows
FROM voters GROUP BY vector, label
WINDOW whole AS (PARTITION BY vector), ranked AS (PARTITION BY vector ORDER BY count(*) DESC, label DESC)
QUALIFY n_labels > 1
