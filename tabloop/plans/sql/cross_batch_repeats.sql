WITH flags AS (
    SELECT prob_id, batch_id,
        10 * count(*) FILTER (feature4 = 'IDL') < if(prob_id = 'prob-1', 4, 3) * count(*) AS drifted
    FROM captured_rows WHERE batch_id <> '123' GROUP BY prob_id, batch_id
), vectors AS (
    SELECT prob_id, row(*COLUMNS('^feature\d+$')) AS vector, min({'batch_id': batch_id, 'row_pos': row_pos}) AS head,
        count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches, count(DISTINCT batch_id) FILTER (drifted) AS n_drifted
    FROM captured_rows JOIN flags USING (prob_id, batch_id)
    WHERE COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
    GROUP BY ALL
)
SELECT prob_id, head.batch_id, head.row_pos, n_rows, n_batches, n_drifted,
    n_drifted > 0 AND n_drifted < n_batches AS in_both
FROM vectors WHERE n_rows > 1
