SELECT prob_id, COLUMNS('^feature\d+$'), count(*) AS n_rows
FROM captured_rows
WHERE batch_id <> '123' AND COLUMNS('^feature[234]$') IS NOT NULL AND isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$'))
GROUP BY ALL
