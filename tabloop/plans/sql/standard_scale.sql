WITH sources AS (
    SELECT 'train' AS source, '' AS batch_id, row_id AS row_no, COLUMNS('^feature\d+$') FROM train_multi
    UNION ALL BY NAME
    SELECT 'captured' AS source, batch_id, row_pos AS row_no, COLUMNS('^feature\d+$')
    FROM captured_rows WHERE prob_id = 'prob-2' AND batch_id <> '123'
), numbers AS (
    SELECT source, batch_id, row_no,
        if(isfinite(COLUMNS('^feature(1|[5-9]|\d\d)$')), COLUMNS('^feature(1|[5-9]|\d\d)$'), NULL) AS "\0"
    FROM sources
)
SELECT source, batch_id, row_no,
    (COLUMNS('^feature\d+$') - avg(if(source = 'train', COLUMNS('^feature\d+$'), NULL)) OVER ())
        / coalesce(nullif(stddev_pop(if(source = 'train', COLUMNS('^feature\d+$'), NULL)) OVER (), 0), 1) AS "\0"
FROM numbers
