WITH sources AS (
    SELECT 'train' AS source, '' AS batch_id, row_id AS row_no, COLUMNS('^feature\d+$') FROM train_multi
    UNION ALL BY NAME
    SELECT 'captured' AS source, batch_id, row_pos AS row_no, COLUMNS('^feature\d+$')
    FROM captured_rows WHERE prob_id = 'prob-2' AND batch_id <> '123'
)
SELECT source, batch_id, row_no,
    if(feature2 IS NOT NULL AND 2000 * count(*) OVER (PARTITION BY source, feature2) < count(*) OVER whole
        OR source = 'captured' AND feature2 = 'null', 'other', feature2) AS feature2,
    if(feature3 IS NOT NULL AND 2000 * count(*) OVER (PARTITION BY source, feature3) < count(*) OVER whole
        OR source = 'captured' AND feature3 = 'null', 'other', feature3) AS feature3,
    if(feature4 IS NOT NULL AND 2000 * count(*) OVER (PARTITION BY source, feature4) < count(*) OVER whole
        OR source = 'captured' AND feature4 = 'null', 'other', feature4) AS feature4
FROM sources WINDOW whole AS (PARTITION BY source)
