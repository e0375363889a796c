WITH sources AS (
    SELECT 'train' AS source, '' AS batch_id, row_id AS row_no, COLUMNS('^feature\d+$') FROM train_multi
    UNION ALL BY NAME
    SELECT 'captured' AS source, batch_id, row_pos AS row_no, COLUMNS('^feature\d+$')
    FROM captured_rows WHERE prob_id = 'prob-2' AND batch_id <> '123'
), cells AS (
    SELECT source, column_name, column_name IN ('feature2', 'feature3', 'feature4') AS is_category,
        if(is_category OR isfinite(try_cast(value AS DOUBLE)), value, NULL) AS value
    FROM (SELECT source, COLUMNS('^feature[234]$'), (COLUMNS('^feature(1|[5-9]|\d\d)$') + 0)::VARCHAR FROM sources)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature\d+$')))
), known AS (
    SELECT DISTINCT column_name, value, true AS is_known FROM cells WHERE source = 'train'
)
SELECT source, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing, n_missing / n_rows AS missing_share,
    count(DISTINCT value) AS n_distinct, if(is_category, (n_rows - count(is_known)) / n_rows, NULL) AS uncoded_share
FROM cells LEFT JOIN known USING (column_name, value) GROUP BY source, column_name, is_category
