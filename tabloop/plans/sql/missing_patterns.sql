WITH gaps AS (
    SELECT prob_id, batch_id, row_pos, column_name,
        value IS NULL OR if(column_name IN ('feature2', 'feature3', 'feature4'),
            value = 'null', NOT isfinite(try_cast(value AS DOUBLE))) AS is_missing
    FROM (SELECT prob_id, batch_id, row_pos, COLUMNS('^feature\d+$')::VARCHAR FROM captured_rows WHERE batch_id <> '123')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature\d+$')))
), patterns AS (
    SELECT prob_id, count_if(is_missing)::INT AS n_columns,
        coalesce(string_agg(column_name, ',' ORDER BY column_name[8:]::INT) FILTER (is_missing), '') AS pattern
    FROM gaps GROUP BY prob_id, batch_id, row_pos
)
SELECT prob_id, pattern, n_columns, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY prob_id) AS share
FROM patterns GROUP BY prob_id, pattern, n_columns
