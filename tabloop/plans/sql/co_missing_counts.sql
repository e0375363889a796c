WITH gaps AS (
    SELECT prob_id, batch_id, row_pos, column_name,
        value IS NULL OR if(column_name IN ('feature2', 'feature3', 'feature4'),
            value = 'null', NOT isfinite(try_cast(value AS DOUBLE))) AS is_missing
    FROM (SELECT prob_id, batch_id, row_pos, COLUMNS('^feature\d+$')::VARCHAR FROM captured_rows WHERE batch_id <> '123')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature\d+$')))
), missing AS (
    SELECT *, count(*) OVER (PARTITION BY prob_id, column_name) AS n_missing FROM gaps WHERE is_missing
)
SELECT prob_id, a.column_name AS given_column, b.column_name AS other_column, count(*) AS n_both,
    max(a.n_missing) AS n_given, count(*) / max(a.n_missing) AS share
FROM missing a JOIN missing b USING (prob_id, batch_id, row_pos) GROUP BY ALL
